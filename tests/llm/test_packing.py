"""Tests for tokenization and best-fit packing against the reference tokenizer and naive per-chunk packing."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.errors import InvalidArgumentError
from daytally.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from daytally.llm.queries import packed_pieces, load_bpe_encoder
from daytally.llm.tokenizing import ID_TYPE, WordCache, tokenize_into_chunks
from daytally.llm.words import NOT_SPACE, Words
from daytally.sources.literals import create_literal_df
from tests.llm.prose import with_conflicting_columns, write_tables
from tests.support import assert_rows

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    "it",
    "'S",
    "ΟΣ",
    "12",
    "!?",
    "<|endoftext|>",
    *"'e.,\u0301 \n\x0b\x1c\xa0\x00",
]


@pytest.fixture(scope="module")
def encoder():
    return load_bpe_encoder()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(placements) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@thorough_settings
@given(st.lists(st.integers(1, 12), max_size=80))
def test_histogram_plan_matches_per_chunk_best_fit(lengths):
    placements = [
        (
            first_sequence + i // per_sequence,
            first_offset + i % per_sequence * length,
            length,
        )
        for length, _, num_chunks, first_sequence, per_sequence, first_offset in plan_best_fit(
            Counter(lengths), 12
        )
        for i in range(num_chunks)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert contiguous_sequence_lengths(placements) == reference_packed_lengths(
        lengths, 12
    )


def test_plan_stays_small_for_a_trillion_chunks(prose):
    histogram = {length: prose.randrange(10**9) for length in range(1, 2049)}
    plan = plan_best_fit(histogram, 2048)
    assert len(plan) < 20_000 and sum(placement.pieces for placement in plan) == sum(
        histogram.values()
    )


@thorough_settings
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]


def test_word_cache_is_correct_after_repeated_overflow(prose):
    def encode_as_bytes(words: list[str]):
        return np.array(list("".join(words).encode()), ID_TYPE), np.array(
            [len(word) for word in words], np.int64
        )

    cache = WordCache(slots=16, capacity=400)
    for text in (prose.text(prose.choice([3, 20, 200])) for _ in range(100)):
        ids, _ = cache.encode(Words(pa.array([text]), NOT_SPACE), encode_as_bytes)
        assert bytes(ids.tolist()).decode() == text.replace(" ", "")


def test_query_chunks_and_packs_edge_case_rows(spark, prose, ids_of, tmp_path):
    texts = [
        "a " * 2047,
        "a " * 2048,
        *(prose.text(prose.randint(1, 900)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), *prose.odd_rows()]
    expected = [
        (doc_id, start // 2048, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start, chunk in (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
    ]
    packed_df = packed_pieces(spark, write_tables(tmp_path, documents=rows))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = contiguous_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert sequence_lengths == reference_packed_lengths(
        [chunk[3] for chunk in expected], 2048
    )


def test_document_tokens_round_trip_through_packed_sequences(
    documents, prose, encoder, ids_of
):
    texts = [prose.text(prose.randint(0, 40)) for _ in range(50)]
    df = with_conflicting_columns(documents(enumerate(texts)), "length")
    chunks_df = with_conflicting_columns(
        tokenize_into_chunks(df, replace(encoder, by_word=False), 32),
        "offset",
        "pieces",
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(chunks_df, 32)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 32
        actual += [
            (chunk.doc_id, chunk.piece, ids[chunk.offset : chunk.offset + chunk.length])
            for chunk in sequence.pieces
        ]
    assert [token for *_, ids in sorted(actual) for token in ids] == [
        token for text in texts for token in ids_of(text)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert packed_pieces(spark, write_tables(tmp_path, documents=[])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(InvalidArgumentError):
        pack_pieces(
            create_literal_df(
                spark,
                [(1, 0, 4), (2, 0, length)],
                "doc_id long, piece int, length long",
            ),
            8,
        )
