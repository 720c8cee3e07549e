"""Tokenization of documents into chunks of token ids that fit in a training sequence."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    run_ids,
    run_sums,
)
from daytally.llm.batches import Columns, flat_map_texts
from daytally.llm.words import NOT_SPACE, Words, byte_class

ID_TYPE = np.dtype("<u4")

# Apostrophes and brackets are excluded because they appear inside contractions and special tokens.
_LETTER_THEN_PUNCTUATION = byte_class(rb"[A-Za-z]"), byte_class(rb'[!"#$%&*+,./:;?]')
# The tokenizer allocates a large object per string, so large batches do not fit in the CPU cache.
_ENCODE_BATCH_SIZE = 32

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """A fixed-size cache of token ids, keyed by 64-bit word hash (128 MB by default)."""

    def __init__(self, slots: int = 2**22, capacity: int = 2**24):
        self._hashes = np.zeros(slots, np.uint64)
        self._places = np.zeros((slots, 2), np.int32)
        self._ids = np.empty(capacity, ID_TYPE)
        self._used = 0

    def encode(
        self, words: Words, encode_uncached: Callable[[list[str]], Encoded]
    ) -> Encoded:
        """Return the token ids of the texts in `words`, passing only cache misses to `encode_uncached`."""
        if self._used > 0.9 * len(self._ids):
            self._hashes[:], self._used = 0, 0
        slots = (words.hashes % len(self._hashes)).view(np.int64)
        entries = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        _, first_indices, inverse_indices = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        entries[misses] = self._store(
            *encode_uncached(words.strings(unique_misses).to_pylist())
        )[inverse_indices]

        to_insert = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._hashes[slots[to_insert]], self._places[slots[to_insert]] = (
            words.hashes[to_insert],
            entries[to_insert],
        )
        starts, counts = entries.T
        return self._ids[concat_ranges(starts, counts)], run_sums(counts, words.bounds)

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return np.column_stack([start + lengths_to_bounds(counts)[:-1], counts])


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition in the JSON format of the `tokenizers` library, with its end-of-document token id.

    Set `by_word` if the tokenizer discards whitespace, splits punctuation from preceding letters, and encodes
    each word independently of its context. Word encodings are then cached per worker, which produces the same ids
    several times faster. This gives incorrect results for tokenizers whose tokens include spaces.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Encoder":
        """Load the tokenizer definition on the driver, so executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode each text without adding special tokens, then append `end_id`. Null texts are treated as empty."""
        if self.by_word:
            ids, counts = self._cache.encode(
                Words(texts, NOT_SPACE, _LETTER_THEN_PUNCTUATION), self._encode_strings
            )
        else:
            ids, counts = self._encode_strings(texts.fill_null("").to_pylist())
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _encode_strings(self, strings: list[str]) -> Encoded:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            strings[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(strings), _ENCODE_BATCH_SIZE)
        )
        id_lists = [encoding.ids for batch in batches for encoding in encode(batch)]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
            map(len, id_lists), np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()


def tokenize_into_chunks(
    documents: DataFrame, encoder: Encoder, max_tokens: int
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece` (zero-based index), `start` (token offset), `length` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only documents longer than `max_tokens` are split, into full
    chunks and a remainder. A null or empty text yields one chunk containing only the end-of-document id. Every row
    is encoded, including duplicate rows and those with a null or duplicate `doc_id`. Other columns are ignored,
    and empty input returns no rows.
    """
    if max_tokens < 1:
        raise InvalidArgumentError("A piece must have room for a token")
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, token_counts = encoder_bc.value.encode(texts)
        chunk_counts = -(-token_counts // max_tokens)
        rows = run_ids(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            token_counts[rows] - chunk_indices * max_tokens, max_tokens
        )
        data = to_binary_array(ids, lengths)
        return {
            "row": rows,
            "piece": chunk_indices,
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids": data,
        }

    return flat_map_texts(
        documents,
        tokenize_batch,
        "piece int, start long, length long, ids binary",
        carry=["doc_id"],
    )
