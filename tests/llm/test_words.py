"""Test vectorized tokenization and edit distance against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.edit_distance import edit_distance, within_distance
from daytally.llm.words import NOT_SPACE, Words

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
text_lists = st.lists(
    st.none() | st.text("aaab\x00é\U0001f33f \n\t", max_size=40), max_size=5
)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@thorough_settings
@given(text_lists)
def test_tokens_match_reference_and_hashes_are_equal_iff_tokens_are_equal(texts):
    words = Words(pa.array(texts, pa.string()), NOT_SPACE)
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@thorough_settings
@given(text_lists, st.integers(1, 4))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    expected = [
        tuple(tokens[i : i + width])
        for tokens in map(split, texts)
        for i in range(len(tokens) - width + 1)
    ]
    _, hashes = Words(pa.array(texts, pa.string()), NOT_SPACE).shingles(width)
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@thorough_settings
@given(text_lists)
def test_line_offsets_are_in_code_points(texts):
    words = Words(pa.array(texts, pa.string()), NOT_SPACE)
    actual = [
        texts[row][start:end]
        for row, start, end in zip(*words.locate(words.lines()), strict=True)
    ]
    assert actual == [
        line for text in texts for line in (text or "").split("\n") if split(line)
    ]


@thorough_settings
@given(
    st.text("abé", max_size=90),
    st.text("abé", max_size=12),
    st.integers(0, 90),
    st.integers(0, 12),
)
def test_edit_distance_and_within_distance_match_reference(
    source, inserted_text, offset, delete_count
):
    target = source[:offset] + inserted_text + source[offset + delete_count :]
    distance = reference_edit_distance(source, target)
    assert edit_distance(source, target) == edit_distance(target, source) == distance
    assert within_distance(source, target, distance) and not within_distance(
        source, target, distance - 1
    )
