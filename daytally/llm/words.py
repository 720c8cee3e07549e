"""Vectorized splitting and hashing of the words and lines in a batch of texts, without a Python object per word."""

import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_ids,
    run_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define word characters. In both, only ASCII characters act as delimiters.
NOT_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


class Stretches(NamedTuple):
    """Text spans, stored as half-open ranges of both word indices and byte offsets."""

    first_words: np.ndarray
    end_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def word_counts(self) -> np.ndarray:
        return self.end_words - self.first_words

    def where(self, selection: np.ndarray) -> "Stretches":
        return Stretches(*(values[selection] for values in self))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    The texts are concatenated into one UTF-8 buffer, each followed by a line break. `starts` and `ends` are the
    words' byte offsets in that buffer, and text `i` covers word indices `bounds[i]` to `bounds[i + 1]` (exclusive).

    A word is a run of `word_bytes`. If `split_between` is given, words are also split wherever a byte of the
    first class is followed by a byte of the second.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes,
        split_between: tuple[bytes, bytes] | None = None,
    ):
        self.texts: list[bytes] = texts.fill_null("").cast(pa.binary()).to_pylist()
        self._text_starts = lengths_to_bounds([len(text) + 1 for text in self.texts])
        # Pad the buffer so an 8-byte read from any offset in a word stays in bounds.
        self._buffer = b"\n".join([*self.texts, b" " * 8])
        boundaries = np.flatnonzero(np.diff(self._is_in(word_bytes), prepend=False))
        if split_between:
            splits = (
                np.flatnonzero(
                    self._is_in(split_between[0])[:-1]
                    & self._is_in(split_between[1])[1:]
                )
                + 1
            )
            boundaries = np.sort(
                np.concatenate([boundaries, np.repeat(splits, 2)]), kind="stable"
            )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words, ignoring ASCII punctuation and whitespace."""
        return cls(pc.utf8_lower(texts), ALPHANUMERIC)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return run_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing position-dependent hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._limb_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        extra_block_hashes = self._limb_hashes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += run_sums(
            extra_block_hashes, lengths_to_bounds(extra_block_counts)
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of every shingle of `width` words within a single text."""
        count = max(len(self.starts) - width + 1, 0)
        combined = np.full(count, width, np.uint64)
        for offset in range(width):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + count]
        first_words = np.flatnonzero(self.rows[:count] == self.rows[width - 1 :])
        return first_words, mix64(combined[first_words])

    def digests(self, spans: Stretches) -> np.ndarray:
        """Return a 128-bit digest of each span's words, as two columns of signed integers."""
        hashes = memoryview(self.hashes)
        word_ranges = zip(
            spans.first_words.tolist(), spans.end_words.tolist(), strict=True
        )
        digest_bytes = b"".join(
            [xxh3_128_digest(hashes[start:end]) for start, end in word_ranges]
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a string array."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        utf8_bytes = np.frombuffer(self._buffer, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        return to_binary_array(utf8_bytes, lengths).view(pa.string())

    def lines(self) -> Stretches:
        """Return the spans of lines that contain at least one word, excluding their line breaks."""
        ends = np.flatnonzero(np.frombuffer(self._buffer, np.uint8) == ord("\n"))
        starts = np.concatenate(([0], ends + 1))
        word_bounds = np.searchsorted(self.starts, starts)
        lines = Stretches(word_bounds[:-1], word_bounds[1:], starts[:-1], ends)
        return lines.where(lines.word_counts > 0)

    def locate(self, spans: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index and its start and end offsets within that text, in code points."""
        rows = np.searchsorted(self._text_starts, spans.starts, "right") - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._buffer, np.uint8) >> 6 == 0b10
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (self._text_starts[rows], spans.starts, spans.ends)
        )
        return rows, starts - text_starts, ends - text_starts

    def next_words(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first word that starts at or after each code point offset in its row's text."""
        char_starts = np.flatnonzero(np.frombuffer(self._buffer, np.uint8) >> 6 != 0b10)
        return self.starts.searchsorted(
            char_starts[char_starts.searchsorted(self._text_starts[rows]) + offsets]
        )

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table. The class must not include whitespace."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._is_in(table)), self._text_starts)
        )

    def _limb_hashes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=1)[
            offsets
        ]
        blocks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    def _is_in(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self._buffer.translate(table), bool)
