"""Locality-sensitive hashes for finding lines within a small edit distance, whether words or single characters differ.

A *block* is a blocking key built from a few MinHashes of character n-grams, combined in order of their position in the
line (Order MinHash; Marçais, DeBlasio, Pandey and Kingsford, 2019). Two lines share a block if no edit affects those
MinHashes. Short lines use several short n-grams, since edits may leave no long n-gram intact. Long lines use fewer,
longer n-grams, since most short n-grams are common to all of them.

A *sketch* filters out most chance block collisions before the edit distance is computed. A *fingerprint*
(`outlines_of`) is a smaller, more permissive sketch that is cheap enough to shuffle with every block.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    random_keys,
    concat_ranges,
    run_bounds,
    run_ids,
)

BLOCKS = 128
# (n-gram width, MinHash count) for lines of about 8, 16, 32, ... characters. The last applies to all longer lines.
_BLOCK_CONFIGS = ((2, 8), (2, 7), (2, 6), (3, 4), (4, 3), (7, 2))
# With these configs, about 99% of pairs at this similarity share a block, assuming randomly positioned edits.
_REFERENCE_THRESHOLD = 0.85
_MAX_NGRAM_WIDTH = max(width for width, _ in _BLOCK_CONFIGS)
_POSITION_BITS = 16
# Wider n-grams match only within the same quarter of their lines, or long lines would share too many by chance.
# Edits that shift text across zone boundaries invalidate fewer n-grams than scattered edits do.
_ZONES, _ZONED_FROM_WIDTH = 4, 4
_ZONE_KEYS = random_keys(_ZONES, seed=0)
_SLOT_BITS, _SLOTS_PER_GRAM = 13, 4
# A chunk's n-grams are scanned many times, so their arrays should fit in the CPU cache.
_CHUNK_CHARS = 32_000

_MAP_WIDTH, _MAP_WORDS = 3, 8
_SAMPLE_WIDTH, _SAMPLES = 5, 256
_MARGIN_STDDEVS = 3.5
# Below this length the bitmap is sparse enough to filter without the MinHash samples.
_MIN_SAMPLING_CHARS = 48
_LOW_BITS = np.uint64(0x1111111111111111)

FINGERPRINT_WORDS = 8
_OUTLINE_WIDTH = 4
_OUTLINE_BITS = 64 * FINGERPRINT_WORDS
# Number of n-grams expected to set half the bits. Longer lines are downsampled to this size.
_FINGERPRINT_NGRAMS = _OUTLINE_BITS * math.log(2)
_FINGERPRINT_STDDEVS = 4.5


def max_edit_distances(threshold: float, lengths: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance between near-duplicates, given the length of the longer line."""
    return np.floor((1 - threshold) * lengths + 1e-6)


def length_levels(lengths: np.ndarray, block: np.ndarray | int) -> np.ndarray:
    """Map lengths to log2-scale levels. Lines share a block only if their levels have the same integer part.

    Level boundaries are staggered across blocks, so lines of similar length use the same config in most blocks.
    """
    return np.maximum(np.log2(lengths) - 3 + block / BLOCKS, 0)


def blocks_of(
    lines: list[str], threshold: float, wanted: range = range(BLOCKS)
) -> np.ndarray:
    """Return a row of 64-bit blocking keys per line, tuned so lines at this edit similarity nearly always share one.

    A block's value does not depend on which other blocks are in `wanted`.
    """
    order = np.argsort([len(line) for line in lines])
    ngrams = _NGrams([lines[row] for row in order])
    levels = length_levels(ngrams.lengths, np.array(wanted)[:, None]).astype(np.uint64)
    config_ids = np.minimum(levels, len(_BLOCK_CONFIGS) - 1).view(np.int64)
    blocks = np.empty_like(levels)
    for config_id, base_config in enumerate(_BLOCK_CONFIGS):
        width, n_minhashes = _adjust_block_config(threshold, *base_config)
        # Lines using this config have at least four n-grams per bin, and each bin supplies one block.
        n_bins = 1 << config_id
        keys = (
            random_keys(BLOCKS * n_minhashes, seed=config_id + 1).reshape(
                BLOCKS, n_minhashes
            )[::n_bins]
            | 1
        )
        for start, end in ngrams.portions(
            config_ids[-1].searchsorted(config_id),
            config_ids[0].searchsorted(config_id + 1),
        ):
            uses_config = config_ids[:, start:end] == config_id
            rows = np.flatnonzero(uses_config.any(axis=1))
            scans, bin_ids = np.divmod(rows + wanted.start, n_bins)
            bin_hashes = _hash_in_order(
                _select_bin_minima(
                    *ngrams.hashes(width, start, end),
                    keys[scans[0] : scans[-1] + 1].T,
                    config_id,
                )
            )
            block_hashes = bin_hashes[scans - scans[0], :, bin_ids]
            blocks[rows, start:end] = np.where(
                uses_config[rows], block_hashes, blocks[rows, start:end]
            )
    return mix64(blocks + levels + random_keys(BLOCKS, seed=0)[wanted, None]).T[
        np.argsort(order)
    ]


def sketches_of(lines: list[str]) -> np.ndarray:
    """Return one sketch per line: its length, a bitmap of its short n-grams, and 4-bit MinHashes of longer ones."""
    ngrams = _NGrams(lines)
    packed = np.vstack(
        [_sketch_chunk(ngrams, *chunk) for chunk in ngrams.portions(0, len(lines))]
    )
    return np.column_stack([ngrams.lengths.view(np.uint64), packed.view(np.uint64)])


def may_be_similar(
    sketches: np.ndarray, others: np.ndarray, threshold: float
) -> np.ndarray:
    """Compare sketches row by row and return a mask of candidate near-duplicates.

    An edit removes at most n n-grams and changes the length by at most one, so the length and bitmap filters have no
    false negatives. The MinHash filter tolerates far more mismatches than random edits are expected to cause.
    """
    sketches, others = np.broadcast_arrays(sketches, others)
    max_lengths = np.maximum(sketches[:, 0], others[:, 0])
    max_edits = max_edit_distances(threshold, max_lengths)
    is_candidate = max_lengths - np.minimum(sketches[:, 0], others[:, 0]) <= max_edits

    rows = np.flatnonzero(is_candidate & (max_lengths >= _MIN_SAMPLING_CHARS))
    diff_bits = sketches[rows, 1 + _MAP_WORDS :] ^ others[rows, 1 + _MAP_WORDS :]
    diff_bits |= diff_bits >> 2
    p_mismatch = 15 / 16 * (1 - _minhash_match_probability(threshold, _SAMPLE_WIDTH))
    max_mismatches = _SAMPLES * p_mismatch + _MARGIN_STDDEVS * math.sqrt(
        _SAMPLES * p_mismatch * (1 - p_mismatch)
    )
    is_candidate[rows] = (
        _count_bits((diff_bits | diff_bits >> 1) & _LOW_BITS) <= max_mismatches
    )

    rows = np.flatnonzero(is_candidate)
    left = sketches[rows, 1 : 1 + _MAP_WORDS]
    right = others[rows, 1 : 1 + _MAP_WORDS]
    is_candidate[rows] = (
        np.maximum(_count_bits(left & ~right), _count_bits(right & ~left))
        <= _MAP_WIDTH * max_edits[rows]
    )
    return is_candidate


def outlines_of(lines: list[str]) -> np.ndarray:
    """Return one fingerprint per line: an n-gram bitmap with at most about half of its bits set."""
    ngrams = _NGrams(lines)
    bitmap = np.zeros(len(lines) * _OUTLINE_BITS, bool)
    for start, end in ngrams.portions(0, len(lines)):
        hashes, bounds = ngrams.hashes(_OUTLINE_WIDTH, start, end)
        counts = np.diff(bounds)
        cutoffs = (_FINGERPRINT_NGRAMS / counts * 2**32).astype(np.uint64)
        sampled = np.flatnonzero(hashes >> 32 < np.repeat(cutoffs, counts))
        bits = (hashes & _OUTLINE_BITS - 1).view(np.int64) + np.repeat(
            np.arange(start, end) * _OUTLINE_BITS, counts
        )
        bitmap[bits.take(sampled)] = True
    return np.packbits(bitmap).view(np.uint64).reshape(-1, FINGERPRINT_WORDS)


def fingerprint_tolerance(lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Return the Hamming distance tolerance for each line length.

    Two fingerprints match if their distance is within the sum of their tolerances, which is well above the distance
    that edits are expected to cause.
    """
    load = (
        np.minimum(np.arange(_OUTLINE_BITS) + _OUTLINE_WIDTH - 1, _FINGERPRINT_NGRAMS)
        / _OUTLINE_BITS
    )
    similarity = min(threshold, _REFERENCE_THRESHOLD)
    p_edited = 1 - similarity**_OUTLINE_WIDTH
    p_mismatch = 2 * np.exp(-load) * (1 - np.exp(-p_edited * load))
    # The edit count is bounded, so sparse fingerprints vary less than independent bits would. More edits add variance.
    n_stddevs = (
        _FINGERPRINT_STDDEVS
        * (load / load[-1]) ** 0.25
        * _REFERENCE_THRESHOLD
        / similarity
    )
    max_distances = _OUTLINE_BITS * p_mismatch + n_stddevs * np.sqrt(
        _OUTLINE_BITS * p_mismatch * (1 - p_mismatch)
    )
    return np.ceil(max_distances / 2).astype(np.uint64).take(lengths, mode="clip")


def hamming_distances(fingerprints: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise Hamming distances. For speed, a row's eight popcounts are summed within one integer (SWAR)."""
    counts = np.bitwise_count(fingerprints ^ others).view(np.uint64).ravel()
    byte_mask = np.uint64(0x00FF00FF00FF00FF)
    return ((counts & byte_mask) + (counts >> 8 & byte_mask)) * np.uint64(
        0x0001000100010001
    ) >> 48


class _NGrams:
    """Character n-grams for a batch of lines, padded so that every character appears in the same number of n-grams."""

    def __init__(self, lines: list[str]):
        self.lengths = np.array([len(line) for line in lines], np.int64)
        self._starts = lengths_to_bounds(self.lengths + _MAX_NGRAM_WIDTH)
        self._chars = np.frombuffer(
            ("\n" * _MAX_NGRAM_WIDTH).join(["", *lines, ""]).encode("utf-32-le"),
            np.uint32,
        )

    def portions(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Split a range of lines into chunks of whole lines."""
        return pairwise(
            (start + run_bounds(self._starts[start:end] // _CHUNK_CHARS)).tolist()
        )

    def hashes(self, width: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-line bounds for a range of lines. Repeats within a line get distinct hashes."""
        chars = self._chars[
            self._starts[start] : self._starts[end] + _MAX_NGRAM_WIDTH
        ].astype(np.uint64)
        counts = self.lengths[start:end] + width - 1
        offsets = self._starts[start : end + 1] - self._starts[start]
        window_hashes = _window_hashes(chars, width)
        overlaps_line = np.ones(len(window_hashes), bool)
        overlaps_line[offsets[:, None] + np.arange(_MAX_NGRAM_WIDTH - width + 1)] = (
            False
        )
        hashes = window_hashes[overlaps_line]
        if width >= _ZONED_FROM_WIDTH:
            zone_sizes = np.diff(counts[:, None] * np.arange(_ZONES + 1) // _ZONES)
            hashes += np.repeat(
                np.full(zone_sizes.shape, _ZONE_KEYS), zone_sizes.ravel()
            )
        bounds = lengths_to_bounds(counts)
        candidates = _find_repeat_candidates(hashes, bounds)
        repeated, prior_counts = _count_repeats(
            hashes[candidates], np.diff(candidates.searchsorted(bounds))
        )
        hashes[candidates[repeated]] += prior_counts
        return mix64(hashes), bounds


def _sketch_chunk(ngrams: _NGrams, start: int, end: int) -> np.ndarray:
    hashes, bounds = ngrams.hashes(_MAP_WIDTH, start, end)
    bitmap = np.zeros((end - start, 64 * _MAP_WORDS), bool)
    bitmap[run_ids(np.diff(bounds)), (hashes & bitmap.shape[1] - 1).view(np.int64)] = (
        True
    )

    hashes, bounds = ngrams.hashes(_SAMPLE_WIDTH, start, end)
    hashes, keys = (
        hashes.astype(np.uint32),
        random_keys(_SAMPLES, seed=0).astype(np.uint32) | 1,
    )
    minhashes = np.vstack(
        [
            np.minimum.reduceat(key_batch * hashes, bounds[:-1], axis=1)
            for key_batch in keys.reshape(-1, 4, 1)
        ]
    )
    samples = (mix64(minhashes.T.astype(np.uint64, order="C")) >> 60).astype(np.uint8)
    return np.hstack(
        [np.packbits(bitmap, axis=1), samples[:, 0::2] << 4 | samples[:, 1::2]]
    )


def _window_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` characters by combining the hashes of its halves."""
    if width == 1:
        return chars * GOLDEN_GAMMA
    half = width // 2
    half_hashes = _window_hashes(chars, half)
    combined = half_hashes[:-half] * GOLDEN_GAMMA ** np.array([half], np.uint64)
    combined += half_hashes[half:]
    if width % 2:
        combined = combined[:-1]
        combined += chars[width - 1 :]
        combined *= GOLDEN_GAMMA
    return combined


def _find_repeat_candidates(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the positions of all hashes repeated within a line, plus a few false positives. Only these need sorting.

    Duplicates are detected as hash table collisions: they map to the same slot, which stores only one position.
    """
    slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
    slots += np.repeat(bounds[:-1] * _SLOTS_PER_GRAM, np.diff(bounds))
    positions = np.arange(len(hashes), dtype=np.uint32)
    table = np.empty(len(hashes) * _SLOTS_PER_GRAM + 2**_SLOT_BITS, np.uint32)
    table[slots] = positions
    stored_positions = table.take(slots)
    is_candidate = stored_positions != positions
    overwritten = np.flatnonzero(is_candidate)
    colliding = stored_positions.take(overwritten).astype(np.int64)
    is_candidate[colliding[hashes.take(colliding) == hashes.take(overwritten)]] = True
    return np.flatnonzero(is_candidate)


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes seen earlier in the same line, and the number of prior occurrences of each.

    The index is packed into the low bits to avoid an argsort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = np.repeat(random_keys(len(counts), seed=1), counts)
    tagged += hashes
    tagged &= ~index_mask
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    repeats = np.flatnonzero(tagged[1:] ^ tagged[:-1] <= index_mask) + 1
    order = (tagged & index_mask).view(np.int64)
    repeats = repeats[hashes[order[repeats]] == hashes[order[repeats - 1]]]
    return order[repeats], concat_ranges(
        1, np.diff(run_bounds(repeats - np.arange(len(repeats))))
    ).view(np.uint64)


def _select_bin_minima(
    hashes: np.ndarray, bounds: np.ndarray, keys: np.ndarray, bin_bits: int
) -> np.ndarray:
    """Return the minimum rank, packed with its position, for each key, line and bin.

    The high bits of a rank select its bin, so a single scan of a line yields a MinHash for as many blocks as there
    are bins (one permutation hashing; Li, Owen and Zhang, 2012).
    """
    counts = np.diff(bounds)
    shifted_hashes = hashes << _POSITION_BITS
    positions = concat_ranges(0, counts).view(np.uint64) & (1 << _POSITION_BITS) - 1
    bin_offsets = np.repeat(np.arange(len(counts), dtype=np.uint64) << bin_bits, counts)
    minima = np.full(
        (keys.size, len(counts) << bin_bits), np.iinfo(np.uint64).max, np.uint64
    )
    ranks = np.empty_like(bin_offsets)
    bins = np.empty_like(bin_offsets)
    shift = np.array(64 - bin_bits, np.uint64)
    for key, key_minima in zip(keys.flat, minima, strict=True):
        np.multiply(shifted_hashes, key, out=ranks)
        ranks |= positions
        np.right_shift(ranks, shift, out=bins)
        bins |= bin_offsets
        np.minimum.at(key_minima, bins.view(np.int64), ranks)
    return minima.reshape(*keys.shape, len(counts), -1)


def _hash_in_order(minhashes: np.ndarray) -> np.ndarray:
    """Hash the MinHashes and their relative order along the first axis, ignoring absolute positions."""
    positions = minhashes.astype(np.uint16)
    order = np.zeros(minhashes.shape[1:], np.uint32)
    for left, right in combinations(positions, 2):
        order += order + (left < right)
    return (minhashes >> _POSITION_BITS).sum(axis=0) + order * GOLDEN_GAMMA


def _adjust_block_config(
    threshold: float, width: int, n_minhashes: int
) -> tuple[int, int]:
    """Reduce the n-gram width or MinHash count until a block is as likely to match as at the reference threshold."""
    target_probability = (
        _minhash_match_probability(_REFERENCE_THRESHOLD, width) ** n_minhashes
    )
    while (
        _minhash_match_probability(threshold, width) ** n_minhashes < target_probability
        and width * n_minhashes > 1
    ):
        width, n_minhashes = (
            (width - 1, n_minhashes)
            if width > n_minhashes
            else (width, n_minhashes - 1)
        )
    return width, n_minhashes


def _minhash_match_probability(similarity: float, width: int) -> float:
    """Return the probability that two lines have the same MinHash, assuming randomly positioned edits."""
    p_intact = similarity**width
    return p_intact / (2 - p_intact)


def _count_bits(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.uint16)
