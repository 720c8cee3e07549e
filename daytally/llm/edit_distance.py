"""Levenshtein distance, optimised for near-duplicate lines."""

import math
from collections.abc import Sequence

import numpy as np

_COLUMNS_PER_CHECK = 32
_ANCHOR_CHARS = 8
_ANCHOR_REACH = 32
# Thresholds at which vectorization pays off: minimum misses, minimum remaining strings and maximum string length.
_MISSES = 4
_FEWEST_AT_ONCE = 32
_LONGEST_AT_ONCE = 4096
_HIGH_BIT_SHIFT = np.array(63, np.uint64)


def within_distances(
    query: str, candidates: Sequence[str], limits: Sequence[int]
) -> np.ndarray:
    """Evaluate `within_distance` for each candidate and its limit.

    Near-duplicates are fastest to check individually, so the vectorized path is used only once misses dominate.
    """
    is_match = np.zeros(len(candidates), bool)
    misses = 0
    for index, (candidate, limit) in enumerate(zip(candidates, limits, strict=True)):
        mostly_misses = misses >= max(_MISSES, index / 2)
        if (
            mostly_misses
            and len(candidates) - index >= _FEWEST_AT_ONCE
            and 0 < len(query) <= _LONGEST_AT_ONCE
        ):
            is_match[index:] = _within_distances_vectorized(
                query, candidates[index:], np.array(limits[index:])
            )
            break
        is_match[index] = within_distance(query, candidate, limit)
        misses += not is_match[index]
    return is_match


def within_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the strings differ by at most `limit` insertions, deletions and substitutions."""
    if abs(len(first) - len(second)) > limit:
        return False
    # Replacing every gap gives an upper bound. Tightening it gap by gap usually avoids the full computation.
    gaps = _gaps_between_anchors(first, second)
    max_gap_edits = sum(max(map(len, gap)) for gap in gaps)
    min_gap_edits = sum(abs(len(left) - len(right)) for left, right in gaps)
    for left, right in gaps:
        if min_gap_edits <= limit < max_gap_edits:
            distance = edit_distance(left, right)
            max_gap_edits -= max(len(left), len(right)) - distance
            min_gap_edits += distance - abs(len(left) - len(right))
    return (
        max_gap_edits <= limit
        or edit_distance(first, second, give_up_above=limit) <= limit
    )


def edit_distance(first: str, second: str, give_up_above: float = math.inf) -> int:
    """Return the exact distance, or exit early with a lower bound once that bound exceeds `give_up_above`.

    Each column of the dynamic programming matrix is stored as two bit vectors, its positive and negative vertical
    deltas (Myers, 1999). The bound is the column's cell on the diagonal leading to the final cell, since values
    never decrease along a diagonal.
    """
    shorter, longer = sorted([first, second], key=len)
    match_masks: dict[str, int] = {}
    for position, char in enumerate(longer):
        match_masks[char] = match_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = length_diff = len(longer) - len(shorter)
    for start in range(0, len(shorter), _COLUMNS_PER_CHECK):
        for char in shorter[start : start + _COLUMNS_PER_CHECK]:
            matches = match_masks.get(char, 0) | vert_neg
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
            ) & full_mask
            horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
            vert_pos = (
                (vert_pos & diag_zero) << 1 | full_mask ^ (diag_zero | horiz_pos)
            ) & full_mask
            vert_neg = horiz_pos & diag_zero
        column = min(start + _COLUMNS_PER_CHECK, len(shorter))
        prefix_mask = (1 << column + length_diff) - 1
        distance = (
            column
            + (vert_pos & prefix_mask).bit_count()
            - (vert_neg & prefix_mask).bit_count()
        )
        if distance > give_up_above:
            break
    return distance


def _within_distances_vectorized(
    query: str, candidates: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Run the `edit_distance` algorithm on all candidates at once, with bit vectors split into 64-bit words.

    Each word lags one column behind the previous word, whose carry it needs, so a diagonal takes 65 steps per word.
    Only words in the diagonal band reachable within the limit are computed (Ukkonen, 1985).
    """
    match_masks, codes = _build_match_masks_and_codes(query, candidates)
    n_words = len(match_masks)
    word_offsets = np.arange(len(match_masks))[:, None] * match_masks.shape[1]
    codes = np.pad(codes, [(n_words, n_words + _COLUMNS_PER_CHECK), (0, 0)])
    length_diffs = len(query) - np.array([len(candidate) for candidate in candidates])
    distances, start = np.abs(length_diffs), 0
    active = np.flatnonzero(distances <= limits)
    # For each word: positive and negative vertical deltas, then the horizontal deltas carried from the row above.
    state = np.zeros((4, n_words + 1, len(active)), np.uint64)
    state[0] = ~state[0]
    while len(active):
        diagonals = length_diffs[active]
        active_limits = limits[active]
        end = start + _COLUMNS_PER_CHECK
        top = max((start + (diagonals - active_limits).min() // 2) // 65, 0)
        bottom = min((end + (diagonals + active_limits).max() // 2) // 65 + 1, n_words)
        (vert_pos, vert_neg), (carry_pos, carry_neg) = (
            state[:2, top:bottom],
            state[2:, top : bottom + 1],
        )
        carry_pos[0], carry_neg[0] = 1, 0
        columns = np.arange(start, end)[:, None] - np.arange(top, bottom) + n_words
        diag_zero_masks = match_masks.take(
            codes[columns].take(active, axis=2) + word_offsets[top:bottom]
        )
        for diag_zero in diag_zero_masks:
            diag_zero |= vert_neg | carry_neg[:-1]
            diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            shifted_pos = horiz_pos + horiz_pos | carry_pos[:-1]
            np.bitwise_or(
                horiz_neg + horiz_neg | carry_neg[:-1],
                ~(diag_zero | shifted_pos),
                out=vert_pos,
            )
            np.bitwise_and(shifted_pos, diag_zero, out=vert_neg)
            np.right_shift(horiz_pos, _HIGH_BIT_SHIFT, out=carry_pos[1:])
            np.right_shift(horiz_neg, _HIGH_BIT_SHIFT, out=carry_neg[1:])

        words, bits = np.divmod(np.arange(start, end)[:, None] + diagonals, 65)
        diag_words = np.take_along_axis(
            diag_zero_masks, words.clip(top, bottom - 1)[:, None] - top, axis=1
        )[:, 0]
        rows = 64 * words + bits
        in_bounds = (
            (bits < 64) & (rows >= np.maximum(diagonals, 0)) & (rows < len(query))
        )
        distances[active] += (
            in_bounds & (diag_words.view(np.int64) >> bits & 1 == 0)
        ).sum(axis=0)
        still_active = np.flatnonzero(
            (distances[active] <= active_limits) & (rows[-1] < len(query))
        )
        active = active[still_active]
        state = state.take(still_active, axis=2)
        start = end
    return distances <= limits


def _build_match_masks_and_codes(
    query: str, candidates: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's match masks, indexed by word and character code, and one column of codes per candidate.

    Code 0 represents any character that does not occur in the query.
    """
    alphabet, alphabet_indexes = np.unique(
        _code_points([query])[0], return_inverse=True
    )
    code_lookup = np.zeros(alphabet[-1] + 2, np.uint16)
    code_lookup[alphabet] = np.arange(1, len(alphabet) + 1)
    rows = np.arange(len(query), dtype=np.uint64)
    match_masks = np.zeros(((len(query) + 63) // 64, len(alphabet) + 1), np.uint64)
    np.bitwise_or.at(match_masks, (rows // 64, alphabet_indexes + 1), 1 << rows % 64)
    return match_masks, code_lookup.take(_code_points(candidates).T, mode="clip")


def _code_points(strings: Sequence[str]) -> np.ndarray:
    """Return a zero-padded matrix of code points with one row per string."""
    return np.array(list(strings)).view(np.uint32).reshape(len(strings), -1)


def _gaps_between_anchors(first: str, second: str) -> list[tuple[str, str]]:
    """Greedily match short substrings in order and return the pairs of gaps between them, in roughly linear time."""
    gaps, first_offset, second_offset = [], 0, 0
    for start in range(0, len(first) - _ANCHOR_CHARS + 1, _ANCHOR_CHARS):
        anchor = first[start : start + _ANCHOR_CHARS]
        match_start = second.find(
            anchor,
            second_offset,
            second_offset + 2 * (start - first_offset) + _ANCHOR_REACH,
        )
        if match_start >= 0:
            if start > first_offset or match_start > second_offset:
                gaps.append(
                    (first[first_offset:start], second[second_offset:match_start])
                )
            first_offset = start + _ANCHOR_CHARS
            second_offset = match_start + _ANCHOR_CHARS
    return [*gaps, (first[first_offset:], second[second_offset:])]
