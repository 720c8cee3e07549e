"""Tests for the CPU and memory cost of line fingerprints and for computing blocking keys in chunks."""

import tracemalloc
from functools import partial
from time import thread_time
from timeit import repeat

import numpy as np
import pytest

from daytally.llm.arrays import random_keys
from daytally.llm.line_prints import blocks_of, outlines_of, sketches_of


def test_blocking_keys_for_long_lines_cost_less_than_one_scan_per_hash_function(prose):
    lines = [prose.text(100) for _ in range(500)]
    hashes = random_keys(sum(map(len, lines)), seed=1)
    keys = random_keys(256, seed=2)
    baseline_seconds = min(
        repeat(
            lambda: [(hashes * key).min() for key in keys], timer=thread_time, number=1
        )
    )
    assert (
        min(repeat(lambda: blocks_of(lines, 0.85), timer=thread_time, number=1))
        < 0.8 * baseline_seconds
    )


def test_chunked_blocking_keys_match_full_computation(prose):
    lines = ["a", "la " * 200 + "la", *(prose.text(words) for words in range(1, 120))]
    chunks = [
        blocks_of(lines, 0.85, block_range)
        for block_range in (range(1), range(1, 43), range(43, 128))
    ]
    assert np.array_equal(np.hstack(chunks), blocks_of(lines, 0.85))


@pytest.mark.parametrize(
    "prints_of", [partial(blocks_of, threshold=0.85), outlines_of, sketches_of]
)
def test_batch_hashing_uses_bounded_memory_and_matches_per_line_hashing(
    prose, prints_of
):
    lines = [
        "a",
        "é \U0001f33f",
        "la " * 200 + "la",
        *(prose.text(prose.randint(1, 400)) for _ in range(800)),
    ]
    tracemalloc.start()
    try:
        batch_hashes = prints_of(lines)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        batch_hashes, np.vstack([prints_of([line]) for line in lines])
    )
    assert peak_bytes < 16 * sum(map(len, lines))
