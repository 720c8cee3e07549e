"""Tests for shuffling documents into shards with a Feistel permutation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from daytally.errors import InvalidArgumentError
from daytally.llm.queries import shuffled_shards
from daytally.llm.sharding import FeistelPermutation, assign_shards, write_shards
from daytally.session import using_settings
from tests.llm.prose import with_conflicting_columns, write_tables
from tests.support import assert_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions)
        == list(range(size))
        == permutation.numbers(positions).tolist()
    )
    with pytest.raises(InvalidArgumentError):
        permutation.positions([size])


def test_permutation_decorrelates_adjacent_indices_varies_by_seed_and_supports_large_sizes():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10_000, seed).positions(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.numbers(
        large_permutation.positions([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]


def test_shard_and_slot_depend_on_id_rank_regardless_of_partitioning(spark, documents):
    ids = range(-50, 1450, 3)
    positions = (
        FeistelPermutation(len(ids), seed=3).positions(np.arange(len(ids))).tolist()
    )
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(ids, positions, strict=True)
    ]
    df = documents([(doc_id, "text") for doc_id in reversed(ids)])
    with using_settings(spark, NO_PARTITION_COALESCING):
        for partitioned_df in (df.coalesce(1), df.repartition(5)):
            assert_rows(
                assign_shards(partitioned_df, 7, seed=3).select(
                    "doc_id", "shard", "slot"
                ),
                expected,
            )


def test_edge_case_rows_get_unique_slot_with_size_and_checksum(spark, prose, tmp_path):
    rows = prose.odd_rows() + [(doc_id, "copy") for doc_id in range(100)]
    result = shuffled_shards(spark, write_tables(tmp_path, documents=rows))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_rows
    ]
    assert_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert sorted(row.slot * 40 + row.shard for row in result.collect()) == list(
        range(len(rows))
    )


def test_preserves_extra_columns_and_handles_empty_input(documents):
    df = with_conflicting_columns(documents([(1, "a")]), "Shard")
    (actual,) = assign_shards(df, 3).collect()
    assert actual.asDict() == {
        **df.drop("Shard").first().asDict(),
        "row_number": 0,
        "shard": 0,
        "slot": 0,
    }
    assert assign_shards(documents([]), 3).collect() == []


def test_written_shards_round_trip_in_slot_order(spark, documents, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    written_counts = Counter()
    with using_settings(spark, NO_PARTITION_COALESCING):
        write_shards(assign_shards(documents(rows), 3), str(tmp_path / "shards"))
    for shard, size in enumerate([67, 67, 66]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1 and [row["slot"] for row in shard_rows] == list(
            range(size)
        )
        written_counts.update((row["doc_id"], row["text"]) for row in shard_rows)
    assert written_counts == Counter(rows)
