"""Row deduplication. Rows are duplicates if all their columns match under null-safe equality."""

from collections.abc import Collection
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from daytally.functions.dates import time_literal, to_utc_time
from daytally.operators.joins import broadcast_limit
from daytally.tables.partitioning import Partition
from daytally.tables.snapshot import Slice, Snapshot
from daytally.tables.table import Table

_DEDUPLICATE_MODE = "remove_repeats"
_BYTES_PER_HASH = 16
_MOST_TIME_RANGES = 64


def remove_repeats(
    table: Table, partitions: Collection[Partition] | None = None
) -> int:
    """Deduplicate `partitions` (default: all) in one commit. Return the number of rows removed.

    Partitions that have not changed since they were last deduplicated are skipped.
    """
    snapshot = table.snapshot()
    changed_partitions = {
        slice_.partition
        for slice_ in snapshot.slices_in(partitions)
        if slice_.mode != _DEDUPLICATE_MODE
    }
    if not changed_partitions:
        return 0
    slices = snapshot.slices_in(changed_partitions)
    return table.rewrite(
        slices,
        snapshot.read(slices).distinct(),
        _DEDUPLICATE_MODE,
        rebalance=len(changed_partitions) > 1,
    )


def append_new_rows(table: Table, rows: DataFrame) -> int:
    """Append the distinct `rows` that are not already in the table. Return the number of rows appended."""
    snapshot = table.snapshot()
    existing_df = read_duplicate_candidates(snapshot, snapshot.slices_in(None), rows)
    combined_df = rows.withColumn("_stored", F.lit(False)).unionByName(
        existing_df.withColumn("_stored", F.lit(True))
    )
    deduplicated_df = combined_df.groupBy(rows.columns).agg(
        F.bool_or("_stored").alias("_stored")
    )
    return table.append(deduplicated_df.filter(~F.col("_stored")).drop("_stored"))


def read_duplicate_candidates(
    snapshot: Snapshot, slices: Collection[Slice], rows: DataFrame
) -> DataFrame:
    """Read all duplicates of `rows` from `slices`, possibly with false positives, without shuffling stored rows.

    Duplicates always share a partition, so all other partitions are pruned. Rows are then grouped by
    partition and, for tables partitioned by a timestamp's day, by hour. The groups with the fewest input
    rows, such as earlier hours with late-arriving data, are filtered by row hash, up to the broadcast
    limit. Only the remaining groups are returned without a hash filter. The time ranges of `rows` are
    pushed down to the scan, which skips most pages of the sorted files.
    """
    if not slices:
        return snapshot.read(slices)
    rows = rows.to(snapshot.schema)
    partitioning = snapshot.partitioning
    partition = partitioning.value(rows) if partitioning else F.lit(None).cast("int")
    timestamp = (
        to_utc_time(rows, partitioning.day_of)
        if partitioning and partitioning.day_of
        else F.lit(None).cast("timestamp_ntz")
    )
    group_key = F.xxhash64(partition, F.hour(timestamp))
    row_hash = F.xxhash64(*rows.columns)
    group_stats_df = rows.groupBy(
        partition.alias("partition"), group_key.alias("key")
    ).agg(
        F.count("*").alias("rows"),
        F.min(timestamp).alias("first"),
        F.max(timestamp).alias("last"),
    )
    sparse_groups = []
    dense_groups = []
    hash_budget = broadcast_limit(snapshot.spark) // _BYTES_PER_HASH
    for group in sorted(group_stats_df.collect(), key=lambda group: group.rows):
        hash_budget -= group.rows
        (sparse_groups if hash_budget >= 0 else dense_groups).append(group)

    def read_group_partitions(groups: list[Row]) -> DataFrame:
        partitions = {group.partition for group in groups}
        df = snapshot.read(
            [slice_ for slice_ in slices if slice_.partition in partitions]
        )
        return (
            df.filter(_in_time_ranges(snapshot.schema[partitioning.day_of], groups))
            if partitioning and partitioning.day_of
            else df
        )

    is_dense = group_key.isin([group.key for group in dense_groups])
    hashes_df = F.broadcast(rows.filter(~is_dense).select(row_hash.alias("_hash")))
    matched_df = (
        read_group_partitions(sparse_groups)
        .filter(~is_dense)
        .join(hashes_df, row_hash == F.col("_hash"), "semi")
    )
    return matched_df.union(read_group_partitions(dense_groups).filter(is_dense))


def _in_time_ranges(column: StructField, groups: list[Row]) -> Column:
    """Build a predicate matching nulls and timestamps between any group's `first` and `last`.

    If there are too many ranges, they are merged so that only the widest gaps are excluded.
    """
    intervals = sorted((group.first, group.last) for group in groups if group.first)
    gap_indices = sorted(
        range(1, len(intervals)),
        key=lambda i: intervals[i][0] - intervals[i - 1][1],
        reverse=True,
    )
    bounds = sorted({0, *gap_indices[: _MOST_TIME_RANGES - 1], len(intervals)})
    timestamp = F.col(column.name)
    literal = partial(time_literal, data_type=column.dataType)
    predicates = (
        timestamp.between(literal(intervals[start][0]), literal(intervals[end - 1][1]))
        for start, end in pairwise(bounds)
    )
    return reduce(or_, predicates, timestamp.isNull())
