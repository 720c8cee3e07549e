"""Compaction of small data files into fewer, larger ones."""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from daytally.errors import InvalidArgumentError
from daytally.tables.partitioning import Partition
from daytally.tables.snapshot import Slice, Snapshot
from daytally.tables.table import Table
from daytally.tables.task_sizes import TARGET_FILE_BYTES

# Query planning time grows with the number of scans in a job.
_SCANS_PER_JOB = 32
# Shuffle partitions per table partition, so that table partitions rarely hash to the same task.
_HASH_SPREAD = 4

# Maps each small file in a partition to its size in bytes.
_SmallFiles = dict[Slice, int]
_Job = tuple[DataFrame, dict[str, str]]


def compact(
    table: Table,
    partitions: Collection[Partition] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact small files in `partitions` (default: all) in one commit. Return the number of files replaced.

    A file is small if it is under half the target size. Larger files are skipped, as are
    partitions whose file count would not decrease.
    """
    if target_bytes <= 0:
        raise InvalidArgumentError("The target file size must be positive")
    snapshot = table.snapshot()
    small_files = defaultdict(dict)
    for file, size in snapshot.list_files(
        snapshot.slices_in(partitions), smaller_than=target_bytes // 2
    ).items():
        small_files[file.partition][file] = size
    to_compact = [
        files
        for files in small_files.values()
        if math.ceil(sum(files.values()) / target_bytes) < len(files)
    ]
    if to_compact:
        table.repack(
            _flatten_files(to_compact), _plan_jobs(snapshot, to_compact, target_bytes)
        )
    return len(_flatten_files(to_compact))


def _plan_jobs(
    snapshot: Snapshot, partitions: list[_SmallFiles], target_bytes: int
) -> list[_Job]:
    small = [files for files in partitions if sum(files.values()) <= target_bytes]
    large = [files for files in partitions if sum(files.values()) > target_bytes]
    jobs, to_pack = (
        ([_plan_shuffle_job(snapshot, small)], large)
        if len(small) > 1
        else ([], partitions)
    )
    starts = range(0, len(to_pack), _SCANS_PER_JOB)
    return jobs + [
        _plan_bin_pack_job(
            snapshot, to_pack[start : start + _SCANS_PER_JOB], target_bytes
        )
        for start in starts
    ]


def _plan_bin_pack_job(
    snapshot: Snapshot, partitions: Sequence[_SmallFiles], target_bytes: int
) -> _Job:
    """Plan a shuffle-free compaction: one scan per partition, with each task reading the data for one output file."""
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    return reduce(DataFrame.union, map(snapshot.read, partitions)), spark_conf


def _plan_shuffle_job(snapshot: Snapshot, partitions: Sequence[_SmallFiles]) -> _Job:
    """Plan a single scan and shuffle to compact any number of partitions that each fit in one file."""
    df = snapshot.read(_flatten_files(partitions))
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            len(partitions) * _HASH_SPREAD
        )
    }
    return df.repartition(snapshot.partitioning.value(df)), spark_conf


def _flatten_files(partitions: Sequence[_SmallFiles]) -> list[Slice]:
    return [file for files in partitions for file in files]
