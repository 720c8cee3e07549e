"""Find live data files and compaction candidates, and reconcile storage with the metadata."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import time_literal
from daytally.functions.statistics import row_count
from daytally.lineage.snapshots import PRESENT_STATUSES, flag_lineage
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.tables.task_sizes import MIB

# The typical compaction target size for table formats.
_TARGET_FILE_BYTES = 512 * MIB
# Files below this fraction of the target size count as small.
_SMALL_FILE_RATIO = 0.75


def find_live_files(
    snapshots: DataFrame, snapshot_log: DataFrame, file_entries: DataFrame
) -> DataFrame:
    """Return the files marked added or existing, and never deleted, in each table's current lineage."""
    lineage = stage_lookup(
        flag_lineage(snapshots, snapshot_log)
        .filter("is_current_ancestor")
        .select("snapshot_id", "table_name")
    )
    entries = join_lookup(file_entries, lineage, ["snapshot_id"], "inner")
    file_key = ["table_name", "file_path"]
    deleted = stage_lookup(
        entries.filter(F.col("status") == "deleted").select(file_key).distinct()
    )
    live = join_lookup(
        entries.filter(F.col("status").isin(PRESENT_STATUSES)),
        deleted,
        file_key,
        "anti",
    )
    return live.select(
        "file_path",
        "snapshot_id",
        "table_name",
        "partition_date",
        "record_count",
        "file_size_in_bytes",
    )


def find_compaction_candidates(
    live_files: DataFrame,
    target_bytes: int = _TARGET_FILE_BYTES,
    min_small_files: int = 5,
) -> DataFrame:
    """Return partitions with at least `min_small_files` small files, and how many files those would compact into."""
    size = F.col("file_size_in_bytes")
    is_small = size < int(target_bytes * _SMALL_FILE_RATIO)
    output_file_count = F.call_function(
        "div", F.col("small_bytes") + (target_bytes - 1), F.lit(target_bytes)
    )
    return (
        live_files.groupBy("table_name", "partition_date")
        .agg(
            row_count("live_files"),
            F.count_if(is_small).alias("small_files"),
            F.sum(F.when(is_small, size)).alias("small_bytes"),
        )
        .filter(F.col("small_files") >= min_small_files)
        .withColumn("planned_files", F.greatest(output_file_count, F.lit(1)))
    )


def audit_storage(
    stored_files: DataFrame, file_entries: DataFrame, settled_before: str | datetime
) -> DataFrame:
    """Report orphan files, missing files and size mismatches. Deletes nothing.

    Untracked files modified at or after `settled_before` are skipped, as they may belong to an in-progress write.
    """
    expected = file_entries.groupBy("file_path").agg(
        F.max("file_size_in_bytes").alias("expected_bytes")
    )
    finding = (
        F.when(
            F.col("expected_bytes").isNull()
            & (F.col("modified_at") < time_literal(settled_before)),
            "orphan",
        )
        .when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") != F.col("expected_bytes"), "wrong_size")
    )
    return (
        stored_files.join(expected, "file_path", "full")
        .select(
            "file_path",
            finding.alias("finding"),
            "expected_bytes",
            F.col("size_bytes").alias("stored_bytes"),
        )
        .filter(F.col("finding").isNotNull())
    )
