"""Snapshot history and size metrics for every table in the exported metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.lineage.ancestry import (
    SNAPSHOT_KEY,
    sum_over_ancestors,
    sum_over_descendants,
)
from daytally.lineage.rings import sum_with_cycle_handling
from daytally.operators.joins import join_lookup, stage_lookup

PRESENT_STATUSES = ["added", "existing"]


def flag_current(snapshots: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Add `is_current`, true for the snapshot referenced by each table's latest log entry."""
    latest_snapshot_id = F.max_by(
        "snapshot_id", F.struct("made_current_at", "entry_id")
    ).alias("snapshot_id")
    current = snapshot_log.groupBy("table_name").agg(
        latest_snapshot_id, F.lit(True).alias("is_current")
    )
    lineage = snapshots.select(*SNAPSHOT_KEY, "parent_id", "committed_at")
    return lineage.join(current, SNAPSHOT_KEY, "left").fillna({"is_current": False})


def flag_lineage(snapshots: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Add `is_current_ancestor`, true for each table's current snapshot and its ancestors."""
    flagged = flag_current(snapshots, snapshot_log).withColumn(
        "is_current", F.col("is_current").cast("bigint")
    )
    return sum_with_cycle_handling(
        sum_over_descendants, flagged, ["is_current"]
    ).select(
        *SNAPSHOT_KEY,
        "parent_id",
        (F.col("is_current") > 0).alias("is_current_ancestor"),
    )


def build_snapshot_history(snapshots: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Return every log entry with its snapshot's parent and whether that snapshot is in the current lineage."""
    entries = join_lookup(
        snapshot_log, stage_lookup(flag_lineage(snapshots, snapshot_log)), SNAPSHOT_KEY
    )
    return entries.fillna({"is_current_ancestor": False}).select(
        "entry_id",
        "table_name",
        "made_current_at",
        "snapshot_id",
        "parent_id",
        "is_current_ancestor",
    )


def compute_snapshot_totals(snapshots: DataFrame, file_entries: DataFrame) -> DataFrame:
    """Count the files and records each snapshot added and deleted, and the table's totals as of that snapshot."""

    def sum_where(statuses: list[str], amount: Column) -> Column:
        return F.sum(F.when(F.col("status").isin(statuses), amount).otherwise(0))

    aggregations = {}
    for unit, amount in (("files", F.lit(1)), ("records", F.col("record_count"))):
        aggregations[f"added_{unit}"] = sum_where(["added"], amount)
        aggregations[f"deleted_{unit}"] = sum_where(["deleted"], amount)
        aggregations[f"total_{unit}"] = sum_where(PRESENT_STATUSES, amount) - sum_where(
            ["deleted"], amount
        )
    snapshot_counts = file_entries.groupBy("snapshot_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    changes = snapshots.join(snapshot_counts, "snapshot_id", "left").fillna(
        0, list(aggregations)
    )
    cumulative_cols = ["depth", "total_files", "total_records"]
    return sum_with_cycle_handling(
        sum_over_ancestors,
        changes.withColumn("depth", F.lit(1).cast("bigint")),
        cumulative_cols,
    ).select(
        "snapshot_id",
        "table_name",
        "operation",
        "added_files",
        "deleted_files",
        "added_records",
        "deleted_records",
        *cumulative_cols,
    )
