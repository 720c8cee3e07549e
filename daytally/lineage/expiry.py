"""Find the data files that can be deleted once old snapshots expire.

Joining every retained snapshot to its ancestors would be quadratic in the lineage depth. Instead, the
retained snapshots are numbered in depth-first order, so those in any snapshot's subtree form one
contiguous *interval*. A file entry marks its file as present or deleted over its snapshot's interval.
A file is still needed if some position is covered by a present interval and by no deleted interval.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daytally.functions.dates import time_literal
from daytally.lineage.ancestry import sum_over_ancestors, sum_over_descendants
from daytally.lineage.rings import sum_with_cycle_handling
from daytally.lineage.snapshots import PRESENT_STATUSES, flag_current
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.operators.staging import stage

# Number of hash buckets for a snapshot's children. Each is numbered in its own window partition.
_SIBLING_GROUPS = 4096
# Positions per segment when sweeping a file's intervals. Each segment is its own window partition.
_STRETCH = 65_536


def plan_expiry(
    snapshots: DataFrame,
    snapshot_log: DataFrame,
    file_entries: DataFrame,
    keep_since: str | datetime,
) -> DataFrame:
    """List files not visible to any snapshot that is current or committed at or after `keep_since`. Deletes nothing."""
    is_retained = F.col("is_current") | (
        F.col("committed_at") >= time_literal(keep_since)
    )
    initial_intervals = {
        "start": F.lit(0).cast("bigint"),
        "width": is_retained.cast("bigint"),
    }
    unlabeled = (
        flag_current(snapshots, snapshot_log)
        .withColumns(initial_intervals)
        .drop("is_current")
    )
    labeled = sum_with_cycle_handling(
        lambda forest, _: _label_retained_intervals(forest),
        unlabeled,
        list(initial_intervals),
    )
    intervals = labeled.select(
        "snapshot_id", "start", (F.col("start") + F.col("width")).alias("stop")
    )
    files = _sweep_file_visibility(
        _build_interval_events(
            join_lookup(file_entries, stage_lookup(intervals), ["snapshot_id"])
        )
    )
    return files.filter(~F.col("is_seen")).select("file_path", "file_size_in_bytes")


def _label_retained_intervals(snapshots: DataFrame) -> DataFrame:
    """Compute the interval `start` and `width` for retained snapshots (input `width` of 1) and their ancestors."""
    subtree_widths = stage(
        sum_over_descendants(snapshots, ["width"]).filter(F.col("width") > 0)
    )
    return sum_over_ancestors(_with_sibling_offsets(subtree_widths), ["start"])


def _with_sibling_offsets(snapshots: DataFrame) -> DataFrame:
    """Add `start`, the total width of the preceding siblings. All roots are treated as siblings."""
    parents = snapshots.select(
        "table_name",
        *(F.col("snapshot_id").alias(name) for name in ("parent_id", "family")),
    )
    group_key = F.struct(
        "family", F.pmod(F.hash("snapshot_id"), F.lit(_SIBLING_GROUPS)).alias("part")
    )
    grouped = join_lookup(
        snapshots, stage_lookup(parents), ["table_name", "parent_id"]
    ).withColumn("group", group_key)
    group_offsets = (
        grouped.groupBy("group")
        .agg(F.sum("width").alias("width"))
        .select(
            "group",
            _exclusive_prefix_sum(
                "width", Window.partitionBy("group.family").orderBy("group.part")
            ).alias("offset"),
        )
    )
    start = F.col("offset") + _exclusive_prefix_sum(
        "width", Window.partitionBy("group").orderBy("snapshot_id")
    )
    return (
        grouped.join(group_offsets, "group")
        .withColumn("start", start)
        .drop("family", "group", "offset")
    )


def _build_interval_events(entries: DataFrame) -> DataFrame:
    """Compute the net change in the counts of present and deleted intervals per file and position.

    An entry without an interval has both its events at a null position, where they cancel out.
    """
    start_event = F.struct(F.col("start").alias("number"), F.lit(1).alias("step"))
    stop_event = F.struct(F.col("stop").alias("number"), F.lit(-1).alias("step"))

    def sum_deltas(statuses: list[str]) -> Column:
        return F.sum(F.when(F.col("status").isin(statuses), F.col("step")).otherwise(0))

    return (
        entries.select("*", F.inline(F.array(start_event, stop_event)))
        .groupBy("file_path", "number")
        .agg(
            sum_deltas(PRESENT_STATUSES).alias("shown"),
            sum_deltas(["deleted"]).alias("hidden"),
            _max_file_size(),
        )
    )


def _sweep_file_visibility(events: DataFrame) -> DataFrame:
    """Return each file's maximum size and `is_seen`: whether it is present and not deleted at some position.

    The best position in a segment has the fewest deleted intervals, with ties broken by the most present
    intervals. Intervals carried over from earlier segments offset all its counts equally, so each segment
    is reduced to its best position before the file's segments are combined.
    """
    segment_window = Window.partitionBy("file_path", "stretch").orderBy("number")
    running_counts = F.struct(
        (-F.sum("hidden").over(segment_window)).alias("unhidden"),
        F.sum("shown").over(segment_window).alias("shown"),
    )
    segments = (
        events.withColumn("stretch", F.floor(F.col("number") / _STRETCH))
        .withColumn("open_spans", running_counts)
        .groupBy("file_path", "stretch")
        .agg(
            F.max("open_spans").alias("best"),
            F.sum("shown").alias("shown"),
            F.sum("hidden").alias("hidden"),
            _max_file_size(),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("stretch")
    present_count = _exclusive_prefix_sum("shown", file_window) + F.col("best.shown")
    deleted_count = _exclusive_prefix_sum("hidden", file_window) - F.col(
        "best.unhidden"
    )
    return (
        segments.withColumn("is_seen", (present_count > 0) & (deleted_count == 0))
        .groupBy("file_path")
        .agg(F.bool_or("is_seen").alias("is_seen"), _max_file_size())
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - F.col(column)


def _max_file_size() -> Column:
    return F.max("file_size_in_bytes").alias("file_size_in_bytes")
