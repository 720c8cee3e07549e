"""Incremental refresh of a result table, with cost proportional to the changes rather than the data table's size."""

from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.functions.statistics import (
    merge_partial_aggregates,
    partial_aggregates,
    sum_counts,
)
from daytally.plans.analyze import (
    replace_results,
    result_table_name,
    with_analysis_time,
)
from daytally.tables.loads import LOAD_COLUMN
from daytally.tables.partitioning import BY_DATE
from daytally.tables.warehouse import Warehouse

_REFRESH_MODE = "refresh"
_ANALYSED_VERSION_KEY = "analysed_version"


def refresh_results(warehouse: Warehouse, table: str) -> set[str]:
    """Update the results for the dates that any job has changed since the last refresh, and return those dates.

    Changed dates are detected from both tables' commits. For append-only dates, only the new rows are read and
    their aggregates are merged with the stored ones. Dates with removed rows, or with results written by another
    job, are fully recomputed. The analysed version is recorded in the same commit as the results.

    `new_rows` counts the rows appended since the previous refresh; the first refresh sets it to 0.
    """
    data_table = warehouse.table(table)
    result_table = warehouse.table(result_table_name(table), BY_DATE)
    snapshot = data_table.snapshot()
    analysed_version = result_table.marks.get(_ANALYSED_VERSION_KEY)
    if snapshot.partitioning != BY_DATE:
        raise InvalidArgumentError(f"Table {table} is not partitioned by date")
    is_first_refresh = analysed_version is None
    old_slices = (
        set()
        if is_first_refresh
        else set(data_table.snapshot(analysed_version).slice_paths)
    )
    added_slices = snapshot.slice_paths.keys() - old_slices
    removed_slices = old_slices - snapshot.slice_paths.keys()

    result_slices = (
        result_table.snapshot().slices_in(None) if result_table.exists else []
    )
    reusable_dates = {s.partition for s in result_slices if s.mode == _REFRESH_MODE}
    reusable_dates -= {
        s.partition for s in result_slices if s.mode != _REFRESH_MODE
    } | {s.partition for s in removed_slices}
    incremental_dates = reusable_dates & {s.partition for s in added_slices}
    recompute_dates = (
        snapshot.partitions | {s.partition for s in result_slices}
    ) - reusable_dates
    if analysed_version == snapshot.version and not recompute_dates:
        return set()

    appended_loads = {
        s.load for s in added_slices if s.mode == "append" and not is_first_refresh
    }
    is_new = F.col(LOAD_COLUMN).isin(appended_loads - {s.load for s in old_slices})
    pending_df = snapshot.read_located(
        added_slices.union(snapshot.slices_in(recompute_dates))
    )
    partials_df = pending_df.groupBy("date").agg(
        *partial_aggregates(), F.count_if(is_new).alias("new_rows")
    )
    if incremental_dates:
        previous_df = (
            result_table.snapshot()
            .read_dates(incremental_dates)
            .select(partials_df.drop("new_rows").columns)
        )
        partials_df = partials_df.unionByName(previous_df, allowMissingColumns=True)
    stats_df = partials_df.groupBy("date").agg(
        *merge_partial_aggregates(), sum_counts("value_count"), sum_counts("new_rows")
    )
    checkpoint = {_ANALYSED_VERSION_KEY: snapshot.version}
    replace_results(
        result_table,
        with_analysis_time(stats_df),
        incremental_dates | recompute_dates,
        marks=checkpoint,
        mode=_REFRESH_MODE,
    )
    return incremental_dates | recompute_dates
