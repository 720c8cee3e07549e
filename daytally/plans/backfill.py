"""Backfills that process many dates in one job instead of one run per day."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import build_calendar, date_range
from daytally.operators.differences import find_differing_dates
from daytally.plans.analyze import (
    RESULT_SCHEMA,
    compute_daily_results,
    reanalyze_dates,
    replace_results,
    result_table_name,
)
from daytally.plans.extract import select_records_for_dates, reload_dates
from daytally.tables.partitioning import BY_DATE
from daytally.tables.warehouse import Warehouse

_STALE_DATES_KEY = "outdated_dates"


def backfill(
    warehouse: Warehouse, source: DataFrame, table: str, first: str, last: str
) -> None:
    """Reload and reanalyze the dates from `first` to `last`, inclusive."""
    backfill_dates(warehouse, source, table, date_range(first, last))


def backfill_dates(
    warehouse: Warehouse, source: DataFrame, table: str, dates: Collection[str]
) -> None:
    """Overwrite the data and results for `dates` only. An interrupted backfill is safe to rerun."""
    reload_dates(warehouse, source, table, dates)
    reanalyze_dates(warehouse, table, dates)


def find_missed_days(requests: DataFrame, first: str, last: str) -> list[str]:
    """Return the dates in the range with no extract request, matched exactly as YYYY-MM-DD."""
    extracted_df = (
        requests.filter(F.col("job") == "extract")
        .select(F.col("date_arg").alias("date"))
        .distinct()
    )
    missed_df = build_calendar(requests.sparkSession, first, last).join(
        extracted_df, "date", "anti"
    )
    return sorted(row.date for row in missed_df.collect())


def backfill_missed(
    warehouse: Warehouse,
    source: DataFrame,
    requests: DataFrame,
    table: str,
    first: str,
    last: str,
) -> list[str]:
    """Backfill and return the dates in the range that were never extracted."""
    missed_dates = find_missed_days(requests, first, last)
    backfill_dates(warehouse, source, table, missed_dates)
    return missed_dates


def backfill_changed(
    warehouse: Warehouse, source: DataFrame, table: str, first: str, last: str
) -> list[str]:
    """Backfill and return the dates in the range where the table differs from the source.

    This detects late-arriving rows, source corrections, duplicate loads and missing files. Dates are marked stale
    in the result table until they are analyzed, so a run interrupted after the reload is completed by the next one.
    """
    dates = date_range(first, last)
    result_table = warehouse.table(result_table_name(table), BY_DATE)
    snapshot = warehouse.table(table).snapshot()
    damaged_dates = snapshot.damaged_partitions(dates)
    diff_df = find_differing_dates(
        select_records_for_dates(source, dates),
        snapshot.read_dates(set(dates) - damaged_dates),
    )
    changed_dates = sorted(damaged_dates | {row.date for row in diff_df.collect()})
    stale_dates = sorted(
        {*changed_dates, *result_table.marks.get(_STALE_DATES_KEY, [])}
    )
    if changed_dates:
        if not result_table.exists:
            result_table.create(RESULT_SCHEMA)
        result_table.set_marks({_STALE_DATES_KEY: stale_dates})
        reload_dates(warehouse, source, table, changed_dates)
    if stale_dates:
        replace_results(
            result_table,
            compute_daily_results(warehouse.read(table, stale_dates)),
            stale_dates,
            marks={_STALE_DATES_KEY: []},
        )
    return changed_dates
