"""Extraction of source records into a date-partitioned warehouse or catalog table."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import parse_date
from daytally.plans.arrival_marks import is_loaded_by_arrival, prepare_reload
from daytally.sources.inputs import RECORD_COLUMNS
from daytally.tables.warehouse import Warehouse

log = logging.getLogger(__name__)


def select_records_for_dates(source: DataFrame, dates: Collection[str]) -> DataFrame:
    """Return the source records whose date is in `dates`, using exact string matching."""
    return source.filter(F.col("date").isin(*dates)).select(*RECORD_COLUMNS)


def extract_date(warehouse: Warehouse, source: DataFrame, table: str, date: str) -> int:
    """Create or fully overwrite the table with one date's records. Return the number of rows written."""
    parse_date(date)
    return warehouse.dated_target(table).replace(
        select_records_for_dates(source, [date])
    )


def extract_or_append(
    warehouse: Warehouse, source: DataFrame, table: str, date: str
) -> int:
    """Run `extract_date`, falling back to an append if the table cannot be overwritten.

    The fallback is opt-in because it is not idempotent: rerunning an append duplicates its rows.
    """
    parse_date(date)
    try:
        return extract_date(warehouse, source, table, date)
    except Exception as exc:
        log.error("Could not replace %s, appending instead: %s", table, exc)
    return warehouse.dated_target(table).append(
        select_records_for_dates(source, [date])
    )


def reload_dates(
    warehouse: Warehouse, source: DataFrame, table: str, dates: Collection[str]
) -> int:
    """Overwrite only `dates` with the current source data. Return the number of rows written."""
    for date in dates:
        parse_date(date)
    target = warehouse.dated_target(table)
    if is_loaded_by_arrival(target):
        df, marks = prepare_reload(
            target, source.filter(F.col("date").isin(*dates)), dates
        )
        return target.replace_days(df.select(*RECORD_COLUMNS), dates, marks)
    return target.replace_days(select_records_for_dates(source, dates), dates)
