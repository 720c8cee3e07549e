"""Daily analysis: count, sum and mean per date, written to a result table."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from daytally.functions.dates import (
    parse_date,
    aggregate_by_valid_date,
    to_utc_date,
    utc_now,
)
from daytally.functions.statistics import STATISTICS, statistics_aggregates
from daytally.tables.catalog import CatalogTable
from daytally.tables.schemas import require_columns
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = "date string, record_count bigint, total_value double, avg_value double, analysis_time string"

_REQUIRED_COLUMNS = ("id", "value", "date")


class ColumnMapping(NamedTuple):
    """The source columns to use as the id, value and timestamp in the analysis."""

    id: str
    value: str
    timestamp: str


def result_table_name(table: str) -> str:
    """Return the name of the daily result table for `table`, which may be in another catalog."""
    return f"{table.replace('.', '_')}_analysis"


def with_analysis_time(results: DataFrame) -> DataFrame:
    """Add an `analysis_time` column with the UTC time of this call, as YYYY-MM-DD HH:MM:SS."""
    return results.withColumn(
        "analysis_time", F.lit(utc_now().isoformat(sep=" ", timespec="seconds"))
    )


def compute_daily_results(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per date with the statistics, any extra aggregates and the run's UTC `analysis_time`."""
    require_columns(df, _REQUIRED_COLUMNS)
    return with_analysis_time(
        df.groupBy("date").agg(*statistics_aggregates(), *extra_aggregates)
    )


def compute_results_by_timestamp(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Compute daily results by the UTC date of the mapped timestamp, excluding rows where it is null."""
    require_columns(df, mapping)
    normalized_df = df.filter(F.col(mapping.timestamp).isNotNull()).select(
        F.col(mapping.id).alias("id"),
        F.col(mapping.value).cast("double").alias("value"),
        to_utc_date(df, mapping.timestamp).alias("date"),
    )
    return compute_daily_results(normalized_df).withColumn(
        "date", F.col("date").cast("string")
    )


def analyze_date(
    warehouse: Warehouse,
    table: str,
    date: str,
    output: str | None = None,
    *,
    keep_days: bool = False,
) -> dict | None:
    """Overwrite the result table with one date's statistics and return them.

    If the date has no rows, log a warning, keep the previous result and return None.
    The emptiness check, logged statistics and written row all come from a single pass over the data.

    With `keep_days`, results for other dates are preserved, and a date with no rows has its result deleted.
    """
    parse_date(date)
    observation = Observation()
    result_df = compute_daily_results(warehouse.read(table, [date])).observe(
        observation, *(F.max(name).alias(name) for name in STATISTICS)
    )
    result_table = warehouse.dated_target(output or result_table_name(table))
    if keep_days:
        rows_written = replace_results(result_table, result_df, [date])
    else:
        rows_written = result_table.replace(
            result_df, unless_empty=True, rebalance=False
        )
    if not rows_written:
        log.warning("%s has no rows for %s", table, date)
        return None
    log.info(
        "%s on %s: count=%s sum=%s mean=%s",
        table,
        date,
        *(observation.get[name] for name in STATISTICS),
    )
    return observation.get


def analyze_all_dates(
    warehouse: Warehouse, table: str, output: str | None = None
) -> None:
    """Overwrite the output table with statistics for every valid date in a table or input."""
    df = warehouse.read(table)
    require_columns(df, _REQUIRED_COLUMNS)
    result_df = with_analysis_time(
        aggregate_by_valid_date(df, *statistics_aggregates()).drop("day")
    )
    warehouse.dated_target(output or result_table_name(table)).replace(
        result_df, rebalance=False
    )


def reanalyze_dates(
    warehouse: Warehouse, table: str, dates: Collection[str], output: str | None = None
) -> int:
    """Recompute the results for `dates`, deleting those of empty dates. Return the number of rows written."""
    result_df = compute_daily_results(warehouse.read(table, dates))
    return replace_results(
        warehouse.dated_target(output or result_table_name(table)), result_df, dates
    )


def replace_results(
    table: Table | CatalogTable, results: DataFrame, dates: Collection[str], **options
) -> int:
    """Overwrite `dates` in a result table shared by several jobs, passing `options` to `replace_days`.

    Some jobs write extra metrics. A warehouse table's schema evolves to add those columns; other jobs leave them null.
    """
    if isinstance(table, Table) and table.exists:
        for name, data_type in results.drop(*table.snapshot().schema.names).dtypes:
            table.add_column(name, data_type)
        results = results.to(table.snapshot().schema)
    return table.replace_days(results, dates, **options)


def analyze_sources(
    warehouse: Warehouse, mappings: Mapping[str, ColumnMapping]
) -> None:
    """Compute daily results for tables with different schemas, writing each to its own result table.

    All mappings are validated before the first write. These results span years and are always fully
    overwritten, so they are left unpartitioned to avoid writing one file per row.
    """
    results = {
        table: compute_results_by_timestamp(warehouse.read(table), mapping)
        for table, mapping in mappings.items()
    }
    for table, result_df in results.items():
        warehouse.table(result_table_name(table)).replace(result_df, rebalance=False)
