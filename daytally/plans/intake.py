"""Ingestion jobs that timestamp, validate or convert rows and route rejected rows to a quarantine table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import (
    is_valid_date,
    normalize_date,
    time_literal,
    to_utc_date,
    utc_now,
)
from daytally.functions.statistics import row_count
from daytally.plans.analyze import compute_daily_results, result_table_name
from daytally.session import using_settings
from daytally.sources.inputs import RECORD_COLUMNS, RECORD_SCHEMA
from daytally.sources.line_formats import LineFormat
from daytally.sources.text_files import numbered_lines
from daytally.tables.loads import REJECTED_COLUMN
from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

_LINEAGE_COLUMNS = ("file_name", "line_no")


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for records rejected while loading `table`."""
    return f"{table}_quarantine"


def line_quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for raw input lines rejected while loading `table`."""
    return f"{table}_bad_lines"


def insert_with_created_at(warehouse: Warehouse, df: DataFrame, table: str) -> int:
    """Append rows with the current UTC time as `created_at`. The clock is read once, so they share one partition."""
    timestamped_df = df.withColumn("created_at", time_literal(utc_now()))
    return warehouse.table(table, BY_CREATED_DAY).append(
        timestamped_df, rebalance=False
    )


def load_files(
    warehouse: Warehouse,
    folder: str,
    line_format: LineFormat,
    table: str,
    delivery: str | None = None,
) -> None:
    """Append the records from a folder's CSV or JSON Lines files; see `load_lines`."""
    with numbered_lines(warehouse.spark, folder, line_format.suffix) as lines_df:
        load_lines(warehouse, lines_df, line_format, table, delivery)


def load_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    line_format: LineFormat,
    table: str,
    delivery: str | None = None,
) -> None:
    """Parse the lines, append the well-formed records with valid dates, and quarantine the rest.

    A new table also stores each record's source file and line number. Passing a `delivery` name makes the
    load idempotent, so retrying an interrupted load completes it without creating duplicates.
    """

    def append(destination: Table, df: DataFrame, **options) -> None:
        if delivery:
            destination.append_once(df, f"{delivery}{line_format.suffix}", **options)
        else:
            destination.append(df, **options)

    target = warehouse.table(table, BY_DATE)
    quarantine = warehouse.table(line_quarantine_table_name(table))
    lineage_columns = [
        name
        for name in _LINEAGE_COLUMNS
        if not target.exists or name in target.snapshot().schema.names
    ]
    date = F.when(F.col("well_formed") & is_valid_date(), F.col("date"))
    reason = (
        F.when(F.col("well_formed"), "bad_date").otherwise("malformed").alias("reason")
    )
    write_rejected = partial(append, quarantine, rebalance=False)
    with using_settings(warehouse.spark, line_format.settings):
        parsed_df = line_format.parse(
            lines_df.filter(F.col("file_name").endswith(line_format.suffix)),
            RECORD_SCHEMA,
        )
        flagged_df = _flag_rejected_rows(
            parsed_df.select("*", "record.*"),
            date,
            F.struct(*_LINEAGE_COLUMNS, "raw_line", reason),
        )
        append(
            target,
            flagged_df.select(*RECORD_COLUMNS, *lineage_columns, REJECTED_COLUMN),
            set_aside=write_rejected,
        )


def load_validated(warehouse: Warehouse, source_df: DataFrame, table: str) -> None:
    """Overwrite the table with the valid source records, zero-padding their dates, and its quarantine with the rest."""
    _replace_table_and_quarantine(
        warehouse, table, flag_invalid_records(source_df, normalize_date())
    )


def migrate_to_dates(
    warehouse: Warehouse, timestamped_df: DataFrame, table: str
) -> None:
    """Overwrite the table, deriving `date` from the UTC day of `created_at`, and recompute its daily results.

    The quarantine table is overwritten with the rows that have no timestamp.
    """
    records_df = timestamped_df.withColumn(
        "date", to_utc_date(timestamped_df, "created_at").cast("string")
    )
    _replace_table_and_quarantine(
        warehouse, table, flag_invalid_records(records_df, F.col("date"))
    )
    results_df = compute_daily_results(warehouse.read(table), row_count())
    warehouse.table(result_table_name(table), BY_DATE).replace(
        results_df, rebalance=False
    )


def flag_invalid_records(records_df: DataFrame, validated_date: Column) -> DataFrame:
    """Set `date` to `validated_date` and flag the records where it is null, for a load that uses `set_aside`.

    Rejected records are quarantined with their original values and a `reason` of missing_date or bad_date.
    """
    reason = (
        F.when(F.col("date") != "", "bad_date")
        .otherwise("missing_date")
        .alias("reason")
    )
    return _flag_rejected_rows(
        records_df.select(*RECORD_COLUMNS),
        validated_date,
        F.struct(*RECORD_COLUMNS, reason),
    )


def _flag_rejected_rows(
    df: DataFrame, validated_date: Column, quarantine_row: Column
) -> DataFrame:
    return df.withColumns(
        {
            "date": validated_date,
            REJECTED_COLUMN: F.when(validated_date.isNull(), quarantine_row),
        }
    )


def _replace_table_and_quarantine(
    warehouse: Warehouse, table: str, flagged_df: DataFrame
) -> None:
    quarantine = warehouse.table(quarantine_table_name(table))
    warehouse.table(table, BY_DATE).replace(
        flagged_df, set_aside=partial(quarantine.replace, rebalance=False)
    )
