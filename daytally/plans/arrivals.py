"""Incremental loading by arrival time, so that late-arriving rows are included in their date's data and results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import time_literal, filter_valid_dates
from daytally.plans.arrival_marks import prepare_arrival_load, filter_unloaded_arrivals
from daytally.plans.refresh import refresh_results
from daytally.sources.inputs import RECORD_COLUMNS
from daytally.tables.partitioning import BY_DATE
from daytally.tables.schemas import require_columns
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse


def load_new_arrivals(
    warehouse: Warehouse,
    source: DataFrame,
    table: str,
    until: str | datetime | None = None,
) -> None:
    """Append rows with valid dates received since the last run, and refresh the results for those dates.

    The source must be complete before `until` or, if omitted, up to its latest `received_at`. Each
    table records its progress in the same commit as its data, so a run interrupted between the two
    writes is completed by the next one. Rows already loaded by a backfill are skipped.
    """
    require_columns(source, [*RECORD_COLUMNS, "received_at"])
    _append_arrivals(warehouse.table(table, BY_DATE), source, until)
    refresh_results(warehouse, table)


def _append_arrivals(
    target: Table, source: DataFrame, until: str | datetime | None
) -> None:
    pending_df = filter_unloaded_arrivals(
        target, source.filter(F.col("received_at").isNotNull())
    )
    if until is not None:
        pending_df = pending_df.filter(
            F.col("received_at")
            < time_literal(until, source.schema["received_at"].dataType)
        )
    batch_df, marks = prepare_arrival_load(pending_df)
    if marks or not target.exists:
        target.append(filter_valid_dates(batch_df).select(*RECORD_COLUMNS), marks)
