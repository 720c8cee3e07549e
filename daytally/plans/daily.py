"""The daily pipeline: extract, process and analyze tasks that exchange data only through persisted tables."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import RunFailedError
from daytally.functions.dates import date_range, pad_date, parse_date
from daytally.functions.statistics import STATISTICS
from daytally.operators.compaction import compact
from daytally.plans.analyze import analyze_date, result_table_name
from daytally.plans.extract import extract_date, reload_dates
from daytally.plans.runs import Task, read_attempts, run_tasks
from daytally.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "table_rows bigint, compacted_files bigint,"
    " record_count bigint, total_value double, avg_value double, result_date string"
)


def build_daily_tasks(
    source: DataFrame, table: str, date: str, keep_days: bool = False
) -> dict[str, Task]:
    """Build the extract, process and analyze tasks for one date.

    By default, the run overwrites the entire data table and, if the date has rows, the entire result table.
    With `keep_days`, the date is zero-padded and only its partition is overwritten in each table, so other
    dates are preserved and runs can be repeated in any order.

    The tasks log metrics matching `METRICS_SCHEMA`, where `result_date` is the latest date in the result table.
    """
    parse_date(date)
    run_date = pad_date(date) if keep_days else date

    def extract(warehouse: Warehouse) -> dict:
        if keep_days:
            reload_dates(warehouse, source, table, [run_date])
        else:
            extract_date(warehouse, source, table, run_date)
        return {"table_rows": warehouse.table(table).snapshot().row_count}

    def process(warehouse: Warehouse) -> dict:
        return {"compacted_files": compact(warehouse.table(table), [run_date])}

    def analyze(warehouse: Warehouse) -> dict:
        metrics = analyze_date(warehouse, table, run_date, keep_days=keep_days) or {}
        result_table = warehouse.table(result_table_name(table))
        return {
            **metrics,
            "result_date": (
                max(result_table.snapshot().partitions, default=None)
                if result_table.exists
                else None
            ),
        }

    return {"extract": extract, "process": process, "analyze": analyze}


def run_day(
    warehouse: Warehouse,
    source: DataFrame,
    table: str,
    date: str,
    *,
    keep_days: bool = False,
    run_id: str | None = None,
    retries: int = 1,
    retry_delay: float = 0,
) -> str:
    """Run the daily pipeline for one date and return the run ID. Pass the ID of an interrupted run to resume it."""
    tasks = build_daily_tasks(source, table, date, keep_days)
    run_id = run_id or _new_run_id(date)
    log.info("Daily run %s", run_id)
    run_tasks(warehouse, run_id, tasks, retries, retry_delay)
    return run_id


def run_days(
    warehouse: Warehouse,
    source: DataFrame,
    table: str,
    first: str,
    last: str,
    keep_days: bool = False,
) -> DataFrame:
    """Run the daily pipeline for each date in order, and return each run's status and logged metrics.

    A failed run does not block later dates. To load a range faster, use `backfill`, which runs as one job.
    """
    run_ids = {date: _new_run_id(date) for date in date_range(first, last)}
    for date, run_id in run_ids.items():
        try:
            run_day(warehouse, source, table, date, keep_days=keep_days, run_id=run_id)
        except RunFailedError as exc:
            log.error("%s; going on with the next day", exc)
    return (
        read_attempts(warehouse, run_ids.values(), METRICS_SCHEMA)
        .groupBy(F.substring_index("run_id", "_", 1).alias("date"))
        .agg(
            F.bool_or((F.col("task") == "analyze") & F.col("succeeded")).alias(
                "succeeded"
            ),
            *(
                F.max(f"metrics.{name}").alias(name)
                for name in ("table_rows", *STATISTICS, "result_date")
            ),
        )
    )


def _new_run_id(date: str) -> str:
    return f"{date}_{uuid.uuid4().hex[:12]}"
