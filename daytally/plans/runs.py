"""Sequential task execution, with a run log that lets a restarted run resume where it stopped."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import RunFailedError
from daytally.folders import Folder
from daytally.functions.dates import utc_now
from daytally.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

Task = Callable[[Warehouse], dict]
"""One step of a run. It must be idempotent and return the metrics to log."""


def run_tasks(
    warehouse: Warehouse,
    run_id: str,
    tasks: Mapping[str, Task],
    retries: int = 1,
    retry_delay: float = 0,
) -> None:
    """Run tasks in order, aborting the run if a task fails more than `retries` times.

    A retry starts `retry_delay` seconds after the failure. Calling this again with the same `run_id` skips
    the tasks that have succeeded. Attempts are counted across restarts, including those whose process was killed.
    """
    folder = _run_folder(warehouse, run_id)
    log_entries = [name.rsplit(".", 3)[:3] for name in folder.names()]
    for name, task in tasks.items():
        events = [event for task_name, _, event in log_entries if task_name == name]
        if "succeeded" in events:
            log.info("Run %s has already finished %s", run_id, name)
            continue
        last_error = None
        for attempt in range(events.count("started") + 1, retries + 2):
            if last_error:
                time.sleep(retry_delay)
            record = {"run_id": run_id, "task": name, "attempt": attempt}
            _log_event(folder, record, "started")
            try:
                metrics = task(warehouse)
            except Exception as exc:
                log.error("Attempt %d of %s failed: %s", attempt, name, exc)
                _log_event(folder, record, "failed", error=str(exc))
                last_error = exc
            else:
                _log_event(folder, record, "succeeded", metrics=metrics)
                break
        else:
            raise RunFailedError(
                f"Task {name} of run {run_id} has used its {retries + 1} attempts"
            ) from last_error


def read_attempts(
    warehouse: Warehouse, run_ids: Iterable[str], metrics_schema: str
) -> DataFrame:
    """Return one row per task attempt in the given runs. `finished_at` is null for attempts that were killed."""
    schema = "run_id string, task string, attempt int, event string, at timestamp_ntz, error string"
    paths = [_run_folder(warehouse, run_id).path for run_id in run_ids]
    events_df = warehouse.spark.read.json(
        paths, f"{schema}, metrics struct<{metrics_schema}>", mode="FAILFAST"
    )
    return events_df.groupBy("run_id", "task", "attempt").agg(
        F.bool_or(F.col("event") == "succeeded").alias("succeeded"),
        F.min("at").alias("started_at"),
        F.max(F.when(F.col("event") != "started", F.col("at"))).alias("finished_at"),
        F.max("error").alias("error"),
        F.first("metrics", ignorenulls=True).alias("metrics"),
    )


def _run_folder(warehouse: Warehouse, run_id: str) -> Folder:
    return warehouse.folder / "run-log" / f"run-{quote(run_id, safe='')}"


def _log_event(folder: Folder, record: dict, event: str, **details) -> None:
    file_name = f"{record['task']}.{record['attempt']}.{event}.json"
    folder.add_record(
        file_name, {**record, "event": event, "at": utc_now().isoformat(), **details}
    )
