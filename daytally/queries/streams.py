"""Queries for the streaming jobs. Each replays an input in micro-batches and restarts after the first batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.folders import new_scratch_dir
from daytally.plans.intake import quarantine_table_name
from daytally.queries.common import (
    DATED_FEED_SQL,
    RESULTS_TABLE,
    STATISTICS_SQL,
    TABLE,
    TIMED_TABLE,
    VALID_DATE_SQL,
    new_warehouse,
    reopen,
    store_timed_records,
)
from daytally.streaming import jobs
from daytally.streaming.running import StreamJob, run_one_batch, run_stream
from daytally.streaming.sources import replay_input
from daytally.tables.warehouse import Warehouse


def _run_replay_job(
    job_factory: Callable[[Warehouse, DataFrame, str], StreamJob],
    warehouse: Warehouse,
    source: str,
    target_table: str,
) -> DataFrame:
    """Run a job over a replayed input, restart it from its checkpoint after one batch, and read the target table."""
    stream_df = replay_input(warehouse.spark, warehouse.inputs, source)
    checkpoint_path = new_scratch_dir(warehouse.spark, "stream").path
    run_one_batch(job_factory(warehouse, stream_df, target_table), checkpoint_path)
    run_stream(job_factory(reopen(warehouse), stream_df, target_table), checkpoint_path)
    return warehouse.read(target_table)


RECORDS_BY_DESTINATION_SQL = (
    f"SELECT id, name, value, date, {VALID_DATE_SQL} AS loaded FROM product_feed"
)


def stream_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into the data and quarantine tables and report whether each row was loaded."""
    warehouse = new_warehouse(spark, sf_dir)
    loaded_df = _run_replay_job(jobs.load_records, warehouse, "product_feed", TABLE)
    rejected_df = warehouse.read(quarantine_table_name(TABLE)).drop("reason")
    return loaded_df.withColumn("loaded", F.lit(True)).unionByName(
        rejected_df.withColumn("loaded", F.lit(False))
    )


RESULTS_WITH_LAST_ARRIVAL_SQL = f"""
    SELECT date, {STATISTICS_SQL}, max(received_at) AS last_received_at FROM {DATED_FEED_SQL} GROUP BY date"""


def stream_daily_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update daily statistics from the streaming feed."""
    return _run_replay_job(
        jobs.follow_dates, new_warehouse(spark, sf_dir), "product_feed", RESULTS_TABLE
    )


STATISTICS_BY_HOUR_SQL = f"""
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS row_count, {STATISTICS_SQL}
    FROM timed_records WHERE created_at IS NOT NULL GROUP BY 1"""


def stream_hourly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update hourly statistics by event time (`created_at`) as records arrive out of order."""
    return _run_replay_job(
        jobs.follow_hours,
        new_warehouse(spark, sf_dir),
        "timed_records",
        "hourly_statistics",
    )


DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM timed_records"


def stream_dedup_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a stream of timestamped records and load them into a table."""
    return _run_replay_job(
        jobs.load_distinct, new_warehouse(spark, sf_dir), "timed_records", TIMED_TABLE
    )


def stream_merge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log in out-of-order micro-batches; the result matches a single merge of the full log."""
    warehouse = new_warehouse(spark, sf_dir)
    store_timed_records(warehouse)
    job_factory = partial(
        jobs.merge_changes, state_partitions=spark.sparkContext.defaultParallelism
    )
    return _run_replay_job(job_factory, warehouse, "record_changes", TIMED_TABLE)
