"""Streaming jobs that keep tables up to date.

Each function takes a streaming DataFrame and returns a job for `run_stream` to start. On restart, Spark
replays the last batch. Loads detect the replay from the batch ID stored in the table's commit; the
other jobs write idempotently. No job uses a watermark, so late rows are never dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import NotFoundError
from daytally.functions.dates import is_valid_date, filter_valid_dates
from daytally.functions.statistics import row_count, statistics_aggregates
from daytally.operators.compaction import compact
from daytally.operators.copies import append_new_rows
from daytally.operators.row_changes import apply_changes, get_latest_changes, upsert
from daytally.plans.intake import quarantine_table_name, flag_invalid_records
from daytally.streaming.running import StreamJob
from daytally.tables.loads import REJECTED_COLUMN
from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE, Partitioning
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

# State that grows with the data is kept off-heap in RocksDB and can be rebuilt from the checkpointed changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State keyed by date or hour needs few partitions, and each partition costs a checkpoint file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}
# Each batch writes a small file to every daily partition it has late rows for, so compact periodically.
_BATCHES_PER_COMPACTION = 50


def load_records(warehouse: Warehouse, feed: DataFrame, table: str) -> StreamJob:
    """Append records with valid dates to the table and the rest to its quarantine table, exactly once."""
    flagged_records = flag_invalid_records(feed, F.when(is_valid_date(), F.col("date")))
    _ensure_table(warehouse, table, flagged_records.drop(REJECTED_COLUMN), BY_DATE)
    _ensure_table(
        warehouse,
        quarantine_table_name(table),
        flagged_records.select(f"{REJECTED_COLUMN}.*"),
    )

    def append_batch(target: Table, batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        quarantine = warehouse.table(quarantine_table_name(table))
        on_rejected = partial(
            quarantine.append_once,
            delivery=query_id,
            sequence=batch_id,
            rebalance=False,
        )
        target.append_once(batch, query_id, batch_id, set_aside=on_rejected)

    return StreamJob(
        flagged_records, _make_batch_writer(warehouse, table, append_batch)
    )


def load_distinct(warehouse: Warehouse, records: DataFrame, table: str) -> StreamJob:
    """Load timestamped records without duplicates, no matter how far apart the duplicates arrive.

    Batches are deduplicated against the target table, since streaming state would be a second copy of it.
    """
    _ensure_table(warehouse, table, records, BY_CREATED_DAY)
    return StreamJob(
        records,
        _make_batch_writer(
            warehouse, table, lambda target, batch, _: append_new_rows(target, batch)
        ),
    )


def merge_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    table: str,
    state_partitions: int | None = None,
) -> StreamJob:
    """Merge a stream of inserts, updates and deletes into an existing table.

    The state store keeps the latest change per id, including deletes, and each batch applies that change.
    A late change therefore cannot overwrite a newer one or restore a deleted record.

    `state_partitions` defaults to the session's shuffle partitions and cannot change after the first run. Allow about
    one per million ids that will ever change; each partition adds overhead to every batch.
    """
    if not warehouse.table(table).exists:
        raise NotFoundError(f"There is no table {table}")
    num_partitions = state_partitions or warehouse.spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings = {
        **_LARGE_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    write_batch = _make_batch_writer(
        warehouse, table, lambda target, batch, _: apply_changes(target, batch)
    )
    return StreamJob(get_latest_changes(changes), write_batch, settings)


def follow_dates(warehouse: Warehouse, feed: DataFrame, output: str) -> StreamJob:
    """Maintain statistics and the latest arrival time for each valid date. The state is one row per date."""
    daily_stats = (
        filter_valid_dates(feed)
        .groupBy("date")
        .agg(*statistics_aggregates(), F.max("received_at").alias("last_received_at"))
    )
    return _build_upsert_job(warehouse, daily_stats, output, "date")


def follow_hours(warehouse: Warehouse, records: DataFrame, output: str) -> StreamJob:
    """Maintain statistics over hourly tumbling windows of `created_at`. The state is one row per hour."""
    hourly_groups = records.groupBy(
        F.window("created_at", "1 hour").start.alias("hour_start")
    )
    return _build_upsert_job(
        warehouse,
        hourly_groups.agg(row_count(), *statistics_aggregates()),
        output,
        "hour_start",
    )


def _make_batch_writer(
    warehouse: Warehouse,
    table: str,
    write_fn: Callable[[Table, DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    """Return a callback that writes to the latest table version and compacts between batches to avoid write conflicts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = warehouse.table(table)
        write_fn(target, batch, batch_id)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            compact(target)

    return write_batch


def _build_upsert_job(
    warehouse: Warehouse, aggregates: DataFrame, output: str, key: str
) -> StreamJob:
    _ensure_table(warehouse, output, aggregates)
    return StreamJob(
        aggregates,
        lambda batch, _: upsert(warehouse.table(output), batch, [key]),
        _SMALL_STATE_SETTINGS,
    )


def _ensure_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    partitioning: Partitioning | None = None,
) -> None:
    """Create the table if it does not exist, so it is readable before the first row arrives."""
    if not warehouse.table(name).exists:
        warehouse.create_table(name, df.schema.toDDL(), partitioning)
