"""Queries for table loads: inserts, appends, partition overwrites and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import filter_valid_dates
from daytally.functions.statistics import STATISTICS, row_count, statistics_aggregates
from daytally.plans.analyze import analyze_all_dates
from daytally.plans.arrivals import load_new_arrivals
from daytally.plans.backfill import backfill, backfill_changed, backfill_missed
from daytally.plans.extract import reload_dates
from daytally.plans.intake import (
    line_quarantine_table_name,
    load_lines,
    load_validated,
    migrate_to_dates,
    quarantine_table_name,
)
from daytally.plans.user_code import insert_sql
from daytally.queries.common import (
    DATED_FEED_SQL,
    RESULTS_TABLE,
    STATISTICS_SQL,
    TABLE,
    TIMED_TABLE,
    calendar_sql,
    read_dated_records,
    new_warehouse,
    received_before,
    reopen,
    store_dated_records,
    store_timed_records,
)
from daytally.sources.inputs import RECORD_COLUMNS, RECORD_SCHEMA, TIMED_SCHEMA
from daytally.sources.line_formats import CSV, JSON_LINES, LineFormat
from daytally.sources.literals import create_literal_df
from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE

RECORDS_WITH_CREATED_DAY_SQL = """
    SELECT *, (created_at::DATE - DATE '1970-01-01')::INT AS created_day FROM timed_records"""


def timed_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert timestamped records into a day-partitioned table and return each with its derived partition value."""
    warehouse = new_warehouse(spark, sf_dir)
    store_timed_records(warehouse)
    return warehouse.table(TIMED_TABLE).snapshot().read_with_partition()


ARRIVALS_WITH_DAY_SQL = """
    SELECT id, name, value, received_at AS created_at, (received_at::DATE - DATE '1970-01-01')::INT AS created_day
    FROM product_feed"""


def sql_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate the day-partitioned table from a user's SELECT, matching columns by position as SQL INSERT does."""
    warehouse = new_warehouse(spark, sf_dir)
    warehouse.create_table(TIMED_TABLE, TIMED_SCHEMA, BY_CREATED_DAY)
    insert_sql(
        warehouse, TIMED_TABLE, "SELECT id, name, value, received_at FROM product_feed"
    )
    return warehouse.table(TIMED_TABLE).snapshot().read_with_partition()


RECORDS_OF_ONE_DATE_SQL = (
    "SELECT id, name, value, date FROM product_feed WHERE date = '2025-05-01'"
)


def read_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up a table by name and read one date partition. All other partitions are pruned."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse)
    return reopen(warehouse).read(TABLE, ["2025-05-01"])


RECORDS_IN_TIME_RANGE_SQL = """
    SELECT * FROM timed_records WHERE created_at >= '2025-04-30 18:00:00' AND created_at < '2025-05-08'"""


def read_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a timestamp range from the day-partitioned table, which derives the partitions to scan."""
    table = store_timed_records(new_warehouse(spark, sf_dir))
    return table.snapshot().read_between("2025-04-30 18:00:00", "2025-05-08 00:00:00")


RECORDS_BY_DELIVERY_SQL = f"""
    SELECT id, name, value, date,
        CASE WHEN received_at < '2025-04-01' THEN 1 WHEN received_at < '2025-05-01' THEN 2 ELSE 3 END AS load_no
    FROM {DATED_FEED_SQL}"""


def load_append_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append three batches, then resubmit the second. The append is idempotent, so the retry adds no rows."""
    warehouse = new_warehouse(spark, sf_dir)
    batch_filters = {
        1: received_before("2025-04-01"),
        2: ~received_before("2025-04-01") & received_before("2025-05-01"),
        3: ~received_before("2025-05-01"),
    }
    for batch_id in (1, 2, 3, 2):
        batch_df = read_dated_records(warehouse, batch_filters[batch_id]).withColumn(
            "load_no", F.lit(batch_id)
        )
        reopen(warehouse).table(TABLE, BY_DATE).append_once(
            batch_df, f"load-{batch_id}"
        )
    return warehouse.read(TABLE)


RECORDS_AFTER_RELOADS_SQL = f"""
    SELECT id, name, value, date FROM {DATED_FEED_SQL}
    WHERE date BETWEEN '2025-04-30' AND '2025-05-02' OR (received_at < '2025-05-02' AND date <> '2025-04-29')"""


def load_replace_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite three date partitions twice and truncate a fourth, leaving the others unchanged."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse, received_before("2025-05-02"))
    for _ in range(2):
        reload_dates(
            warehouse,
            warehouse.read("product_feed"),
            TABLE,
            ["2025-04-30", "2025-05-01", "2025-05-02"],
        )
    warehouse.table(TABLE).replace_days(
        create_literal_df(spark, [], RECORD_SCHEMA), ["2025-04-29"]
    )
    return warehouse.read(TABLE)


RECORDS_AFTER_SCHEMA_EVOLUTION_SQL = f"""
    SELECT id, name, value, date, CASE WHEN received_at >= '2025-05-02' THEN received_at END AS received_at
    FROM {DATED_FEED_SQL}"""


def add_column_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a `received_at` column to a populated table and append more rows; existing rows read it as null."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse, received_before("2025-05-02")).add_column(
        "received_at", "timestamp_ntz"
    )
    new_records_df = filter_valid_dates(
        warehouse.read("product_feed").filter(~received_before("2025-05-02"))
    )
    reopen(warehouse).table(TABLE).append(new_records_df)
    return warehouse.read(TABLE)


STATISTICS_BY_COMPRESSION_SQL = f"""
    SELECT date, CASE WHEN received_at < '2025-05-02' THEN 'zstd' ELSE 'snappy' END AS compression,
        count(*) AS row_count, {STATISTICS_SQL}
    FROM {DATED_FEED_SQL} GROUP BY ALL"""


def table_properties_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change a table's compression codec between two loads, then compute statistics by date and codec."""
    warehouse = new_warehouse(spark, sf_dir)
    before_cutoff = received_before("2025-05-02")
    warehouse.create_table(TABLE, RECORD_SCHEMA, BY_DATE, {"compression": "zstd"})
    store_dated_records(warehouse, before_cutoff).set_properties(
        {"compression": "snappy"}
    )
    table = reopen(warehouse).table(TABLE)
    table.append(read_dated_records(warehouse, ~before_cutoff))
    compression = F.split_part("_metadata.file_path", F.lit("."), F.lit(-2)).alias(
        "compression"
    )
    return (
        table.snapshot()
        .read_located()
        .groupBy("date", compression)
        .agg(row_count(), *statistics_aggregates())
    )


def csv_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and report whether each was accepted or quarantined."""
    return _load_delivered_lines(spark, sf_dir, CSV)


def json_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw JSON lines and report whether each was accepted or quarantined."""
    return _load_delivered_lines(spark, sf_dir, JSON_LINES)


def _load_delivered_lines(
    spark: SparkSession, sf_dir: str, line_format: LineFormat
) -> DataFrame:
    warehouse = new_warehouse(spark, sf_dir)
    load_lines(warehouse, warehouse.read("feed_lines"), line_format, TABLE)
    accepted_df = warehouse.read(TABLE).select(
        "file_name", "line_no", F.lit(True).alias("accepted"), *RECORD_COLUMNS
    )
    rejected_df = warehouse.read(line_quarantine_table_name(TABLE)).select(
        "file_name", "line_no", F.lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


RECORDS_WITH_DATE_STATUS_SQL = """
    SELECT id, name, value, coalesce(day::VARCHAR, date) AS date,
        CASE WHEN day IS NOT NULL THEN 'loaded' WHEN date <> '' THEN 'bad_date' ELSE 'missing_date' END AS status
    FROM (
        SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS day
        FROM product_feed)"""


def validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full feed with dates zero-padded and return each row with its status or quarantine reason."""
    warehouse = new_warehouse(spark, sf_dir)
    load_validated(warehouse, warehouse.read("product_feed"), TABLE)
    loaded_df = warehouse.read(TABLE).withColumn("status", F.lit("loaded"))
    return loaded_df.unionByName(
        warehouse.read(quarantine_table_name(TABLE)).withColumnRenamed(
            "reason", "status"
        )
    )


STATISTICS_BY_CREATION_DATE_SQL = f"""
    SELECT created_at::DATE::VARCHAR AS date, count(*) AS row_count, {STATISTICS_SQL}
    FROM timed_records WHERE created_at IS NOT NULL GROUP BY 1"""


def migrate_timed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the timestamped records to the date-string schema and analyze every date."""
    warehouse = new_warehouse(spark, sf_dir)
    migrate_to_dates(warehouse, warehouse.read("timed_records"), TABLE)
    return warehouse.read(RESULTS_TABLE).select("date", "row_count", *STATISTICS)


RESULTS_AFTER_BACKFILL_SQL = f"""
    SELECT date, {STATISTICS_SQL}, date BETWEEN '2025-04-01' AND '2025-05-15' AS backfilled
    FROM {DATED_FEED_SQL} WHERE received_at::DATE = day OR date BETWEEN '2025-04-01' AND '2025-05-15' GROUP BY date"""


def backfill_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only on-time rows, then backfill a 45-day range to pick up its late-arriving rows."""
    warehouse = new_warehouse(spark, sf_dir)
    start_date = "2025-04-01"
    end_date = "2025-05-15"
    store_dated_records(
        warehouse, F.col("received_at").cast("date").cast("string") == F.col("date")
    )
    analyze_all_dates(warehouse, TABLE)
    backfill(warehouse, warehouse.read("product_feed"), TABLE, start_date, end_date)
    return warehouse.read(RESULTS_TABLE).select(
        "date",
        *STATISTICS,
        F.col("date").between(start_date, end_date).alias("backfilled"),
    )


MISSED_DAY_STATISTICS_SQL = f"""
    SELECT date, count(received_at) AS row_count, {STATISTICS_SQL}
    FROM {calendar_sql("2025-03-01", "2025-05-31")} LEFT JOIN product_feed USING (date)
    WHERE NOT EXISTS (SELECT 1 FROM run_requests WHERE job = 'extract' AND date_arg = date) GROUP BY date"""


def backfill_missed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and analyze the dates in a three-month range that were never extracted, reporting empty dates too."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = warehouse.read("product_feed")
    requests_df = warehouse.read("run_requests")
    missed_dates = backfill_missed(
        warehouse, feed_df, requests_df, TABLE, "2025-03-01", "2025-05-31"
    )
    return (
        create_literal_df(spark, [(date,) for date in missed_dates], "date string")
        .join(warehouse.read(TABLE).groupBy("date").agg(row_count()), "date", "left")
        .join(warehouse.read(RESULTS_TABLE).select("date", *STATISTICS), "date", "left")
        .fillna(0, ["row_count", "record_count"])
    )


RESULTS_AFTER_SELECTIVE_RELOAD_SQL = f"""
    SELECT date, {STATISTICS_SQL}, bool_or(received_at >= '2025-05-15') AS reloaded FROM {DATED_FEED_SQL}
    WHERE received_at < '2025-05-15' OR date BETWEEN '2025-03-01' AND '2025-05-31' GROUP BY date"""


def backfill_changed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile a table loaded in mid-May against the source and reload only the dates that differ."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse, received_before("2025-05-15"))
    analyze_all_dates(warehouse, TABLE)
    changed_dates = backfill_changed(
        warehouse, warehouse.read("product_feed"), TABLE, "2025-03-01", "2025-05-31"
    )
    return warehouse.read(RESULTS_TABLE).select(
        "date", *STATISTICS, F.col("date").isin(changed_dates).alias("reloaded")
    )


RESULTS_WITH_LATE_ROWS_SQL = f"""
    SELECT date, {STATISTICS_SQL}, count(*) FILTER (received_at >= '2025-05-15') AS new_rows
    FROM {DATED_FEED_SQL} GROUP BY date"""


def late_rows_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three incremental loads by arrival time: up to mid-May, the remainder, and one with no new rows."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = warehouse.read("product_feed")
    for cutoff in ("2025-05-15", None, None):
        load_new_arrivals(reopen(warehouse), feed_df, TABLE, cutoff)
    return warehouse.read(RESULTS_TABLE).select("date", *STATISTICS, "new_rows")
