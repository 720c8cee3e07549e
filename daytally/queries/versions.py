"""Queries for table history, time travel and data files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import filter_valid_dates
from daytally.functions.statistics import row_count, statistics_aggregates
from daytally.operators.compaction import compact
from daytally.operators.differences import compare_versions
from daytally.plans.extract import extract_date, reload_dates
from daytally.plans.user_code import run_sql
from daytally.queries.common import (
    DATED_FEED_SQL,
    STATISTICS_SQL,
    TABLE,
    read_dated_records,
    compute_statistics_by_date,
    new_warehouse,
    received_before,
    reopen,
    store_dated_records,
)
from daytally.tables.partitioning import BY_DATE
from daytally.tables.task_sizes import MIB

LOAD_HISTORY_SQL = f"""
    WITH counts AS (
        SELECT count(*) FILTER (date = '2025-04-30') AS first_day,
            count(*) FILTER (received_at < '2025-05-02') AS early,
            count(*) FILTER (received_at >= '2025-05-02' AND date <> '2025-05-01') AS late,
            count(*) FILTER (received_at < '2025-05-02' AND date = '2025-05-01') AS displaced,
            count(*) FILTER (date = '2025-05-01') AS reloaded,
            count(*) AS everything
        FROM {DATED_FEED_SQL})
    SELECT 1 AS version, 'replace_table' AS mode, NULL::INT AS parent_version,
        first_day AS added_rows, 0 AS removed_rows, first_day AS total_rows, false AS is_current_ancestor FROM counts
    UNION ALL SELECT 2, 'replace_table', NULL, early, first_day, early, true FROM counts
    UNION ALL SELECT 3, 'append', 2, late, 0, early + late, true FROM counts
    UNION ALL SELECT 4, 'replace_days', 3, reloaded, displaced, everything, true FROM counts"""


def load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table history after two full overwrites, an append and a partition overwrite."""
    warehouse = new_warehouse(spark, sf_dir)
    before_cutoff = received_before("2025-05-02")
    feed_df = warehouse.read("product_feed")
    extract_date(warehouse, feed_df, TABLE, "2025-04-30")
    table = store_dated_records(warehouse, before_cutoff)
    table.append(
        read_dated_records(warehouse, ~before_cutoff & (F.col("date") != "2025-05-01"))
    )
    reload_dates(warehouse, feed_df, TABLE, ["2025-05-01"])
    count_columns = ("added_rows", "removed_rows", "total_rows")
    history_df = reopen(warehouse).table(TABLE).history()
    return history_df.select(
        "version",
        "mode",
        "parent_version",
        *count_columns,
        "is_current_ancestor",
        "committed_at",
    )


STATISTICS_BY_VERSION_SQL = f"""
    SELECT version, date, count(received_at) AS row_count, {STATISTICS_SQL}, version = 3 AS is_current
    FROM (VALUES (1, '2025-04-30'), (2, '2025-05-01'), (3, '2025-05-02')) runs(version, date)
    LEFT JOIN product_feed USING (date) GROUP BY version, date"""


def analyze_past_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a table for three consecutive dates, then analyze each version using time travel."""
    warehouse = new_warehouse(spark, sf_dir)
    dates = ("2025-04-30", "2025-05-01", "2025-05-02")
    feed_df = warehouse.read("product_feed")
    for date in dates:
        extract_date(warehouse, feed_df, TABLE, date)
    table = warehouse.table(TABLE)
    current_version = table.snapshot().version

    def analyze_version(version: int, date: str) -> DataFrame:
        statistics_df = (
            table.snapshot(version).read().agg(row_count(), *statistics_aggregates())
        )
        labeled_df = statistics_df.select(
            F.lit(version).alias("version"), F.lit(date).alias("date"), "*"
        )
        return labeled_df.withColumn("is_current", F.lit(version == current_version))

    return reduce(
        DataFrame.union,
        [analyze_version(version, date) for version, date in enumerate(dates, start=1)],
    )


RECORDS_BY_WRITING_VERSION_SQL = f"""
    SELECT id, name, value, date, CASE WHEN received_at < '2025-05-02' THEN 1 ELSE 3 END AS version
    FROM {DATED_FEED_SQL}"""


def rollback_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back an extract that overwrote the table, then append. Return each row with the version that wrote it."""
    warehouse = new_warehouse(spark, sf_dir)
    before_cutoff = received_before("2025-05-02")
    store_dated_records(warehouse, before_cutoff)
    extract_date(warehouse, warehouse.read("product_feed"), TABLE, "2025-05-01")
    table = warehouse.table(TABLE)
    table.rollback(1)
    table.append(read_dated_records(warehouse, ~before_cutoff))
    return table.snapshot().read_with_version()


VERSION_DIFF_SQL = f"""
    SELECT id, name, value, date,
        count(*) FILTER (received_at < '2025-05-15') AS copies_before, 1::BIGINT AS copies_after
    FROM {DATED_FEED_SQL} GROUP BY id, name, value, date HAVING copies_before <> 1"""


def version_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff a partial load against the full, deduplicated load that replaced it."""
    warehouse = new_warehouse(spark, sf_dir)
    table = store_dated_records(warehouse, received_before("2025-05-15"))
    table.replace(read_dated_records(warehouse).distinct())
    return compare_versions(table, 1, 2)


ROWS_BY_DATE_SQL = (
    f"SELECT date, count(*) AS row_count FROM {DATED_FEED_SQL} GROUP BY date"
)


def table_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-partition totals for a table's live data files after overwriting one date partition."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse)
    reload_dates(warehouse, warehouse.read("product_feed"), TABLE, ["2025-05-01"])
    return warehouse.table(TABLE).snapshot().partition_totals()


SURVIVING_ROWS_SQL = f"""
    WITH feed AS (SELECT received_at < '2025-05-02' AS early, date = '2025-05-01' AS reloaded FROM {DATED_FEED_SQL})
    SELECT 1 AS version, 'replace_table' AS mode, count(*) AS added_rows,
        count(*) FILTER (NOT reloaded) AS current_rows FROM feed WHERE early
    UNION ALL SELECT 2, 'append', count(*), count(*) FILTER (NOT reloaded) FROM feed WHERE NOT early
    UNION ALL SELECT 3, 'replace_days', count(*), count(*) FROM feed WHERE reloaded"""


def sql_table_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the snapshots and files metadata tables to count the rows from each load that are still live."""
    warehouse = new_warehouse(spark, sf_dir)
    before_cutoff = received_before("2025-05-02")
    store_dated_records(warehouse, before_cutoff).append(
        read_dated_records(warehouse, ~before_cutoff)
    )
    reload_dates(warehouse, warehouse.read("product_feed"), TABLE, ["2025-05-01"])
    statement = f"""
        SELECT version, mode, added_rows, coalesce(sum(row_count), 0) AS current_rows
        FROM {TABLE}__snapshots LEFT JOIN {TABLE}__files USING (version)
        GROUP BY version, mode, added_rows"""
    return run_sql(warehouse, statement)


AUDITED_VERSIONS_SQL = f"""
    WITH counts AS (
        SELECT count(*) FILTER (received_at < '2025-04-01') AS early, count(*) AS everything,
            count(*) FILTER (received_at >= '2025-04-01' AND received_at < '2025-05-01') AS april
        FROM {DATED_FEED_SQL})
    SELECT 1 AS entry_no, 1 AS version, NULL::INT AS parent_version, true AS is_current_ancestor,
        early AS added_rows, early AS total_rows, everything AS file_rows FROM counts
    UNION ALL SELECT 2, 2, 1, false, april, early + april, everything FROM counts
    UNION ALL SELECT 3, 1, NULL, true, early, early, everything FROM counts
    UNION ALL SELECT 4, 3, 1, true, everything - early, everything, everything FROM counts"""


def sql_history_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the metadata tables to identify the rolled-back load and compare live file and snapshot row counts."""
    warehouse = new_warehouse(spark, sf_dir)
    before_cutoff = received_before("2025-04-01")
    table = store_dated_records(warehouse, before_cutoff)
    table.append(
        read_dated_records(warehouse, ~before_cutoff & received_before("2025-05-01"))
    )
    table.rollback(1)
    table.append(read_dated_records(warehouse, ~before_cutoff))
    statement = f"""
        SELECT h.entry AS entry_no, version, h.committed_at AS made_current_at, s.parent_version,
            h.is_current_ancestor, s.added_rows, s.total_rows,
            (SELECT coalesce(sum(row_count), 0) FROM {TABLE}.files) AS file_rows
        FROM {TABLE}.history h JOIN {TABLE}.snapshots s USING (version)"""
    return run_sql(warehouse, statement)


STATISTICS_BY_DATE_SQL = f"SELECT date, count(*) AS row_count, {STATISTICS_SQL} FROM {DATED_FEED_SQL} GROUP BY date"


def compact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a table that has separate files for each week of arrival, and count its files before and after."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = filter_valid_dates(warehouse.read("product_feed"))
    with_week_df = feed_df.withColumn(
        "week", F.trunc(F.col("received_at").cast("date"), "week")
    ).drop("received_at")
    table = warehouse.table(TABLE, BY_DATE)
    table.append_separately(with_week_df, "week")
    snapshot_before = table.snapshot()
    compact(table, target_bytes=128 * MIB)
    snapshot_after = table.snapshot()
    return (
        compute_statistics_by_date(snapshot_after.read())
        .join(
            snapshot_before.file_sizes().groupBy("date").agg(row_count("files_before")),
            "date",
        )
        .join(
            snapshot_after.file_sizes().groupBy("date").agg(row_count("files_after")),
            "date",
        )
    )
