"""Queries that modify existing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import time_literal
from daytally.functions.statistics import STATISTICS, row_count
from daytally.operators.record_versions import (
    add_changes,
    read_versions,
    initialize_history,
)
from daytally.operators.row_changes import delete_where, merge_change_log, update_where
from daytally.plans.extract import reload_dates
from daytally.plans.refresh import refresh_results
from daytally.plans.upkeep import (
    apply_listed_names,
    archive_before,
    delete_unlisted,
    repair_duplicates,
)
from daytally.queries.common import (
    DATED_FEED_SQL,
    RESULTS_TABLE,
    STATISTICS_SQL,
    TABLE,
    read_dated_records,
    compute_statistics_by_date,
    new_warehouse,
    received_before,
    reopen,
    store_dated_records,
    store_timed_records,
)

MERGED_RECORDS_SQL = """
    WITH latest AS (
        SELECT * FROM record_changes WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT * FROM timed_records ANTI JOIN latest USING (id)
    UNION ALL SELECT id, name, value, created_at FROM latest WHERE op <> 'delete'"""


def merge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the source's change log into the day-partitioned table."""
    warehouse = new_warehouse(spark, sf_dir)
    table = store_timed_records(warehouse)
    merge_change_log(table, warehouse.read("record_changes"))
    return table.read()


RECORD_VERSIONS_SQL = """
    WITH changes AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS next_change
        FROM (SELECT DISTINCT * FROM record_changes WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')))
    SELECT id, name, value, created_at, change_id, changed_at AS valid_from, next_change AS valid_to
    FROM changes WHERE op <> 'delete'
    UNION ALL SELECT *, NULL, NULL, (SELECT min(changed_at) FROM changes WHERE id = timed_records.id)
    FROM timed_records"""


def record_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of every record from a change log applied in two batches."""
    warehouse = new_warehouse(spark, sf_dir)
    history_table = warehouse.table("record_versions")
    changes_df = warehouse.read("record_changes")
    initialize_history(history_table, warehouse.read("timed_records"))
    in_first_batch = F.col("changed_at") < time_literal("2025-05-01")
    add_changes(history_table, changes_df.filter(in_first_batch))
    add_changes(history_table, changes_df.filter(~in_first_batch))
    return read_versions(history_table)


RECORDS_WITHOUT_NEGATIVES_SQL = f"""
    SELECT id, name, value, date FROM {DATED_FEED_SQL} WHERE (date >= '2025-05-01' AND value < 0) IS NOT TRUE"""


def delete_rows_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete rows with negative values from May onwards. Earlier partitions are neither read nor rewritten."""
    table = store_dated_records(new_warehouse(spark, sf_dir))
    delete_where(table, (F.col("date") >= "2025-05-01") & (F.col("value") < 0))
    return table.read()


RECORDS_WITHOUT_UNSET_CLOCKS_SQL = """
    SELECT id, name, value, CASE WHEN created_at >= '1970-01-02' THEN created_at END AS created_at FROM timed_records"""


def update_rows_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null out `created_at` values from an unset clock (before 1970-01-02), moving the rows to another partition."""
    table = store_timed_records(new_warehouse(spark, sf_dir))
    update_where(
        table,
        {"created_at": F.lit(None)},
        F.col("created_at") < time_literal("1970-01-02"),
    )
    return table.read()


LISTED_RECORDS_SQL = f"""
    SELECT id, name, value, date FROM {DATED_FEED_SQL} WHERE id IS NULL OR id IN (SELECT id FROM product_names)"""


def delete_unlisted_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete rows whose product is not in the product list, across all dates."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse)
    delete_unlisted(warehouse, TABLE, warehouse.read("product_names"))
    return warehouse.read(TABLE)


LISTED_NAMES_SQL = "(SELECT id, min(name) AS listed_name FROM product_names WHERE name <> '' GROUP BY id)"
RENAMED_RECORDS_SQL = f"""
    SELECT id, coalesce(listed_name, name) AS name, value, date
    FROM {DATED_FEED_SQL} LEFT JOIN {LISTED_NAMES_SQL} USING (id)"""


def update_product_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the product names from the feed with those in the product list."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse)
    apply_listed_names(warehouse, TABLE, warehouse.read("product_names"))
    return warehouse.read(TABLE)


DEDUPLICATED_RESULTS_SQL = f"""
    SELECT date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, {STATISTICS_SQL}
    FROM (SELECT id, name, value, date, count(*) AS copies FROM {DATED_FEED_SQL} GROUP BY ALL) GROUP BY date"""


def duplicate_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the table and return the corrected results with each date's row count before and after."""
    warehouse = new_warehouse(spark, sf_dir)
    before_df = store_dated_records(warehouse).read()
    repair_duplicates(warehouse, TABLE)
    return (
        before_df.groupBy("date")
        .agg(row_count("rows_before"))
        .join(
            warehouse.read(TABLE).groupBy("date").agg(row_count("rows_after")), "date"
        )
        .join(warehouse.read(RESULTS_TABLE).select("date", *STATISTICS), "date")
    )


STATISTICS_BY_LOCATION_SQL = f"""
    SELECT date, CASE WHEN date < '2025-04-01' THEN 'archive' ELSE 'live' END AS location,
        count(*) AS row_count, {STATISTICS_SQL}
    FROM {DATED_FEED_SQL} GROUP BY date"""


def archive_old_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the partitions before April, then compute daily statistics for the archive and live tables."""
    warehouse = new_warehouse(spark, sf_dir)
    archive_table = f"{TABLE}_archive"
    store_dated_records(warehouse)
    archive_before(warehouse, TABLE, archive_table, "2025-04-01")
    archived_df = compute_statistics_by_date(warehouse.read(archive_table)).withColumn(
        "location", F.lit("archive")
    )
    live_df = compute_statistics_by_date(warehouse.read(TABLE)).withColumn(
        "location", F.lit("live")
    )
    return archived_df.union(live_df).select(
        "date", "location", "row_count", *STATISTICS
    )


REFRESHED_RESULTS_SQL = f"""
    SELECT date, {STATISTICS_SQL}, date = '2025-03-31' OR bool_or(received_at >= '2025-05-15') AS refreshed
    FROM {DATED_FEED_SQL} WHERE date >= '2025-03-08' GROUP BY date"""


def refresh_changed_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the results after an append, a delete and a reload, detecting the changed dates automatically."""
    warehouse = new_warehouse(spark, sf_dir)
    in_first_batch = received_before("2025-05-15")
    table = store_dated_records(warehouse, in_first_batch)
    refresh_results(warehouse, TABLE)
    table.append(read_dated_records(warehouse, ~in_first_batch))
    delete_where(table, F.col("date") < "2025-03-08")
    reload_dates(warehouse, warehouse.read("product_feed"), TABLE, ["2025-03-31"])
    refreshed_dates = refresh_results(reopen(warehouse), TABLE)
    return warehouse.read(RESULTS_TABLE).select(
        "date", *STATISTICS, F.col("date").isin(refreshed_dates).alias("refreshed")
    )
