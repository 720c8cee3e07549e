"""Queries for the extract and analyze jobs and the daily pipeline that chains them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.folders import new_scratch_dir
from daytally.functions.statistics import STATISTICS, row_count
from daytally.plans.analyze import (
    RESULT_SCHEMA,
    ColumnMapping,
    analyze_all_dates,
    analyze_date,
    analyze_sources,
    result_table_name,
    compute_results_by_timestamp,
)
from daytally.plans.daily import run_day, run_days
from daytally.plans.extract import extract_date, extract_or_append
from daytally.plans.user_code import run_job, run_sql
from daytally.queries.common import (
    DATED_FEED_SQL,
    RESULTS_TABLE,
    STATISTICS_SQL,
    TABLE,
    calendar_sql,
    new_warehouse,
    store_dated_records,
)
from daytally.sources.inputs import read_input
from daytally.sources.literals import create_literal_df
from daytally.tables.partitioning import BY_DATE
from daytally.tables.warehouse import Warehouse

EXTRACTED_DATE_SQL = (
    "SELECT id, name, value, date FROM product_feed WHERE date = '2025-05-01'"
)


def extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract two dates into one table. Each extract overwrites the table, so only the second date remains."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = warehouse.read("product_feed")
    for date in ("2025-04-30", "2025-05-01"):
        extract_date(warehouse, feed_df, TABLE, date)
    return warehouse.read(TABLE)


EXTRACTED_RECORDS_AND_RESULT_SQL = f"""
    SELECT 'data' AS kind, *, NULL::BIGINT AS record_count, NULL::DOUBLE AS total_value, NULL::DOUBLE AS avg_value
    FROM ({EXTRACTED_DATE_SQL})
    UNION ALL (
        SELECT 'result', NULL, NULL, NULL, date, {STATISTICS_SQL} FROM product_feed
        WHERE date IN ('2025-04-30', '2025-05-01') GROUP BY date ORDER BY date DESC LIMIT 1)"""


def catalog_extract_analyze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and analyze two dates into a new database in the session catalog, then query it with Spark SQL."""
    warehouse = new_warehouse(spark, sf_dir)
    location = new_scratch_dir(spark, "database")
    database = location.name.replace("-", "_")
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :location", {"location": location.path}
    )
    data_table = f"{database}.{TABLE}"
    results_table = f"{database}.{RESULTS_TABLE}"
    for date in ("2025-04-30", "2025-05-01"):
        extract_date(warehouse, warehouse.read("product_feed"), data_table, date)
        analyze_date(warehouse, data_table, date, results_table)
    stored_df = (
        spark.table(results_table)
        if spark.catalog.tableExists(results_table)
        else create_literal_df(spark, [], RESULT_SCHEMA)
    )
    result_df = stored_df.select(F.lit("result").alias("kind"), "date", *STATISTICS)
    return spark.sql(f"SELECT 'data' AS kind, * FROM {data_table}").unionByName(
        result_df, allowMissingColumns=True
    )


APPENDED_EXTRACTS_SQL = f"""
    SELECT id, name, value, date FROM product_feed WHERE date IN ('2025-04-30', '2025-05-01')
    UNION ALL {EXTRACTED_DATE_SQL}"""


def extract_append_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract a date twice into an append-only table; both runs fall back to appending."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = warehouse.read("product_feed")
    extract_or_append(warehouse, feed_df, TABLE, "2025-04-30")
    warehouse.table(TABLE).set_append_only()
    for _ in range(2):
        extract_or_append(warehouse, feed_df, TABLE, "2025-05-01")
    return warehouse.read(TABLE)


LAST_ANALYSED_DATE_SQL = f"""
    SELECT date, {STATISTICS_SQL} FROM product_feed WHERE date IN ('2025-04-30', '2025-05-01', '2025-05-04')
    GROUP BY date ORDER BY date DESC LIMIT 1"""


def analyze_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyze three dates of a stored table in sequence. Only the result for the last non-empty date remains."""
    warehouse = new_warehouse(spark, sf_dir)
    store_dated_records(warehouse)
    for date in ("2025-04-30", "2025-05-01", "2025-05-04"):
        analyze_date(warehouse, TABLE, date)
    return _read_stored_results(warehouse)


DAILY_STATISTICS_SQL = (
    f"SELECT date, {STATISTICS_SQL} FROM {DATED_FEED_SQL} GROUP BY date"
)


def analyze_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyze every valid date in the feed and write the results to a named output table."""
    warehouse = new_warehouse(spark, sf_dir)
    analyze_all_dates(warehouse, "product_feed", "feed_statistics")
    return warehouse.read("feed_statistics")


SOURCE_MAPPINGS = {
    "events": ColumnMapping("event_id", "value", "ts"),
    "orders": ColumnMapping("o_orderkey", "o_totalprice", "o_orderdate"),
    "lineitem": ColumnMapping("l_orderkey", "l_extendedprice", "l_shipdate"),
}

STATISTICS_BY_SOURCE_SQL = f"""
    SELECT source_table, moment::DATE::VARCHAR AS date, {STATISTICS_SQL}
    FROM (
        SELECT 'events' AS source_table, event_id AS id, value, ts AS moment FROM events
        UNION ALL SELECT 'orders', o_orderkey, o_totalprice, o_orderdate FROM orders
        UNION ALL SELECT 'lineitem', l_orderkey, l_extendedprice, l_shipdate FROM lineitem)
    WHERE moment IS NOT NULL GROUP BY ALL"""


def analyze_many_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily statistics for events, orders and line items, writing one result table per source."""
    warehouse = new_warehouse(spark, sf_dir)
    analyze_sources(warehouse, SOURCE_MAPPINGS)
    result_dfs = [
        warehouse.read(result_table_name(source)).select(
            F.lit(source).alias("source_table"), "date", *STATISTICS
        )
        for source in SOURCE_MAPPINGS
    ]
    return reduce(DataFrame.union, result_dfs)


SHIPMENT_STATISTICS_SQL = f"""
    SELECT l_shipdate::DATE::VARCHAR AS date, {STATISTICS_SQL}
    FROM (SELECT l_orderkey AS id, l_extendedprice AS value, l_shipdate FROM lineitem)
    WHERE l_shipdate IS NOT NULL GROUP BY ALL"""


def shipment_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute line item statistics by ship date directly from the input, without writing a table."""
    line_items_df = read_input(spark, sf_dir, "lineitem")
    return compute_results_by_timestamp(
        line_items_df, SOURCE_MAPPINGS["lineitem"]
    ).drop("analysis_time")


SINGLE_RUN_RESULT_SQL = f"""
    SELECT date, {STATISTICS_SQL}, count(*) AS table_rows FROM product_feed WHERE date = '2025-05-01' GROUP BY date"""


def daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract, process and analyze one date in an empty warehouse."""
    warehouse = new_warehouse(spark, sf_dir)
    run_day(warehouse, warehouse.read("product_feed"), TABLE, "2025-05-01")
    return _results_with_table_rows(warehouse)


KEPT_DAYS_RESULTS_SQL = f"""
    SELECT date, {STATISTICS_SQL}, count(*) AS table_rows FROM product_feed
    WHERE date IN ('2025-04-30', '2025-05-01', '2025-05-02', '2025-05-04') GROUP BY date"""


def daily_run_keep_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline five times, retaining earlier dates. Covers an unpadded date, a rerun and an empty date."""
    warehouse = new_warehouse(spark, sf_dir)
    feed_df = warehouse.read("product_feed")
    for date in ("2025-04-30", "2025-05-01", "2025-5-2", "2025-05-01", "2025-05-04"):
        run_day(warehouse, feed_df, TABLE, date, keep_days=True)
    return _results_with_table_rows(warehouse).drop("analysis_time")


WEEK_OF_RUNS_SQL = f"""
    SELECT date, coalesce(table_rows, 0) AS table_rows, record_count, total_value, avg_value,
        max(CASE WHEN table_rows > 0 THEN date END) OVER (ORDER BY date) AS result_date
    FROM {calendar_sql("2025-04-28", "2025-05-04")}
    LEFT JOIN (SELECT date, count(*) AS table_rows, {STATISTICS_SQL} FROM product_feed GROUP BY date) USING (date)"""


def daily_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline for a week of dates in one warehouse and return the logged metrics."""
    warehouse = new_warehouse(spark, sf_dir)
    return run_days(
        warehouse, warehouse.read("product_feed"), TABLE, "2025-04-28", "2025-05-04"
    ).drop("succeeded")


STATISTICS_BY_NAME_SQL = f"""
    SELECT name, {STATISTICS_SQL} FROM product_feed WHERE date BETWEEN '2025-04-01' AND '2025-05-31' GROUP BY name"""


def adhoc_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a parameterized user query that computes statistics per name over a range of date strings."""
    statement = """
        SELECT name, count(id) AS record_count, sum(value) AS total_value, avg(value) AS avg_value
        FROM product_feed
        WHERE date >= :first_date AND date <= :last_date
        GROUP BY name"""
    return run_sql(
        new_warehouse(spark, sf_dir),
        statement,
        {"first_date": "2025-04-01", "last_date": "2025-05-31"},
    )


STATISTICS_BY_WEEKDAY_SQL = f"""
    SELECT isodow(day)::INT AS weekday, {STATISTICS_SQL} FROM {DATED_FEED_SQL} WHERE date >= '2025-03-01' GROUP BY 1"""


def custom_job_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the example weekday statistics job with command-line arguments and a Spark config override."""
    warehouse = new_warehouse(spark, sf_dir)
    job_args = [
        "--table",
        "product_feed",
        "--output",
        "by_weekday",
        "--since",
        "2025-03-01",
    ]
    spark_conf = {"spark.sql.parquet.compression.codec": "zstd"}
    run_job(warehouse, "daytally.examples.weekday_statistics", job_args, spark_conf)
    return warehouse.read("by_weekday")


def _read_stored_results(warehouse: Warehouse) -> DataFrame:
    """Read the results table, creating it if needed, since runs that find no rows do not create it."""
    results_table = warehouse.table(RESULTS_TABLE, BY_DATE)
    if not results_table.exists:
        results_table.create(RESULT_SCHEMA)
    return results_table.read()


def _results_with_table_rows(warehouse: Warehouse) -> DataFrame:
    row_counts_df = warehouse.read(TABLE).groupBy("date").agg(row_count("table_rows"))
    return _read_stored_results(warehouse).join(row_counts_df, "date", "left")
