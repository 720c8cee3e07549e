"""Shared query helpers: warehouse setup, initial table loads and SQL fragments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.folders import new_scratch_dir
from daytally.functions.dates import time_literal, filter_valid_dates
from daytally.functions.statistics import row_count, statistics_aggregates
from daytally.plans.analyze import result_table_name
from daytally.sources.inputs import RECORD_COLUMNS, TIMED_SCHEMA
from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

TABLE = "product_values"
RESULTS_TABLE = result_table_name(TABLE)
TIMED_TABLE = "records_by_day"

VALID_DATE_SQL = """coalesce(
    regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL,
    false)"""
DATED_FEED_SQL = f"(SELECT *, try_cast(date AS DATE) AS day FROM product_feed WHERE {VALID_DATE_SQL})"
STATISTICS_SQL = (
    "count(id) AS record_count, sum(value) AS total_value, avg(value) AS avg_value"
)


def calendar_sql(start_date: str, end_date: str) -> str:
    """Return a date spine subquery with one row per day in the range, as the date `day` and the string `date`."""
    return f"""(
        SELECT moment::DATE AS day, moment::DATE::VARCHAR AS date
        FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) days(moment))"""


def new_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch space that reads its inputs from `sf_dir`."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse").path, sf_dir)


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its path with no in-memory state, as a restarted job would."""
    return Warehouse(warehouse.spark, warehouse.folder.path, warehouse.inputs)


def received_before(cutoff: str) -> Column:
    return F.col("received_at") < time_literal(cutoff)


def read_dated_records(
    warehouse: Warehouse, condition: Column | None = None
) -> DataFrame:
    """Read the feed records with valid dates, optionally filtered by `condition`."""
    feed_df = warehouse.read("product_feed")
    return filter_valid_dates(
        feed_df if condition is None else feed_df.filter(condition)
    ).select(*RECORD_COLUMNS)


def store_dated_records(warehouse: Warehouse, condition: Column | None = None) -> Table:
    """Overwrite the date-partitioned data table with the output of `read_dated_records`."""
    table = warehouse.table(TABLE, BY_DATE)
    table.replace(read_dated_records(warehouse, condition))
    return table


def store_timed_records(warehouse: Warehouse) -> Table:
    """Create the table partitioned by creation day and insert all timestamped records."""
    table = warehouse.create_table(TIMED_TABLE, TIMED_SCHEMA, BY_CREATED_DAY)
    table.append(warehouse.read("timed_records"))
    return table


def compute_statistics_by_date(records_df: DataFrame) -> DataFrame:
    """Compute the row count and statistics for each date."""
    return records_df.groupBy("date").agg(row_count(), *statistics_aggregates())
