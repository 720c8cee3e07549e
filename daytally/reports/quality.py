"""Data quality checks on the source: volume, date profiles and arrival delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import (
    build_calendar,
    is_valid_date,
    pad_date,
    to_utc_date,
    with_valid_day,
)
from daytally.functions.statistics import row_count

_BASELINE_DAYS = 7


def check_volumes(
    records: DataFrame, start_date: str, end_date: str, tolerance: float = 2.0
) -> DataFrame:
    """Classify the volume of each day in a date range as empty, low, high or ok.

    A day is low or high if its row count differs from the median of the previous seven days by more than
    a factor of `tolerance`. The first seven days have no baseline.
    """
    counts = (
        records.filter(F.col("date").between(pad_date(start_date), pad_date(end_date)))
        .groupBy("date")
        .agg(row_count())
    )
    daily_counts = (
        build_calendar(records.sparkSession, start_date, end_date)
        .join(counts, "date", "left")
        .fillna({"row_count": 0})
    )
    # The unpartitioned window holds only one row per day in the range.
    previous_counts = F.collect_list("row_count").over(
        Window.orderBy("date").rowsBetween(-_BASELINE_DAYS, -1)
    )
    median = F.when(
        F.size(previous_counts) == _BASELINE_DAYS,
        F.get(F.sort_array(previous_counts), _BASELINE_DAYS // 2),
    )
    actual = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(actual == 0, "empty")
        .when(actual * tolerance < baseline, "low")
        .when(actual > baseline * tolerance, "high")
        .otherwise("ok")
    )
    return daily_counts.withColumn("usual_rows", median).withColumn("status", status)


def profile_dates(records: DataFrame) -> DataFrame:
    """Return null counts, duplicate counts and the value range for each date string, valid or not.

    Aggregates in stages: by distinct row, then by product, then by date. This yields both distinct counts
    without expanding the input, and spreads a skewed date or product across all tasks.
    """

    def count_nulls(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNull(), F.col("copies")).otherwise(0))

    distinct_rows = records.groupBy("date", "id", "name", "value").agg(
        row_count("copies")
    )
    product_stats = distinct_rows.groupBy("date", "id").agg(
        F.sum("copies").alias("copies"),
        row_count("distinct_rows"),
        count_nulls("name").alias("null_names"),
        count_nulls("value").alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return product_stats.groupBy("date").agg(
        is_valid_date().alias("valid_date"),
        F.sum("copies").alias("row_count"),
        count_nulls("id").alias("null_ids"),
        F.sum("null_names").alias("null_names"),
        F.sum("null_values").alias("null_values"),
        F.count("id").alias("distinct_ids"),
        (F.sum("copies") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def measure_delays(feed: DataFrame) -> DataFrame:
    """Return the row count, total value and cumulative share of rows for each arrival delay in days."""
    delay = F.datediff(to_utc_date(feed, "received_at"), "day").alias("delay_days")
    delays = (
        with_valid_day(feed)
        .groupBy(delay)
        .agg(row_count(), F.sum("value").alias("total_value"))
    )
    # The unpartitioned window holds only one row per distinct delay.
    cumulative_window = Window.orderBy("delay_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "share_arrived",
        F.sum("row_count").over(cumulative_window)
        / F.sum("row_count").over(full_window),
    )
