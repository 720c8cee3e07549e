"""Totals across dates. Records are pre-aggregated to one row per date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import aggregate_by_valid_date
from daytally.functions.statistics import (
    merge_partial_aggregates,
    partial_aggregates,
    row_count,
    statistics_aggregates,
)


def overall_statistics(records: DataFrame) -> DataFrame:
    """Return one row of statistics over all records, regardless of date."""
    return records.agg(
        row_count(), F.count("value").alias("value_count"), *statistics_aggregates()
    )


def with_grand_total_placeholder(df: DataFrame, *columns: str) -> DataFrame:
    """Add a row with 'all' in `columns` and nulls elsewhere, so grouping yields a total even for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit("all").alias(name) for name in columns)
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def roll_up_periods(records: DataFrame) -> DataFrame:
    """Return statistics per week (Monday to Sunday), per month and overall."""
    daily_partials = aggregate_by_valid_date(records, *partial_aggregates())
    period_starts = {
        "week": F.trunc("day", "week").cast("string"),
        "month": F.trunc("day", "month").cast("string"),
        "all": F.lit("all"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        with_grand_total_placeholder(
            daily_partials.select("*", F.inline(F.array(*periods))),
            "period",
            "period_start",
        )
        .groupBy("period", "period_start")
        .agg(F.count("date").alias("day_count"), *merge_partial_aggregates())
    )


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Return each date's total with its previous-day, rolling seven-day and month-to-date totals."""
    daily_totals = aggregate_by_valid_date(records, F.sum("value").alias("total_value"))
    day = F.col("day")
    # The window is partitioned by month, so copy each month's last six days into the next for the lookback.
    months = F.array_distinct(
        F.array(F.trunc(day, "month"), F.trunc(F.date_add(day, 6), "month"))
    )
    in_own_month = F.col("month") == F.trunc(day, "month")
    month_window = Window.partitionBy("month").orderBy("day_number")
    return (
        daily_totals.select(
            "*", F.unix_date(day).alias("day_number"), F.explode(months).alias("month")
        )
        .withColumns(
            {
                "previous_total": F.sum("total_value").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "week_total": F.sum("total_value").over(
                    month_window.rangeBetween(-6, 0)
                ),
                "month_to_date": F.sum(F.when(in_own_month, F.col("total_value"))).over(
                    month_window
                ),
            }
        )
        .filter(in_own_month)
        .withColumn("change_ratio", F.try_divide("total_value", "previous_total"))
        .select(
            "date",
            "total_value",
            "previous_total",
            "change_ratio",
            "week_total",
            "month_to_date",
        )
    )
