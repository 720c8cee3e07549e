"""Least-squares trends of daily totals and of each product's values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import (
    build_calendar,
    pad_date,
    parse_date,
    aggregate_by_valid_date,
    filter_valid_dates,
)
from daytally.functions.statistics import is_finite, row_count

# Slopes below this magnitude are treated as floating-point noise.
_NEGLIGIBLE_SLOPE = 1e-9


def days_after(origin: str) -> Column:
    """Return the number of days from `origin` to the `date` column."""
    return F.datediff(F.col("date").try_cast("date"), F.lit(pad_date(origin)))


def filter_before_date(records: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the records with a valid date before `cutoff_date`, for use as training data."""
    return filter_valid_dates(records.filter(F.col("date") < pad_date(cutoff_date)))


def forecast_daily_totals(
    records: DataFrame, start_date: str, days: int = 14
) -> DataFrame:
    """Forecast daily totals for `days` days starting at `start_date`, training on all earlier dates.

    Positive, finite totals are fitted with a log-linear model that has one intercept per weekday and a shared
    slope. The solution is closed-form: the slope pools the weekdays' centred sums of products, and each
    weekday's regression line passes through its means. Weekdays with no training data get a null forecast.
    """
    weekday = F.weekday(F.col("date").try_cast("date")).alias("weekday")
    day = days_after(start_date).alias("day")
    daily_totals = (
        aggregate_by_valid_date(
            records.filter(F.col("date") < pad_date(start_date)),
            F.sum("value").alias("total"),
        )
        .filter((F.col("total") > 0) & is_finite(F.col("total")))
        .select(weekday, day, F.log("total").alias("level"))
    )
    weekday_stats = daily_totals.groupBy("weekday").agg(
        row_count("training_days"),
        F.avg("day").alias("mean_day"),
        F.avg("level").alias("mean_level"),
        F.regr_sxy("level", "day").alias("covariation"),
        F.when(F.count("*") > 1, F.regr_sxx("level", "day")).alias("variation"),
    )
    all_weekdays_window = Window.partitionBy()
    slope = F.try_divide(
        F.sum("covariation").over(all_weekdays_window),
        F.sum("variation").over(all_weekdays_window),
    )
    model = weekday_stats.withColumn("slope", F.coalesce(slope, F.lit(0.0)))

    end_date = (parse_date(start_date) + timedelta(days - 1)).isoformat()
    log_total = F.col("mean_level") + F.col("slope") * (
        F.col("day") - F.col("mean_day")
    )
    return (
        build_calendar(records.sparkSession, start_date, end_date)
        .select("date", weekday, day)
        .join(model, "weekday", "left")
        .select(
            "date",
            F.zeroifnull("training_days").alias("training_days"),
            F.exp(log_total).alias("forecast_total"),
        )
    )


def fit_product_trends(records: DataFrame, forecast_date: str) -> DataFrame:
    """Fit a linear trend to each product's finite values before `forecast_date`, and extrapolate to that date.

    A product observed on only one date has a null slope and uses its mean as the forecast. The co-moments
    support partial aggregation, so rows for a hot key are combined map-side before the shuffle.
    """
    product_stats = (
        filter_before_date(records, forecast_date)
        .filter(F.col("id").isNotNull() & is_finite(F.col("value")))
        .withColumn("day", days_after(forecast_date))
        .groupBy("id")
        .agg(
            row_count(),
            F.count_distinct("day").alias("day_count"),
            F.regr_slope("value", "day").alias("slope"),
            F.avg("day").alias("mean_day"),
            F.avg("value").alias("mean_value"),
        )
    )
    slope = F.when(F.col("day_count") > 1, F.col("slope"))
    return product_stats.select(
        "id",
        "row_count",
        "day_count",
        F.when(F.abs(slope) < _NEGLIGIBLE_SLOPE, 0.0)
        .otherwise(slope)
        .alias("slope_per_day"),
        (F.col("mean_value") - F.zeroifnull(slope) * F.col("mean_day")).alias(
            "forecast_value"
        ),
    )
