"""Expected values per product and date, used to impute nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import pad_date, filter_valid_dates
from daytally.functions.statistics import is_finite, row_count
from daytally.models.trends import filter_before_date, days_after
from daytally.operators.staging import stage

# The lower and upper quartiles, plus both middle values for the median of an even count.
_QUANTILES = [0.25, 0.5, 0.5 + 1e-9, 0.75]
# Evenly spaced quantiles that approximate a product's distribution when computing the global median.
_PROFILE_QUANTILES = [(step + 0.5) / 15 for step in range(15)]
_BINS_PER_LOG_UNIT = 200
_QUANTILE_ACCURACY = 1000
# Drift is applied only if it is fitted on at least this many rows and exceeds this many standard errors.
_DRIFT_MIN_ROWS = 30
_DRIFT_MIN_STD_ERRORS = 3


def fit_value_model(training_df: DataFrame, origin: str) -> DataFrame:
    """Return one row per product with its median, quartiles, `profile` and relative daily drift around `origin`.

    The median is robust to outliers. The drift is the regression slope of the log values, shrunk toward zero
    as its relative standard error increases.
    """
    points = training_df.select(
        "id", "value", F.log("value").alias("level"), days_after(origin).alias("day")
    )
    product_stats = points.groupBy("id").agg(
        F.percentile_approx(
            "value", _QUANTILES + _PROFILE_QUANTILES, _QUANTILE_ACCURACY
        ).alias("quantiles"),
        row_count("value_count"),
        F.count("level").alias("rows"),
        F.regr_avgx("level", "day").alias("mean_day"),
        F.regr_sxy("level", "day").alias("covariation"),
        F.regr_sxx("level", "day").alias("day_variation"),
        F.regr_syy("level", "day").alias("level_variation"),
    )
    slope = F.try_divide("covariation", "day_variation")
    explained_ss = slope * F.col("covariation")
    relative_variance = F.try_divide(
        F.col("level_variation") - explained_ss, explained_ss * (F.col("rows") - 2)
    )
    shrinkage_factor = F.greatest(
        1 - _DRIFT_MIN_STD_ERRORS**2 * relative_variance, F.lit(0.0)
    )
    has_history = (F.col("rows") >= _DRIFT_MIN_ROWS) & (
        F.col("day_variation") >= F.col("rows")
    )
    return product_stats.select(
        "id",
        (F.col("quantiles")[1] / 2 + F.col("quantiles")[2] / 2).alias("median"),
        F.col("quantiles")[0].alias("lower_quartile"),
        F.col("quantiles")[3].alias("upper_quartile"),
        F.zeroifnull("mean_day").alias("mean_day"),
        F.when(has_history, slope * shrinkage_factor).otherwise(0.0).alias("drift"),
        F.slice("quantiles", len(_QUANTILES) + 1, len(_PROFILE_QUANTILES)).alias(
            "profile"
        ),
        "value_count",
    )


def predict_values(records: DataFrame, start_date: str) -> DataFrame:
    """Train on finite values before `start_date`, and predict a value for each product and date on or after it.

    Predictions follow the product's drift, clipped to its interquartile range. Null and unseen ids fall back to
    the approximate median of all training values. The training rows and the rows to score are each scanned once.
    """
    training_df = filter_before_date(records, start_date).filter(
        is_finite(F.col("value"))
    )
    model = stage(fit_value_model(training_df, start_date))
    scoring_df = (
        filter_valid_dates(records.filter(F.col("date") >= pad_date(start_date)))
        .groupBy("id", "date")
        .agg(row_count(), F.count_if(F.col("value").isNull()).alias("null_values"))
    )
    prediction = F.col("median") * F.exp(
        F.col("drift") * (days_after(start_date) - F.col("mean_day"))
    )
    clipped = F.least(F.greatest(prediction, "lower_quartile"), "upper_quartile")
    return scoring_df.join(model, "id", "left").select(
        "id",
        "date",
        "row_count",
        "null_values",
        F.coalesce(clipped, _overall_median(model)).alias("expected_value"),
    )


def _overall_median(model: DataFrame) -> Column:
    """Estimate the global median from log-binned product profiles, so the final task reads only one row per bin."""
    points = model.select(F.explode("profile").alias("value"), "value_count")
    bins = points.groupBy(
        F.signum("value"), F.round(F.log(F.abs("value")) * _BINS_PER_LOG_UNIT)
    ).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("value"),
        F.sum("value_count").alias("weight"),
    )
    return bins.agg(F.percentile("value", 0.5, F.col("weight"))).scalar()
