"""Per-product statistics and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import with_valid_day
from daytally.functions.statistics import (
    STATISTICS,
    merge_partial_aggregates,
    partial_aggregates,
    row_count,
)

# Round totals to this precision when ranking, so that floating-point summation order cannot break a tie.
_RANKING_DECIMALS = 6


def get_listed_names(product_list_df: DataFrame) -> DataFrame:
    """Return the lexicographically smallest non-empty name for each id in the product list."""
    valid_df = product_list_df.filter(F.col("id").isNotNull() & (F.col("name") != ""))
    return valid_df.groupBy("id").agg(F.min("name").alias("name"))


def summarize_products(records_df: DataFrame, product_list_df: DataFrame) -> DataFrame:
    """Return each product's listed name, date range, distinct day count and statistics.

    Distinct days are tracked in one bitmap per 64-day bucket, so a task shuffles one row per product and
    bucket rather than one per date. Names are joined after aggregation to avoid skew from hot product ids.
    """
    epoch_day = F.unix_date("day")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(64))
    )
    partial_aggregates_df = (
        with_valid_day(records_df.filter(F.col("id").isNotNull()))
        .groupBy("id", F.floor(epoch_day / 64))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.bit_or(day_bit).alias("day_bits"),
            *partial_aggregates(),
        )
    )
    products_df = partial_aggregates_df.groupBy("id").agg(
        F.min("first_day").cast("string").alias("first_date"),
        F.max("last_day").cast("string").alias("last_date"),
        F.sum(F.bit_count("day_bits")).alias("day_count"),
        *merge_partial_aggregates(),
    )
    enriched_df = products_df.join(get_listed_names(product_list_df), "id", "left")
    return enriched_df.select(
        "id", "name", "first_date", "last_date", "day_count", *STATISTICS
    )


def rank_products(records_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` products by total value for each date, breaking ties by ascending id.

    Spark also applies the limit on `place` before the shuffle, so each window partition receives only
    the top k rows from each task, regardless of how many products the date has.
    """
    valid_df = with_valid_day(
        records_df.filter(F.col("id").isNotNull() & F.col("value").isNotNull())
    )
    totals_df = valid_df.groupBy("day", "id").agg(
        row_count(), F.sum("value").alias("total_value")
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.round("total_value", _RANKING_DECIMALS).desc(), "id"
    )
    top_products_df = totals_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_k)
    return top_products_df.select(
        F.col("day").cast("string").alias("date"),
        "place",
        "id",
        "row_count",
        "total_value",
    )
