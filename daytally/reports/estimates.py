"""Approximate aggregations using sketches, whose size is bounded regardless of the input row count."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.functions.dates import filter_valid_dates
from daytally.functions.statistics import row_count, sum_counts
from daytally.reports.totals import with_grand_total_placeholder

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers take 8 KB and have a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Merge per-task sketches into this many groups first, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def sketch_daily_products(records_df: DataFrame) -> DataFrame:
    """Return the non-null id count and a storable HyperLogLog sketch of the ids for each valid date."""
    sketch = F.hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("products")
    return (
        filter_valid_dates(records_df)
        .groupBy("date")
        .agg(F.count("id").alias("record_count"), sketch)
    )


def estimate_distinct_products(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct product counts per date, per month and overall, using only the daily sketches."""
    period = F.explode(F.array("date", F.substring("date", 1, 7), F.lit("all"))).alias(
        "period"
    )
    estimate = F.hll_sketch_estimate(
        F.hll_union_agg("products", allowDifferentLgConfigK=True)
    )
    return (
        with_grand_total_placeholder(
            sketches_df.select(period, "record_count", "products"), "period"
        )
        .groupBy("period")
        .agg(sum_counts("record_count"), estimate.alias("distinct_products"))
    )


def estimate_quantiles(
    records_df: DataFrame,
    quantiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the named quantiles per valid date, returning input values within `rank_error` of the exact rank.

    NaN sorts above all numbers. The sketch cannot order NaN, so it is replaced with infinity and then
    distinguished from real infinities using exact counts.
    """
    infinity = F.lit(math.inf)
    sortable_value = F.nanvl("value", infinity)
    daily_df = (
        filter_valid_dates(records_df)
        .groupBy("date")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.isnan("value")).alias("nans"),
            F.count_if(F.col("value") == infinity).alias("infinities"),
            F.percentile_approx(
                sortable_value, list(quantiles.values()), math.ceil(1 / rank_error)
            ).alias("estimates"),
        )
    )

    def extract_estimate(index: int, quantile: float) -> Column:
        value = F.col("estimates")[index]
        count = F.col("value_count")
        is_nan = (value == infinity) & (
            (F.col("infinities") == 0) | (count * quantile > count - F.col("nans"))
        )
        return F.when(is_nan, math.nan).otherwise(value)

    estimates = [
        extract_estimate(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    ]
    return daily_df.select("date", "value_count", *estimates)


def find_frequent_products(records_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy hitters: all ids that account for at least `min_share` of the rows with a non-null id.

    Ids below half of `min_share` are never returned. Misra-Gries sketches are built in a single pass,
    and their error bound holds for any row order. Even after truncating each merge group to its top k
    ids, the error in a count, as a fraction of those rows, is less than a quarter of `min_share`.
    """
    if not 0.0001 <= min_share <= 1:
        raise InvalidArgumentError("The share must lie between 0.0001 and 1")
    top_k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    group_top_k_df = (
        records_df.filter(F.col("id").isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            row_count(),
            F.call_function(
                "approx_top_k", "id", F.lit(top_k), F.lit(max_items_tracked)
            ).alias("leaders"),
        )
    )
    # This global aggregation collects at most _MERGE_GROUPS lists of `top_k` entries, regardless of input size.
    merged_df = group_top_k_df.agg(
        F.sum("row_count").alias("total_rows"),
        F.flatten(F.collect_list("leaders")).alias("leaders"),
    )
    return (
        merged_df.select("total_rows", F.inline("leaders"))
        .groupBy(F.col("item").alias("id"), "total_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
        .select("id", "estimated_rows", "total_rows")
    )
