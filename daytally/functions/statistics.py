"""Aggregate expressions for the daily analysis, shared by batch jobs, reports and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("record_count", "total_value", "avg_value")


def statistics_aggregates() -> list[Column]:
    """Return the count of non-null ids, and the sum and mean of non-null values regardless of id."""
    return [
        F.count("id").alias("record_count"),
        F.sum(_value_as_double()).alias("total_value"),
        F.avg(_value_as_double()).alias("avg_value"),
    ]


def partial_aggregates() -> list[Column]:
    """Return additive partial aggregates, with `value_count` in place of the mean."""
    return [
        F.count("id").alias("record_count"),
        F.sum(_value_as_double()).alias("total_value"),
        F.count("value").alias("value_count"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Merge `partial_aggregates` into the overall `statistics_aggregates`, weighting each source value equally."""
    return [
        sum_counts("record_count"),
        F.sum("total_value").alias("total_value"),
        F.try_divide(F.sum("total_value"), F.sum("value_count")).alias("avg_value"),
    ]


def row_count(alias: str = "row_count") -> Column:
    """Count all rows, including those with null ids."""
    return F.count("*").alias(alias)


def sum_counts(column: str) -> Column:
    """Sum partial counts, keeping the column name. Returns 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def _value_as_double() -> Column:
    """Cast `value` so that sums and means are doubles, even for integer or decimal sources."""
    return F.col("value").cast("double")
