"""Reconciliation of the job request log against the source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import aggregate_by_valid_date, parse_date_column
from daytally.functions.statistics import STATISTICS, row_count, statistics_aggregates
from daytally.operators.joins import join_lookup, stage_lookup


def evaluate_analysis_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Evaluate every analyze request in one pass over the records, with status bad_date, no_data or ok.

    As in the standalone job, a parseable date argument selects rows by exact string match. Dates outside
    the range of those arguments are not read.
    """
    requests = requests.filter(F.col("job") == "analyze").select(
        "request_id", "date_arg"
    )
    is_parseable = parse_date_column("date_arg").isNotNull()
    min_date, max_date = (
        requests.filter(is_parseable).agg(F.min("date_arg"), F.max("date_arg")).first()
    )
    daily_stats = (
        records.filter(F.col("date").between(min_date, max_date))
        .groupBy("date")
        .agg(*statistics_aggregates())
    )
    status = (
        F.when(~is_parseable, "bad_date")
        .when(F.col("date").isNull(), "no_data")
        .otherwise("ok")
    )
    return requests.join(
        daily_stats, is_parseable & (F.col("date_arg") == F.col("date")), "left"
    ).select("request_id", "date_arg", status.alias("status"), *STATISTICS)


def reconcile_loads(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Count rows received after each valid date's last extract and mark the date never_loaded, stale or complete."""
    last_extracts = stage_lookup(
        requests.filter(F.col("job") == "extract")
        .groupBy(F.col("date_arg").alias("date"))
        .agg(F.max("requested_at").alias("loaded_at"))
    )
    is_missing = F.col("loaded_at").isNull() | (
        F.col("received_at") > F.col("loaded_at")
    )
    status = (
        F.when(F.col("loaded_at").isNull(), "never_loaded")
        .when(F.col("missing_rows") > 0, "stale")
        .otherwise("complete")
    )
    daily_stats = aggregate_by_valid_date(
        join_lookup(feed, last_extracts, ["date"]),
        F.max("loaded_at").alias("loaded_at"),
        row_count("source_rows"),
        F.count_if(~is_missing).alias("loaded_rows"),
        F.count_if(is_missing).alias("missing_rows"),
        F.sum(F.when(is_missing, F.col("value"))).alias("missing_value"),
    )
    return daily_stats.drop("day").withColumn("status", status)
