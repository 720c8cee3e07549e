"""Many-to-one lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from daytally.operators.staging import stage_and_observe
from daytally.sources.literals import create_literal_df

BROADCAST_LIMIT_SETTING = "spark.daytally.maxBroadcastBytes"

_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_BUCKETS_PER_TASK = 16
_SALTS_PER_TASK = 4


class Lookup(NamedTuple):
    """The smaller side of a join, with its measured in-memory size in bytes.

    Spark's own estimate uses the compressed file size, which can be far smaller.
    """

    rows: DataFrame
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit the limit, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast lookup, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def size_in_memory(df: DataFrame) -> Column:
    """Build an aggregate estimating in-memory size: 8 bytes per row and per field, plus variable-length data."""
    row_bytes = F.lit(8 + 8 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType | DatetimeType):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def stage_lookup(df: DataFrame) -> Lookup:
    """Materialize and measure a lookup once so it can be reused across joins."""
    staged_df, metrics = stage_and_observe(df, size_bytes=size_in_memory(df))
    return Lookup(staged_df, metrics["size_bytes"])


def join_lookup(
    df: DataFrame, lookup: Lookup, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` that has at most one row per key; `how` is left, inner, semi or anti.

    A lookup that is small enough is broadcast, so `df` is not shuffled. Otherwise both sides are
    shuffled, and skewed keys, including null, are salted to spread them across tasks.
    """
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.rows), list(keys), how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal keys produce the same hash only if their types match.
    lookup_df = lookup.rows.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK)).alias(
        "_bucket"
    )
    skewed_buckets = _find_skewed_buckets(df, bucket, num_partitions)
    if not skewed_buckets:
        return df.join(lookup_df.hint("merge"), list(keys), how)

    salt_counts_df = F.broadcast(
        create_literal_df(df.sparkSession, skewed_buckets, "_bucket bigint, _lanes int")
    )
    num_salts = F.coalesce("_lanes", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.select("*", bucket)
            .join(salt_counts_df, "_bucket", "left")
            .select(*side_df.columns, salt.alias("_lane"))
        )

    # Salt by input partition ID: it spreads exact duplicates and is stable across task retries.
    salted_df = with_salt(df, F.spark_partition_id() % num_salts)
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def _find_skewed_buckets(
    df: DataFrame, bucket: Column, num_partitions: int
) -> list[Row]:
    """Return the buckets with more rows than the average shuffle partition, along with their salt counts.

    There are always fewer than `num_partitions` such buckets. Counting hash buckets instead of keys
    keeps this pass cheap even for high-cardinality keys.
    """
    counts_df = df.groupBy(bucket).count()
    skew_ratio = (
        F.col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    return (
        counts_df.filter(skew_ratio > 1)
        .select("_bucket", F.ceil(skew_ratio * _SALTS_PER_TASK))
        .collect()
    )
