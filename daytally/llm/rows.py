"""Schema-agnostic helpers for keying, nesting and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.joins import stage_lookup
from daytally.operators.staging import stage
from daytally.sources.literals import create_literal_df

DOCUMENT_KEY = ["doc_rank", "doc_hash"]

_NULLS_LAST_RANK = 2**63 - 1
_UNLIMITED_TASKS = 2**31 - 1


def document_key(rank_col: str = "doc_id") -> list[Column]:
    """Return two non-null key columns that identify a document and sort it by the integer `rank_col`, nulls last.

    Rows with the same id, rank and text share a key. Rank ties are broken by a hash of the id and text.
    """
    return [
        F.coalesce(F.col(rank_col).cast("long"), F.lit(_NULLS_LAST_RANK)).alias(
            "doc_rank"
        ),
        F.xxhash64("doc_id", F.col("text").isNull(), "text").alias("doc_hash"),
    ]


def fetch_texts(keyed_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
    """Return one row of `keyed_df` per document key in `lookup_keys_df`, ready to be joined on that key.

    The result may include other keys. If the staged lookup hashes are small enough to broadcast, only the
    matching texts are shuffled.
    """
    hashes = stage_lookup(lookup_keys_df.select("doc_hash").distinct())
    filtered_df = (
        keyed_df.join(hashes.hinted(), "doc_hash", "semi")
        if hashes.fits_broadcast
        else keyed_df
    )
    return filtered_df.dropDuplicates(DOCUMENT_KEY)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the join keys, allowing adaptive query execution (AQE) to handle skew.

    Spark would otherwise run the final aggregation in the join's stage, which prevents skew join optimization.
    An unbounded `coalesce` moves no data, but makes the planner discard the aggregate's output partitioning.
    """
    return df.join(agg_df.coalesce(_UNLIMITED_TASKS), join_keys, how)


def nest_columns(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unnest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the `row` struct and add `extra_cols`, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in extra_cols.items()}
    return df.select(*columns.values())


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return the rows nested by `nest_columns` with a consecutive zero-based `number` in sort order, and their count.

    Each task numbers one sorted range partition, and only per-partition statistics are collected. Ties are broken
    by input partition id, so even a heavily skewed value is spread across many partitions.
    """
    sort_keys = {
        f"key_{i}": key for i, key in enumerate([*order_by, F.spark_partition_id()])
    }
    keyed_df = nest_columns(df, *(key.alias(name) for name, key in sort_keys.items()))
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    staged = stage(
        sorted_df.select(
            "row",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )

    offsets, total_rows = [], 0
    for partition_id, min_serial, size in sorted(
        staged.groupBy("range").agg(F.min("serial"), F.count("*")).collect()
    ):
        offsets.append((partition_id, total_rows - min_serial))
        total_rows += size
    offsets_df = F.broadcast(
        create_literal_df(df.sparkSession, offsets, "range int, shift bigint")
    )
    numbered_df = staged.join(offsets_df, "range").select(
        "row", (F.col("serial") + F.col("shift")).alias("number")
    )
    return numbered_df, total_rows
