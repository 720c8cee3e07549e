"""Comparison of two datasets, such as two versions of a table, or a table and its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.copies import read_duplicate_candidates
from daytally.tables.table import Table


def compare_versions(table: Table, before: int, after: int) -> DataFrame:
    """Return each distinct row whose count differs between two versions, with `copies_before` and `copies_after`.

    Only slices that the versions do not share can contain differences; shared slices are only scanned
    for additional duplicates. All rows are counted in a single aggregation, which is null-safe and
    pre-aggregates heavily duplicated rows before the shuffle.
    """

    def with_version_flags(df: DataFrame, in_old: bool, in_new: bool) -> DataFrame:
        return df.withColumns({"_old": F.lit(in_old), "_new": F.lit(in_new)})

    old = table.snapshot(before)
    new = table.snapshot(after)
    shared_slices = old.slice_paths.keys() & new.slice_paths.keys()
    removed_df = with_version_flags(
        old.read(old.slice_paths.keys() - shared_slices), in_old=True, in_new=False
    )
    added_df = with_version_flags(
        new.read(new.slice_paths.keys() - shared_slices), in_old=False, in_new=True
    )
    changed_df = added_df.unionByName(removed_df, allowMissingColumns=True)
    unchanged_df = with_version_flags(
        read_duplicate_candidates(new, shared_slices, changed_df),
        in_old=True,
        in_new=True,
    )
    combined_df = changed_df.unionByName(unchanged_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(combined_df.drop("_old", "_new").columns)
        .agg(
            F.count_if("_old").alias("copies_before"),
            F.count_if("_new").alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )


def find_differing_dates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the dates on which two DataFrames differ, including differences in duplicate counts.

    Row hashes are summed with opposite signs for the two sides, so no full rows are shuffled. A
    difference is missed only if the 64-bit hashes happen to cancel out.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *left.columns, *(F.isnull(name) for name in left.columns)
    ).cast("decimal(28, 0)")
    signed_hashes_df = left.select("date", row_hash.alias("hash")).union(
        right.to(left.schema).select("date", -row_hash)
    )
    return (
        signed_hashes_df.groupBy("date")
        .agg(F.sum("hash").alias("balance"))
        .filter(F.col("balance") != 0)
        .select("date")
    )
