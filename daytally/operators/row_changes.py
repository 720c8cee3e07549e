"""Copy-on-write merge, update and delete operations.

Each operation first finds the affected files, reading only the columns needed to identify them, and
then rewrites just those files. It commits atomically, so an interrupted operation leaves the table unchanged.

Existing rows are already grouped by partition. Unless the join requires a shuffle, each task
rewrites the files it reads and no table data is shuffled.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.joins import Lookup, join_lookup, size_in_memory, stage_lookup
from daytally.operators.staging import stage_and_observe, staging_scope
from daytally.tables.loads import rebalance_for_write
from daytally.tables.schemas import require_columns
from daytally.tables.snapshot import Slice, Snapshot
from daytally.tables.table import Table

# Shuffling this many rows costs about as much as writing and reading one more file.
_ROWS_WORTH_A_FILE = 25_000


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that have a non-null id."""
    return changes.filter(
        F.col("id").isNotNull() & F.col("op").isin("insert", "update", "delete")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest insert, update or delete for each id, by `changed_at` and then `change_id`.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    payload = F.struct(*(name for name in changes.columns if name != "id"))
    return (
        filter_valid_changes(changes)
        .groupBy("id")
        .agg(F.max_by(payload, F.struct("changed_at", "change_id")).alias("latest"))
        .select("id", "latest.*")
    )


def merge_change_log(table: Table, changes: DataFrame) -> None:
    """Merge a change log into a table, applying only the latest change for each id."""
    apply_changes(table, get_latest_changes(changes))


@staging_scope()
def apply_changes(table: Table, changes: DataFrame) -> None:
    """Remove all existing rows for each changed id, and insert the new row unless `op` is delete.

    `changes` must contain at most one row per id.
    """
    is_upsert = F.col("op") != "delete"
    changes, metrics = stage_and_observe(
        changes, id_bytes=size_in_memory(changes.select("id"))
    )
    upserts_df = changes.filter(is_upsert).select(table.snapshot().schema.names)
    replace_by_key(
        table, Lookup(changes.select("id"), metrics["id_bytes"]), upserts_df, "merge"
    )


def replace_by_key(table: Table, keys: Lookup, new_rows: DataFrame, mode: str) -> None:
    """Delete all rows matching `keys`, which must be distinct, and insert `new_rows`."""
    snapshot = table.snapshot()
    join_keys = keys.rows.columns
    joined_df = _read_keys_by_file(snapshot, keys, *join_keys).join(
        keys.hinted().withColumn("_goes", F.lit(True)), join_keys, "left"
    )
    affected_files = snapshot.files_with(joined_df, F.col("_goes"), F.col("_copies"))
    if affected_files or not new_rows.isEmpty():
        _rewrite_slices(table, affected_files, keys, new_rows, mode)


@staging_scope()
def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert `rows`, replacing existing rows that match on `keys`. Keys must be unique and non-null in `rows`."""
    if not (table.exists and table.snapshot().row_count):
        table.append(rows)
        return
    rows, metrics = stage_and_observe(
        rows, key_bytes=size_in_memory(rows.select(*keys))
    )
    snapshot = table.snapshot()
    key_lookup = Lookup(rows.select(*keys), metrics["key_bytes"])
    _rewrite_slices(
        table,
        _find_candidate_slices(snapshot, key_lookup.rows),
        key_lookup,
        rows,
        "upsert",
    )


def delete_where(table: Table, condition: Column) -> int:
    """Delete the rows where `condition` is true, like SQL DELETE. Return the number of rows deleted."""
    snapshot = table.snapshot()
    affected_files = snapshot.files_holding(snapshot.read_located().filter(condition))
    if not affected_files:
        return 0
    retained_df = snapshot.read(affected_files).filter(~condition.eqNullSafe(True))
    return table.rewrite(affected_files, retained_df, "delete", rebalance=False)


def update_where(
    table: Table, assignments: Mapping[str, Column], condition: Column
) -> None:
    """Update the rows where `condition` is true, like SQL UPDATE.

    All assignments are evaluated against the original row. Rows move to a new partition if their partition value changes.
    """
    snapshot = table.snapshot()
    require_columns(snapshot.read(), assignments)
    if affected_files := snapshot.files_holding(
        snapshot.read_located().filter(condition)
    ):
        update_exprs = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        updates_partition = (
            bool(snapshot.partitioning)
            and snapshot.partitioning.source_column in assignments
        )
        table.rewrite(
            affected_files,
            snapshot.read(affected_files).withColumns(update_exprs),
            "update",
            rebalance=updates_partition,
        )


@staging_scope()
def delete_unmatched(table: Table, listed: DataFrame, key: str) -> int:
    """Delete the rows whose non-null `key` has no match in `listed`. Return the number of rows deleted."""
    snapshot = table.snapshot()
    lookup = stage_lookup(
        listed.select(key).distinct().withColumn("_listed", F.lit(True))
    )
    is_retained = F.col(key).isNull() | F.col("_listed").isNotNull()
    joined_df = _read_keys_by_file(snapshot, lookup, key).join(
        lookup.hinted(), key, "left"
    )
    affected_files = snapshot.files_with(joined_df, ~is_retained, F.col("_copies"))
    if not affected_files:
        return 0
    retained_df = (
        join_lookup(snapshot.read(affected_files), lookup, [key])
        .filter(is_retained)
        .drop("_listed")
    )
    return table.rewrite(
        affected_files, retained_df, "delete", rebalance=not lookup.fits_broadcast
    )


@staging_scope()
def update_column(table: Table, values: DataFrame, key: str, column: str) -> None:
    """Update `column` from `values`, which has one row per `key`. Rows with a missing or null new value are unchanged."""
    snapshot = table.snapshot()
    lookup = stage_lookup(values.select(key, F.col(column).alias("_new")))
    updated_value = F.coalesce("_new", column)
    file_keys_df = _read_keys_by_file(
        snapshot, lookup, key, _null_safe_hash(F.col(column)).alias("_old_hash")
    )
    new_hash = _null_safe_hash(F.col("_new").try_cast(snapshot.schema[column].dataType))
    needs_update = F.col("_new").isNotNull() & (new_hash != F.col("_old_hash"))
    if affected_files := snapshot.files_with(
        file_keys_df.join(lookup.hinted(), key, "left"), needs_update, F.col("_copies")
    ):
        updated_df = (
            join_lookup(snapshot.read(affected_files), lookup, [key])
            .withColumn(column, updated_value)
            .drop("_new")
        )
        table.rewrite(
            affected_files, updated_df, "update", rebalance=not lookup.fits_broadcast
        )


def _read_keys_by_file(
    snapshot: Snapshot, lookup: Lookup, *columns: Column | str
) -> DataFrame:
    """Read each row's source file and `columns`, with the number of rows represented in `_copies`.

    If the join with `lookup` requires a shuffle, rows are pre-aggregated, reducing a hot key to one row per file.
    """
    file_keys_df = snapshot.read_located().select(*snapshot.file_columns, *columns)
    if lookup.fits_broadcast:
        return file_keys_df.withColumn("_copies", F.lit(1))
    return file_keys_df.groupBy(file_keys_df.columns).agg(F.count("*").alias("_copies"))


def _null_safe_hash(value: Column) -> Column:
    return F.xxhash64(value, value.isNull())


def _rewrite_slices(
    table: Table,
    slices: Collection[Slice],
    keys: Lookup,
    new_rows: DataFrame,
    mode: str,
) -> None:
    """Rewrite the given slices or files, dropping rows that match `keys` and adding `new_rows`."""
    snapshot = table.snapshot()
    retained_df = join_lookup(snapshot.read(slices), keys, keys.rows.columns, "anti")
    skip_table_shuffle = (
        keys.fits_broadcast
        and snapshot.row_count > _ROWS_WORTH_A_FILE * len(snapshot.slice_paths)
    )
    if skip_table_shuffle:
        new_rows = rebalance_for_write(new_rows, snapshot.partitioning)
    table.rewrite(
        slices,
        retained_df.unionByName(new_rows),
        mode,
        rebalance=not skip_table_shuffle,
    )


def _find_candidate_slices(snapshot: Snapshot, rows: DataFrame) -> list[Slice]:
    """Return the slices in the partitions of `rows`, or all slices if partition pruning is not possible."""
    partitioning = snapshot.partitioning
    if not partitioning or partitioning.source_column not in rows.columns:
        return snapshot.slices_in(None)
    return snapshot.slices_in(
        row[0] for row in rows.select(partitioning.value(rows)).distinct().collect()
    )
