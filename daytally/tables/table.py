"""Atomic table writes. Every method either publishes one commit or leaves the table unchanged."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from daytally.errors import NotFoundError, SchemaMismatchError, WriteRejectedError
from daytally.folders import Folder
from daytally.session import using_settings
from daytally.tables.commits import Commit, CommitLog
from daytally.tables.loads import (
    REJECTED_COLUMN,
    LoadResult,
    LoadWriter,
    RejectedRowsHandler,
)
from daytally.tables.partitioning import Partition, Partitioning
from daytally.tables.schemas import conform_to_schema
from daytally.tables.snapshot import Slice, Snapshot

log = logging.getLogger(__name__)

DATA_FOLDER = "data"
COMMITS_FOLDER = "commits"

_HISTORY_SCHEMA = (
    "entry int, version int, mode string, parent_version int,"
    " added_rows bigint, removed_rows bigint, total_rows bigint, committed_at timestamp_ntz"
)


class Table:
    """A table pinned to the version that was current when it was opened, advanced by its own writes.

    Writes use optimistic concurrency control: if another writer has committed since, the next write fails,
    so a job never publishes rows derived from a stale version. `partitioning` applies when a write
    creates or replaces the table; if omitted, the existing partitioning is kept.

    Writes shuffle rows into evenly sized files. Pass `rebalance=False` to skip the shuffle when the rows
    are already clustered by partition.

    If a `set_aside` handler is given, rows with a null partition value are rejected instead of stored.
    They carry their payload in the `REJECTED_COLUMN` struct, which is passed to the handler.
    """

    def __init__(
        self, name: str, folder: Folder, partitioning: Partitioning | None = None
    ):
        self.name = name
        self.spark = folder.spark
        self._data = folder / DATA_FOLDER
        self._log = CommitLog(folder / COMMITS_FOLDER)
        self._head = self._log.latest()
        self._current: Snapshot | None = None
        self._partitioning = partitioning or self._head.partitioning

    @property
    def exists(self) -> bool:
        return self._head.entry > 0

    @property
    def marks(self) -> dict:
        """Commit metadata recorded by earlier writes. Cleared when the table is replaced."""
        return dict(self._head.marks)

    @property
    def properties(self) -> dict[str, str]:
        """The table's settings and user metadata. Preserved when the table is replaced."""
        return dict(self._existing_head().properties)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, or of the current one by default."""
        head = self._existing_head()
        if version is not None:
            return Snapshot(self._data, self._log.find(version, head))
        self._current = self._current or Snapshot(self._data, head)
        return self._current

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def history(self) -> DataFrame:
        """Return one row per commit, flagging the ancestors of the current version."""
        head = self._existing_head()
        in_ancestry = F.array(
            *(F.col("version").between(first, last) for first, last in head.ancestry)
        )
        return (
            self.spark.read.json(
                self._log.folder.path, _HISTORY_SCHEMA, mode="FAILFAST"
            )
            .filter(F.col("entry") <= head.entry)
            .withColumn("is_current_ancestor", F.array_contains(in_ancestry, True))
        )

    def create(self, schema: str, properties: Mapping[str, str] | None = None) -> None:
        """Create an empty table at version 0. `schema` is a DDL column list; all columns are nullable."""
        if self.exists:
            raise WriteRejectedError(f"Table {self.name} already exists")
        self._publish(
            self._blank(StructType.fromDDL(schema)).child(
                0, "create", properties=dict(properties or {})
            )
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        unless_empty: bool = False,
        rebalance: bool = True,
        set_aside: RejectedRowsHandler | None = None,
    ) -> int:
        """Create or overwrite the table, including its schema. Returns the number of rows written."""
        self._refuse_if_append_only("replace_table")
        commit = self._write(
            self._blank(rows.schema), "replace_table", rows, rebalance, set_aside
        )
        if commit.added_rows or not unless_empty:
            self._publish(replace(commit, removed_rows=self._head.total_rows))
        return commit.added_rows

    def append(
        self,
        rows: DataFrame,
        marks: dict | None = None,
        *,
        rebalance: bool = True,
        set_aside: RejectedRowsHandler | None = None,
    ) -> int:
        """Append rows, creating the table if it does not exist. Returns the number of rows written."""
        self._publish(
            self._write(
                self._head_or_blank(rows), "append", rows, rebalance, set_aside
            ),
            marks,
        )
        return self._head.added_rows

    def append_separately(self, rows: DataFrame, batch_column: str) -> int:
        """Append multiple batches in one pass, writing each to its own files as separate loads would.

        `batch_column` identifies each row's batch and is not stored. Returns the number of rows written.
        """
        base = self._head_or_blank(rows.drop(batch_column))
        schema = StructType.fromJson(base.schema).add(rows.schema[batch_column])
        load = self._writer(base, "append").write_separately(
            conform_to_schema(rows, schema), batch_column
        )
        self._publish(self._with_load(base, "append", load))
        return load.rows

    def append_once(
        self, rows: DataFrame, delivery: str, sequence: int = 0, **options
    ) -> bool:
        """Append a batch idempotently, forwarding `options` to `append`. Returns False if it was already committed.

        Batches that share a `delivery` name, such as the micro-batches of a stream, need an increasing `sequence`.
        """
        idempotency_key = f"delivery:{delivery}"
        if self.marks.get(idempotency_key, -1) >= sequence:
            log.info("%s already holds delivery %s/%d", self.name, delivery, sequence)
            return False
        self.append(rows, {idempotency_key: sequence}, **options)
        return True

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[Partition],
        marks: dict | None = None,
        mode: str = "replace_days",
    ) -> int:
        """Overwrite the partitions in `days` with `rows`. Returns the number of rows written.

        Target partitions that receive no rows are emptied, and other partitions' files are untouched.
        The write is rejected if any row falls outside `days`.
        """
        self._refuse_if_append_only(mode)
        base = self._head_or_blank(rows)
        if base.partitioning is None or base.partitioning != self._partitioning:
            raise WriteRejectedError(
                f"Table {self.name} is not partitioned the way this load expects"
            )
        base_snapshot = Snapshot(self._data, base)
        commit = self._write(base, mode, rows)
        if unexpected_days := base_snapshot.changed_partitions(
            Snapshot(self._data, commit)
        ) - set(days):
            raise WriteRejectedError(
                f"The load holds rows outside its target days: {sorted(unexpected_days, key=str)}"
            )
        self._publish(
            self._without(commit, base_snapshot, base_snapshot.slices_in(days)), marks
        )
        return commit.added_rows

    def rewrite(
        self,
        slices: Collection[Slice],
        rows: DataFrame | None,
        mode: str,
        marks: dict | None = None,
        *,
        rebalance: bool = True,
    ) -> int:
        """Replace slices or single files with `rows` from any partition, or remove them if `rows` is None.

        `mode` is a one-word operation name for the history. Returns the net number of rows removed.
        """
        self._refuse_if_append_only(mode)
        base = self._existing_head()
        commit = (
            self._with_load(base, mode, LoadResult())
            if rows is None
            else self._write(base, mode, rows, rebalance)
        )
        self._publish(self._without(commit, self.snapshot(), slices), marks)
        return base.total_rows - self._head.total_rows

    def repack(
        self,
        slices: Collection[Slice],
        jobs: Iterable[tuple[DataFrame, Mapping[str, str]]],
    ) -> None:
        """Compact slices or files without changing their rows, committing all `jobs` as a single version.

        Each job pairs a subset of the rows with its session settings, and writes one file per task and partition.
        """
        base = self._existing_head()
        combined_load = LoadResult()
        for rows, settings in jobs:
            with using_settings(self.spark, settings):
                load = self._writer(base, "compact").write(rows, rebalance=False)
            combined_load = LoadResult(
                combined_load.slices | load.slices, combined_load.rows + load.rows
            )
        commit = self._without(
            self._with_load(base, "compact", combined_load), self.snapshot(), slices
        )
        if commit.added_rows != commit.removed_rows:
            raise WriteRejectedError(
                f"Repacking turned {commit.removed_rows} rows into {commit.added_rows}"
            )
        self._publish(commit)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column without rewriting data files. It is null for existing rows."""
        snapshot = self.snapshot()
        if name.lower() in {
            column.lower()
            for column in (*snapshot.schema.names, *snapshot.slice_columns)
        }:
            raise SchemaMismatchError(f"Table {self.name} already has a column {name}")
        new_schema = snapshot.schema.add(name, DataType.fromDDL(data_type))
        self._publish(
            self._head.child(
                self._next_version, "add_column", schema=new_schema.jsonValue()
            )
        )

    def set_append_only(self, append_only: bool = True) -> None:
        """Enable or disable append-only mode, which rejects any write that could remove rows."""
        self._publish(
            self._existing_head().child(
                self._next_version, "set_append_only", append_only=append_only
            )
        )

    def set_properties(self, updates: Mapping[str, str | None]) -> None:
        """Update table properties. A value of None removes the property.

        `compression`, `maxRecordsPerFile` and `parquet.*` are applied as write options to all later loads.
        Other properties are stored as metadata only.
        """
        properties = {
            key: value
            for key, value in {**self.properties, **updates}.items()
            if value is not None
        }
        self._publish(
            self._head.child(
                self._next_version, "set_properties", properties=properties
            )
        )

    def set_marks(self, marks: dict) -> None:
        """Record `marks` in a metadata-only commit."""
        self._publish(
            self._existing_head().child(self._next_version, "set_marks"), marks
        )

    def rollback(self, version: int) -> None:
        """Restore an earlier version, including its schema and `marks`. No data files are modified."""
        self._refuse_if_append_only("rollback")
        restored = self._log.find(version, self._existing_head())
        self._publish(replace(restored, mode="rollback", added_rows=0, removed_rows=0))

    @property
    def _next_version(self) -> int:
        return self._head.highest_version + 1

    def _existing_head(self) -> Commit:
        if not self.exists:
            raise NotFoundError(f"There is no table {self.name}")
        return self._head

    def _head_or_blank(self, rows: DataFrame) -> Commit:
        return self._head if self.exists else self._blank(rows.schema)

    def _blank(self, schema: StructType) -> Commit:
        table_schema = StructType(
            [field for field in schema.toNullable() if field.name != REJECTED_COLUMN]
        )
        if self._partitioning:
            self._partitioning.check(table_schema)
        return Commit(
            schema=table_schema.jsonValue(),
            partitioning=self._partitioning,
            properties=self._head.properties,
        )

    def _refuse_if_append_only(self, mode: str) -> None:
        if self._head.append_only:
            raise WriteRejectedError(
                f"Table {self.name} is append-only and refuses {mode}"
            )

    def _write(
        self,
        base: Commit,
        mode: str,
        rows: DataFrame,
        rebalance: bool = True,
        set_aside: RejectedRowsHandler | None = None,
    ) -> Commit:
        """Write `rows` and return an unpublished commit that adds them to `base`."""
        writer = self._writer(base, mode)
        schema = StructType.fromJson(base.schema)
        if set_aside:
            load = writer.write_sifted(
                conform_to_schema(rows, schema.add(rows.schema[REJECTED_COLUMN])),
                set_aside,
            )
        else:
            load = writer.write(conform_to_schema(rows, schema), rebalance)
        return self._with_load(base, mode, load)

    def _writer(self, base: Commit, mode: str) -> LoadWriter:
        return LoadWriter(self._data, base, self._next_version, mode)

    def _with_load(self, base: Commit, mode: str, load: LoadResult) -> Commit:
        return base.child(
            self._next_version, mode, load.rows, slices=base.slices | load.slices
        )

    def _without(
        self, commit: Commit, base_snapshot: Snapshot, removed_slices: Collection[Slice]
    ) -> Commit:
        """Return a copy of `commit` that excludes the given slices or files of the previous version."""
        base_paths = set(base_snapshot.slice_paths.values())
        removed_rows = base_snapshot.count_rows(removed_slices)
        added_slices = {
            path: file_count
            for path, file_count in commit.slices.items()
            if path not in base_paths
        }
        slices = (
            base_snapshot.file_counts(base_snapshot.slices_without(removed_slices))
            | added_slices
        )
        return replace(
            commit,
            slices=slices,
            removed_rows=removed_rows,
            total_rows=commit.total_rows - removed_rows,
        )

    def _publish(self, commit: Commit, marks: dict | None = None) -> None:
        self._head = self._log.publish(
            replace(commit, marks={**commit.marks, **(marks or {})}), self._head
        )
        self._current = None
        log.info(
            "%s: %s made version %d with %d rows",
            self.name,
            commit.mode,
            commit.version,
            commit.total_rows,
        )
