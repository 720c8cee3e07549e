"""Write loads to new folders, which stay invisible to readers until a commit references them."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daytally.folders import Folder, UniqueDirectory
from daytally.session import using_settings
from daytally.tables.commits import Commit
from daytally.tables.partitioning import Partitioning
from daytally.tables.task_sizes import write_settings

LOAD_COLUMN = "_load"
REJECTED_COLUMN = "_aside"
DATA_FILES = "part-*"

RejectedRowsHandler = Callable[[DataFrame], object]
"""Callback that stores a load's rejected rows. It is called once, before the load is committed."""

# The commit marks a load as complete, so no _SUCCESS file is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Table properties with these prefixes are passed to Spark's Parquet writer as options.
_WRITER_PROPERTIES = ("compression", "maxRecordsPerFile", "parquet.")


@dataclass(frozen=True)
class LoadResult:
    """A load's row count and its file count per slice, keyed by path relative to the table's data folder."""

    slices: dict[str, int] = field(default_factory=dict)
    rows: int = 0


def rebalance_for_write(
    df: DataFrame, partitioning: Partitioning | None, *extra_columns: str
) -> DataFrame:
    """Rebalance rows for writing, splitting skewed partitions across tasks and coalescing small ones."""
    if not partitioning:
        return df.hint("rebalance", *extra_columns)
    keyed_df = df.withColumn(partitioning.column, partitioning.value(df))
    return keyed_df.hint("rebalance", partitioning.column, *extra_columns).drop(
        *set(keyed_df.columns) - set(df.columns)
    )


class LoadWriter:
    """Writes one load in the layout of `base_commit`. Folder names are unique per writer, so attempts never collide."""

    def __init__(
        self, data_folder: Folder, base_commit: Commit, version: int, mode: str
    ):
        self._data = data_folder
        self._folder = UniqueDirectory(data_folder, f"{LOAD_COLUMN}={version}-{mode}")
        self._partitioning = base_commit.partitioning
        self._options = {
            key: value
            for key, value in base_commit.properties.items()
            if key.startswith(_WRITER_PROPERTIES)
        }

    def write(self, df: DataFrame, rebalance: bool = True) -> LoadResult:
        """Write evenly sized files, or one file per task and partition if `rebalance` is false."""
        return self._finish(self._save(df, rebalance=rebalance))

    def write_sifted(
        self, df: DataFrame, on_rejected: RejectedRowsHandler
    ) -> LoadResult:
        """Write rows with a non-null partition value and pass the `REJECTED_COLUMN` fields of the rest to `on_rejected`.

        Valid and rejected rows are written in the same pass, so the source is read and validated only once.
        """
        count = self._save(df, counted=self._partitioning.column)
        null_folder = self._partitioning.null_folder
        rejected_df = df.select(REJECTED_COLUMN).filter(F.lit(False))
        if null_folder in self._folder:
            rejected_df = df.sparkSession.read.schema(rejected_df.schema).parquet(
                (self._folder / null_folder).path
            )
        on_rejected(rejected_df.select(f"{REJECTED_COLUMN}.*"))
        self._folder.discard_part(null_folder)
        return self._finish(count)

    def write_separately(self, df: DataFrame, delivery_column: str) -> LoadResult:
        """Write one load folder per value of `delivery_column`, all in a single Spark job."""
        prefix = f"{self._folder.name}-"
        load_name = F.concat(
            F.lit(prefix.removeprefix(f"{LOAD_COLUMN}=")),
            F.hex(F.xxhash64(delivery_column)),
        )
        count = self._save(df.withColumn(LOAD_COLUMN, load_name).drop(delivery_column))
        loads = [
            load for load in self._data.partition_names() if load.startswith(prefix)
        ]
        return LoadResult(self._slices_of(loads), count)

    def _save(
        self, df: DataFrame, *, rebalance: bool = True, counted: str = "*"
    ) -> int:
        """Write to this writer's folder or, if `df` has a `LOAD_COLUMN`, to one folder per value of that column."""
        target, partition_columns = (
            (self._data, [LOAD_COLUMN])
            if LOAD_COLUMN in df.columns
            else (self._folder, [])
        )
        settings = write_settings(
            df,
            partitioned=bool(partition_columns or self._partitioning),
            rebalanced=rebalance,
        )
        if rebalance:
            df = rebalance_for_write(df, self._partitioning, *partition_columns)
        if self._partitioning:
            df = self._partitioning.assign(df)
            partition_columns = [*partition_columns, self._partitioning.column]
            if rebalance and self._partitioning.day_of:
                # Sorting lets timestamp filters skip most Parquet pages.
                df = df.sortWithinPartitions(
                    *partition_columns, self._partitioning.day_of
                )
        # Observe in the write stage so that each row is counted once, even if tasks are retried.
        observation = Observation()
        writer = df.observe(observation, F.count(counted).alias("rows")).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS, **self._options
        )
        with using_settings(df.sparkSession, settings):
            writer.partitionBy(*partition_columns).parquet(target.path, mode="append")
        return observation.get["rows"]

    def _finish(self, count: int) -> LoadResult:
        if count:
            return LoadResult(self._slices_of([self._folder.name]), count)
        self._folder.discard()
        return LoadResult()

    def _slices_of(self, loads: list[str]) -> dict[str, int]:
        paths = loads
        if self._partitioning:
            paths = [
                f"{load}/{partition}"
                for load in loads
                for partition in (self._data / load).partition_names()
            ]
        return {path: self._data.count_like(f"{path}/{DATA_FILES}") for path in paths}
