"""Read access to a single version of a table."""

from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.errors import CorruptTableError, InvalidArgumentError
from daytally.folders import Folder
from daytally.functions.dates import EPOCH, parse_time, time_literal
from daytally.functions.paths import footer_row_count
from daytally.functions.statistics import row_count, sum_counts
from daytally.session import source_file_count, using_settings
from daytally.sources.literals import create_literal_df
from daytally.tables.commits import Commit
from daytally.tables.loads import DATA_FILES, LOAD_COLUMN
from daytally.tables.partitioning import BY_DATE, Partition

FILE_COLUMN = "_file"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_METADATA = "_metadata struct<file_path: string, file_name: string>"


class Slice(NamedTuple):
    """The files that one load wrote to one partition, or a single one of them if `file` is set."""

    load: str
    partition: Partition = None
    file: str | None = None

    @property
    def whole(self) -> "Slice":
        return self._replace(file=None)

    @property
    def mode(self) -> str:
        """The write mode that produced the slice, as recorded in the table history."""
        return self.load.split("-")[1]


class Snapshot:
    """An immutable view of a table as of one commit.

    Reading a slice with missing files raises CorruptTableError. Other slices stay readable, and a reload repairs it.
    """

    def __init__(self, data_folder: Folder, commit: Commit):
        self.spark = data_folder.spark
        self.version = commit.version
        self.row_count = commit.total_rows
        self.schema = StructType.fromJson(commit.schema)
        self.partitioning = commit.partitioning
        self.partition_columns = (
            [commit.partitioning.column] if commit.partitioning else []
        )
        self.slice_columns = [LOAD_COLUMN, *self.partition_columns]
        self.file_columns = [*self.slice_columns, FILE_COLUMN]
        self.slice_paths = {self._slice_at(path): path for path in commit.slices}
        self.partitions = {slice_.partition for slice_ in self.slice_paths}
        self._data = data_folder
        self._file_counts = commit.slices
        self._scans: dict[frozenset[Slice], DataFrame] = {}
        self._row_counts: dict[frozenset[Slice], int] = {frozenset(): 0}

    def slices_in(self, partitions: Iterable[Partition] | None) -> list[Slice]:
        """Return the slices in the given partitions, or all slices if `partitions` is None."""
        selected = self.partitions if partitions is None else set(partitions)
        return [slice_ for slice_ in self.slice_paths if slice_.partition in selected]

    def files_holding(self, located_df: DataFrame) -> list[Slice]:
        """Return the source files of rows read with `read_located`. Collects one row per file."""
        return [
            self._file_of(row)
            for row in located_df.select(self.file_columns).distinct().collect()
        ]

    def files_with(
        self, located_df: DataFrame, condition: Column, row_weight: Column
    ) -> list[Slice]:
        """Return the files that contain at least one row matching `condition`.

        `located_df` must cover all rows, with `row_weight` giving the number of stored rows each one represents.
        If all files of a slice match, the slice is returned instead. Row counts are cached in the same pass, so
        `count_rows` need not reopen the files. Collects one row per affected folder, which lists file names only
        if the folder is partially affected.
        """
        aggregates = F.sum(row_weight).alias("_rows"), F.bool_or(condition).eqNullSafe(
            True
        ).alias("_due")
        file_stats_df = located_df.groupBy(self.file_columns).agg(*aggregates)
        is_affected = F.col("_due")
        folders_df = file_stats_df.groupBy(self.slice_columns).agg(
            F.sum(F.when(is_affected, F.col("_rows"))).alias("_rows"),
            F.when(
                ~F.bool_and(is_affected),
                F.collect_list(F.when(is_affected, F.col(FILE_COLUMN))),
            ).alias("_files"),
        )
        matches = {
            self._folder_of(row): row
            for row in folders_df.filter(F.col("_rows").isNotNull()).collect()
        }
        fully_affected = {
            folder for folder, row in matches.items() if row["_files"] is None
        }
        affected = [
            slice_ for slice_ in self.slice_paths if slice_.whole in fully_affected
        ]
        affected += [
            folder._replace(file=name)
            for folder, row in matches.items()
            for name in row["_files"] or ()
        ]
        self._row_counts[frozenset(affected)] = sum(
            row["_rows"] for row in matches.values()
        )
        return affected

    def changed_partitions(self, other: "Snapshot") -> set[Partition]:
        """Return the partitions whose files differ between two versions. All others contain the same rows."""
        return {
            slice_.partition
            for slice_ in self.slice_paths.keys() ^ other.slice_paths.keys()
        }

    def damaged_partitions(self, partitions: Iterable[Partition]) -> set[Partition]:
        """Return the subset of `partitions` with missing files. Lists their folders without opening any file."""
        return {
            slice_.partition
            for slice_ in self.slices_in(partitions)
            if self._has_lost_files(slice_)
        }

    def count_rows(self, slices: Collection[Slice]) -> int:
        """Count the rows in the given slices, reading at most the Parquet footers.

        If files are missing or unreadable, the count is derived from the remaining slices, so that a corrupt
        partition can still be reloaded.
        """
        if (cached_count := self._row_counts.get(frozenset(slices))) is not None:
            return cached_count
        if self.slice_paths.keys() <= set(slices):
            return self.row_count
        try:
            return self.read(slices).count()
        except (CorruptTableError, Py4JJavaError) as error:
            if isinstance(error, Py4JJavaError) and "FAILED_READ_FILE" not in str(
                error
            ):
                raise
            return self.row_count - self.read(self.slices_without(slices)).count()

    def slices_without(self, removed_slices: Collection[Slice]) -> list[Slice]:
        """Return the slices left after a removal. A partially removed slice is expanded into its remaining files."""
        excluded = set(removed_slices)
        partial_slices = {slice_.whole for slice_ in excluded - self.slice_paths.keys()}
        excluded |= partial_slices
        return [
            slice_
            for slice_ in (*self.slice_paths, *self.list_files(partial_slices))
            if slice_ not in excluded
        ]

    def path_of(self, slice_: Slice) -> str:
        """Return the path of a slice or file, relative to the table's data folder."""
        return (
            self.slice_paths.get(slice_)
            or f"{self.slice_paths[slice_.whole]}/{slice_.file}"
        )

    def file_counts(self, slices: Iterable[Slice]) -> dict[str, int]:
        """Map the path of each slice or single file to its committed file count."""
        return {
            path: self._file_counts.get(path, 1) for path in map(self.path_of, slices)
        }

    def read(self, slices: Collection[Slice] | None = None) -> DataFrame:
        """Read the given slices (all by default) with the table schema."""
        return self._rows_of(slices).to(self.schema)

    def read_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the rows whose `date` is in `dates`. If partitioned by date, other partitions are not listed."""
        if self.partitioning == BY_DATE:
            return self.read(self.slices_in(dates))
        return self.read().filter(F.col("date").isin(*dates))

    def read_between(self, start: str | datetime, end: str | datetime) -> DataFrame:
        """Read the rows from `start` (inclusive) to `end` (exclusive), scanning only the day partitions in range."""
        if not (self.partitioning and self.partitioning.day_of):
            raise InvalidArgumentError(
                "Only a table partitioned by the day of a timestamp can be read by time"
            )
        first_day = (parse_time(start).date() - EPOCH).days
        last_day = ((parse_time(end) - timedelta.resolution).date() - EPOCH).days
        days = [
            day
            for day in self.partitions
            if day is not None and first_day <= day <= last_day
        ]
        timestamp = F.col(self.partitioning.day_of)
        data_type = self.schema[self.partitioning.day_of].dataType
        in_range = (timestamp >= time_literal(start, data_type)) & (
            timestamp < time_literal(end, data_type)
        )
        return self.read(self.slices_in(days)).filter(in_range)

    def read_with_partition(self) -> DataFrame:
        """Read all rows, including the derived day partition column."""
        return self._rows_of(None).drop(LOAD_COLUMN, "_metadata")

    def read_with_version(self) -> DataFrame:
        """Read all rows, including the `version` that wrote each one."""
        return self._rows_of(None).select(*self.schema.names, _writing_version())

    def read_located(self, slices: Collection[Slice] | None = None) -> DataFrame:
        """Read rows with the `file_columns` that identify their source file."""
        return self._rows_of(slices).withColumn(
            FILE_COLUMN, F.col("_metadata.file_name")
        )

    def files(self) -> DataFrame:
        """Return one row per data file: `file_path`, partition, the `version` that wrote it, `row_count`, `size_bytes`.

        Tasks read each file's footer once, so the cost is independent of the row count.
        """
        num_rows = footer_row_count(self.spark, "file_path").alias("row_count")
        return self.file_sizes().select(
            "file_path",
            *self.partition_columns,
            _writing_version(),
            num_rows,
            "size_bytes",
        )

    def partition_totals(self) -> DataFrame:
        """Aggregate `files` by partition into `row_count`, `file_count` and `total_bytes`."""
        totals = (
            sum_counts("row_count"),
            row_count("file_count"),
            sum_counts("size_bytes").alias("total_bytes"),
        )
        return self.files().groupBy(*self.partition_columns).agg(*totals)

    def verify(self) -> None:
        """Raise unless every file is readable and the total row count matches the commit."""
        if (
            actual_count := self._scan("parquet", self.schema, self.slice_paths).count()
        ) != self.row_count:
            raise CorruptTableError(
                f"Version {self.version} was committed with {self.row_count} rows but holds {actual_count}"
            )

    def file_sizes(self, slices: Collection[Slice] | None = None) -> DataFrame:
        """Return one row per data file with its `file_columns`, `file_path` and `size_bytes`. No file is opened."""
        selected = self.slice_paths if slices is None else slices
        files_df = self._complete_scan(
            "binaryFile", StructType.fromDDL(_BINARY_FILE_SCHEMA), selected
        )
        name = F.col("_metadata.file_name").alias(FILE_COLUMN)
        size = F.col("length").alias("size_bytes")
        return files_df.select(*self.slice_columns, name, "_metadata.file_path", size)

    def list_files(
        self, slices: Collection[Slice], smaller_than: int | None = None
    ) -> dict[Slice, int]:
        """Map each file in `slices` to its size, optionally keeping only files under `smaller_than` bytes."""
        if not slices:
            return {}
        files_df = self.file_sizes(slices).drop("file_path")
        selected_df = (
            files_df
            if smaller_than is None
            else files_df.filter(F.col("size_bytes") < smaller_than)
        )
        return {self._file_of(row): row.size_bytes for row in selected_df.collect()}

    def _rows_of(self, slices: Collection[Slice] | None) -> DataFrame:
        """Return a memoized scan, so the files of each set of slices are listed only once."""
        selected = frozenset(self.slice_paths if slices is None else slices)
        if selected not in self._scans:
            self._scans[selected] = self._complete_scan(
                "parquet", self.schema, selected
            )
        return self._scans[selected]

    def _complete_scan(
        self, file_format: str, data_schema: StructType, slices: Collection[Slice]
    ) -> DataFrame:
        """Build a scan and validate its file count against the commit, as Spark would not notice missing files."""
        try:
            scan_df = self._scan(file_format, data_schema, slices)
            if source_file_count(scan_df) >= sum(self.file_counts(slices).values()):
                return scan_df
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        corrupt_paths = sorted(map(self.path_of, filter(self._has_lost_files, slices)))
        raise CorruptTableError(
            f"Version {self.version} in {self._data.path} has lost files of {corrupt_paths}"
        )

    def _has_lost_files(self, slice_: Slice) -> bool:
        path = self.path_of(slice_)
        if slice_.file:
            return path not in self._data
        return self._data.count_like(f"{path}/{DATA_FILES}") < self._file_counts[path]

    def _scan(
        self, file_format: str, data_schema: StructType, slices: Collection[Slice]
    ) -> DataFrame:
        """Build a single file scan over slices from any number of loads, so that Spark can prune partitions."""
        schema = StructType(list(data_schema)).add(LOAD_COLUMN, "string")
        if self.partitioning and self.partitioning.column not in schema.names:
            schema.add(self.partitioning.column, self.partitioning.data_type)
        if not slices:
            return create_literal_df(
                self.spark, [], f"{schema.toDDL()}, {_FILE_METADATA}"
            )
        paths = sorted(f"{self._data.path}/{self.path_of(slice_)}" for slice_ in slices)
        # Spark would otherwise launch one listing task per folder, and task startup costs more than the listing.
        listing_tasks = str(self.spark.sparkContext.defaultParallelism)
        with using_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return self.spark.read.load(
                paths, file_format, schema, basePath=self._data.path
            )

    def _slice_at(self, path: str) -> Slice:
        load_folder, *segments = path.split("/")
        partition = (
            self.partitioning.partition_of(segments.pop(0))
            if self.partitioning
            else None
        )
        return Slice(load_folder.removeprefix(f"{LOAD_COLUMN}="), partition, *segments)

    def _folder_of(self, row: Row) -> Slice:
        return Slice(
            row[LOAD_COLUMN],
            row[self.partitioning.column] if self.partitioning else None,
        )

    def _file_of(self, row: Row) -> Slice:
        return self._folder_of(row)._replace(file=row[FILE_COLUMN])


def _writing_version() -> Column:
    return F.substring_index(LOAD_COLUMN, "-", 1).cast("int").alias("version")
