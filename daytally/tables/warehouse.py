"""Table lookup by name."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError, NotFoundError
from daytally.folders import Folder
from daytally.sources.inputs import read_input
from daytally.sources.literals import create_literal_df
from daytally.tables.catalog import CatalogTable
from daytally.tables.partitioning import BY_DATE, Partitioning
from daytally.tables.table import Table

TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class Warehouse:
    """Provides access to the tables under `location` and, optionally, the read-only Parquet inputs under `inputs`.

    All state is persisted in storage, so reopening the same location gives the same tables.
    """

    def __init__(self, spark: SparkSession, location: str, inputs: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.inputs = inputs

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if TABLE_NAME.fullmatch(name) and self.table(name).exists
        ]

    def input_names(self) -> list[str]:
        file_names = Folder(self.spark, self.inputs).names() if self.inputs else []
        return [
            name.removesuffix(".parquet")
            for name in file_names
            if name.endswith(".parquet")
        ]

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open a table. If it does not exist, the first write creates it with `partitioning`."""
        if not TABLE_NAME.fullmatch(name):
            raise InvalidArgumentError(
                f"{name!r} is not a table name: use a letter, then letters, digits or underscores"
            )
        return Table(name, self.folder / name.lower(), partitioning)

    def dated_target(self, name: str) -> Table | CatalogTable:
        """Open a date-partitioned target: a catalog table if `name` is qualified, otherwise a warehouse table."""
        return (
            CatalogTable(self.spark, name) if "." in name else self.table(name, BY_DATE)
        )

    def create_table(
        self,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Create an empty table from a DDL column list."""
        table = self.table(name, partitioning)
        table.create(schema, properties)
        return table

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table `name`, falling back to the input of that name, optionally filtered to `dates`.

        A qualified name, such as `lake.sales.feed`, is resolved in the session's catalogs.
        """
        if "." in name:
            df = self.spark.read.table(name)
        elif (table := self.table(name)).exists:
            return table.read() if dates is None else table.snapshot().read_dates(dates)
        elif self.inputs and f"{name}.parquet" in Folder(self.spark, self.inputs):
            df = read_input(self.spark, self.inputs, name)
        else:
            raise NotFoundError(f"There is no table or input {name}")
        return df if dates is None else df.filter(F.col("date").isin(*dates))

    def describe(self, name: str) -> DataFrame:
        """Return a table's column names and types, flagging the partition source column."""
        snapshot = self.table(name).snapshot()
        source_col = snapshot.partitioning and snapshot.partitioning.source_column
        columns = [
            (field.name, field.dataType.simpleString(), field.name == source_col)
            for field in snapshot.schema
        ]
        return create_literal_df(
            self.spark,
            columns,
            "column_name string, data_type string, decides_partition boolean",
        )
