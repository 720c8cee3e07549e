"""Hive-style partitioning schemes for tables."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

from daytally.errors import SchemaMismatchError
from daytally.functions.dates import EPOCH, parse_date, to_utc_date

Partition = str | int | None

_NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the string column `column`, or by the UTC day of the timestamp column `day_of`.

    With `day_of`, `column` is a hidden partition column holding the days since 1970-01-01. The table derives it,
    so writers do not supply it and readers see it only on request.
    """

    column: str
    day_of: str | None = None

    @property
    def data_type(self) -> DataType:
        return IntegerType() if self.day_of else StringType()

    @property
    def source_column(self) -> str:
        """The stored column that determines a row's partition."""
        return self.day_of or self.column

    @property
    def null_folder(self) -> str:
        """The folder name that Spark uses for the null partition."""
        return f"{self.column}={_NULL_PARTITION_FOLDER}"

    def check(self, schema: StructType) -> None:
        """Raise `SchemaMismatchError` if the schema is incompatible with this partitioning."""
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        if not self.day_of:
            if column_types.get(self.column) != "string":
                raise SchemaMismatchError(
                    f"Partitioning needs a string column {self.column}"
                )
        elif (
            column_types.get(self.day_of) not in ("timestamp", "timestamp_ntz")
            or self.column in column_types
        ):
            raise SchemaMismatchError(
                f"Partitioning needs a timestamp column {self.day_of} and no column {self.column}"
            )

    def value(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition value."""
        return (
            F.unix_date(to_utc_date(df, self.day_of))
            if self.day_of
            else F.col(self.column)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Set the partition column on a DataFrame before it is written."""
        value = self.value(df)
        if not self.day_of:
            empty_value_error = F.raise_error(
                f"An empty {self.column} cannot be stored: it would be read back as null"
            )
            value = F.when(value == "", empty_value_error).otherwise(value)
        return df.withColumn(self.column, value)

    def partition_for(self, date: str) -> Partition:
        """Return the partition value for a calendar date."""
        return (parse_date(date) - EPOCH).days if self.day_of else date

    def partition_of(self, folder_name: str) -> Partition:
        """Parse the partition value from a folder name written by Spark."""
        raw_value = folder_name.partition("=")[2]
        if raw_value == _NULL_PARTITION_FOLDER:
            return None
        return int(raw_value) if self.day_of else unquote(raw_value)


BY_DATE = Partitioning("date")
BY_CREATED_DAY = Partitioning("created_day", day_of="created_at")
