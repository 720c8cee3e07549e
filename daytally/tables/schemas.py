"""Schema validation for table and job inputs, run before anything is written."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from daytally.errors import SchemaMismatchError
from daytally.functions.dates import to_utc_time

# The types that can be widened to each column type. SQL parses a literal like 10.5 as a decimal.
_NARROWER_TYPES = {
    "short": {"byte"},
    "integer": {"byte", "short"},
    "long": {"byte", "short", "integer"},
    "double": {"byte", "short", "integer", "float", "decimal"},
}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise SchemaMismatchError(
            f"The input lacks the columns {missing}; it has {df.columns}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name and widen their types. Raise on missing, extra or incompatible columns."""
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaMismatchError(
            f"The table has the columns {schema.names}, but the rows have {df.columns}"
        )
    for field in schema:
        source_type = df.schema[field.name].dataType
        if not _is_compatible_type(source_type, field.dataType):
            raise SchemaMismatchError(
                f"{field.name} holds {field.dataType.simpleString()}, not {source_type.simpleString()}"
            )
    return df.to(schema)


def match_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns by position to match `schema`, converting zoned timestamps to UTC for `timestamp_ntz` columns."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"The table has {len(schema)} columns, but the rows have {len(df.columns)}"
        )
    df = df.toDF(*schema.names)
    ntz_columns = [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns({name: to_utc_time(df, name) for name in ntz_columns})


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    narrower_types = {"void", *_NARROWER_TYPES.get(target_type.typeName(), ())}
    return (
        source_type.simpleString() == target_type.simpleString()
        or source_type.typeName() in narrower_types
    )
