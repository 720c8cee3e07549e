"""Strict parsing and schema validation of CSV and JSON lines, inside the JVM.

Spark's built-in readers are too permissive for input validation. They accept NaN, padded or quoted numbers,
stray quotes and trailing text after a JSON object, and they skip blank lines. Here each line is validated
independently, and either matches the schema exactly or is flagged as malformed.

Each parser adds a `well_formed` column and a `record` struct, whose fields are meaningful
only where `well_formed` is true.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from daytally.errors import SchemaMismatchError
from daytally.functions.statistics import is_finite

# A CSV field is either fully quoted, with inner quotes doubled, or contains no comma or quote.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# Accepted CSV number formats: plain digits for bigint, JSON notation for double.
_CSV_TYPE_PATTERNS = {
    LongType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z",
}
# The JSON value types accepted for each column type, using Spark's variant type names.
_ALLOWED_JSON_TYPES = {
    LongType(): ["VOID", "BIGINT"],
    DoubleType(): ["VOID", "BIGINT", "DECIMAL", "DOUBLE"],
    StringType(): ["VOID", "STRING"],
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def parse_csv(lines: DataFrame, schema: str) -> DataFrame:
    """Parse CSV lines, skipping each file's header. Whitespace is preserved, and empty fields become null."""
    fields = _declared_fields(schema)
    has_valid_structure = F.col("raw_line").rlike(
        rf"\A{','.join([_CSV_FIELD] * len(fields))}\z"
    )
    cells = F.regexp_extract_all(
        F.concat("raw_line", F.lit(",")), F.lit(f"({_CSV_FIELD}),")
    )
    unquoted_cells = F.struct(
        *(
            _unquote(F.get("_cells", index)).alias(field.name)
            for index, field in enumerate(fields)
        )
    )
    lines = lines.filter(F.col("line_no") != 1).withColumn(
        "_cells", F.when(has_valid_structure, cells)
    )

    values, checks = [], [F.col("_cells").isNotNull()]
    for field in fields:
        text = value = F.col("_texts")[field.name]
        if pattern := _CSV_TYPE_PATTERNS.get(field.dataType):
            value = F.when(text.rlike(pattern), text.try_cast(field.dataType))
            checks.append(text.isNull() | F.col("record")[field.name].isNotNull())
        values.append(value)
    return _with_parse_result(
        lines.withColumn("_texts", unquoted_cells), fields, values, checks
    ).drop("_cells", "_texts")


def parse_json(lines: DataFrame, schema: str) -> DataFrame:
    """Parse one JSON object per line. Unknown keys are ignored, and duplicate keys take the last value."""
    fields = _declared_fields(schema)
    # from_json stops after the first value and ignores trailing content. To detect it, wrap the line in an
    # array with a randomly named end marker that the input cannot forge, and require exactly two items.
    marker = f"end_{uuid.uuid4().hex[:12]}"
    wrapped_line = F.concat(
        F.lit(f'{{"{marker}":['), "raw_line", F.lit(f',{{"{marker}":true}}]}}')
    )
    fields_ddl = ", ".join(f"`{field.name}`: variant" for field in fields)
    parsed = F.from_json(
        wrapped_line,
        f"{marker} array<struct<{fields_ddl}, {marker}: boolean>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    items = F.col("_parsed")[marker]

    values = []
    checks = [
        F.col("_parsed.fault").isNull(),
        F.size(items) == 2,
        F.get(items, 1)[marker],
    ]
    checks.append(F.get(items, 0).isNotNull())
    for field in fields:
        variant = F.get(items, 0)[field.name]
        variant_type = F.substring_index(F.schema_of_variant(variant), "(", 1)
        checks.append(
            variant.isNull() | variant_type.isin(_ALLOWED_JSON_TYPES[field.dataType])
        )
        values.append(variant.try_cast(field.dataType))
    return _with_parse_result(
        lines.withColumn("_parsed", parsed), fields, values, checks
    ).drop("_parsed")


class LineFormat(NamedTuple):
    """A format's file extension, its parser, and the session settings that the parser requires."""

    suffix: str
    parse: Callable[[DataFrame, str], DataFrame]
    settings: Mapping[str, str]


CSV = LineFormat(".csv", parse_csv, {})
JSON_LINES = LineFormat(
    ".jsonl", parse_json, {"spark.sql.variant.allowDuplicateKeys": "true"}
)


def _declared_fields(schema: str) -> list[StructField]:
    fields = StructType.fromDDL(schema).fields
    if unsupported := [
        field.name for field in fields if field.dataType not in _ALLOWED_JSON_TYPES
    ]:
        raise SchemaMismatchError(
            f"Delivered columns must be bigint, double or string, unlike {unsupported}"
        )
    return fields


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _with_parse_result(
    lines: DataFrame,
    fields: list[StructField],
    values: list[Column],
    checks: list[Column],
) -> DataFrame:
    """Add `record` and `well_formed`. In both formats, a number that overflows a double makes the line malformed."""
    record = F.struct(
        *(value.alias(field.name) for field, value in zip(fields, values, strict=True))
    )
    double_columns = [
        F.col("record")[field.name]
        for field in fields
        if field.dataType == DoubleType()
    ]
    is_valid = reduce(
        and_,
        [*checks, *(column.isNull() | is_finite(column) for column in double_columns)],
    )
    return lines.withColumn("record", record).withColumn(
        "well_formed", F.coalesce(is_valid, F.lit(False))
    )
