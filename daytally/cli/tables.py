"""Subcommands that define, inspect and maintain tables."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.cli.commands import (
    PRODUCTS,
    DATES,
    TABLE,
    Option,
    assignment,
    assignments,
    command,
    day,
    input_option,
)
from daytally.functions.dates import parse_time
from daytally.operators import compaction, record_versions
from daytally.operators.differences import compare_versions
from daytally.operators.row_changes import delete_where, merge_change_log, update_where
from daytally.plans import upkeep
from daytally.plans.intake import insert_with_created_at
from daytally.sources.literals import create_literal_df
from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE
from daytally.tables.task_sizes import MIB, TARGET_FILE_BYTES
from daytally.tables.warehouse import Warehouse

_PARTITIONINGS = {"date": BY_DATE, "created-day": BY_CREATED_DAY}
_MIN_TARGET_MIB = 64
_WHERE = Option(
    "--where",
    required=True,
    metavar="CONDITION",
    help="a SQL condition on the table's columns",
)


def _parse_target_mib(text: str) -> int:
    if not text.isdecimal() or int(text) < _MIN_TARGET_MIB:
        raise ArgumentTypeError(f"must be a whole number of at least {_MIN_TARGET_MIB}")
    return int(text)


@command(
    TABLE,
    Option("--schema", required=True, help="such as 'id bigint, name string'"),
    Option("--partition-by", choices=_PARTITIONINGS),
    assignments("--property", "a table property, such as compression=zstd"),
)
def create(warehouse: Warehouse, options: Namespace) -> None:
    """Create an empty table."""
    partitioning = _PARTITIONINGS.get(options.partition_by)
    warehouse.create_table(
        options.table, options.schema, partitioning, dict(options.property)
    )


@command(
    TABLE,
    Option("--source", required=True, metavar="NAME", help="table or input to read"),
    Option("--delivery", help="a name under which these rows are taken only once"),
)
def append(warehouse: Warehouse, options: Namespace) -> None:
    """Append the rows of another table or input."""
    table = warehouse.table(options.table)
    source_df = warehouse.read(options.source)
    if options.delivery:
        table.append_once(source_df, options.delivery)
    else:
        table.append(source_df)


@command(TABLE, input_option("--source", "product_feed"))
def append_stamped(warehouse: Warehouse, options: Namespace) -> None:
    """Append a source's id, name and value columns, setting created_at to the current time."""
    insert_with_created_at(
        warehouse,
        warehouse.read(options.source).select("id", "name", "value"),
        options.table,
    )


@command(TABLE, Option("name"), Option("type", help="a Spark SQL type"))
def add_column(warehouse: Warehouse, options: Namespace) -> None:
    """Add a column without rewriting existing data."""
    warehouse.table(options.table).add_column(options.name, options.type)


@command(TABLE, Option("state", choices=["on", "off"]))
def append_only(warehouse: Warehouse, options: Namespace) -> None:
    """Enable or disable append-only mode, which rejects writes that remove rows."""
    warehouse.table(options.table).set_append_only(options.state == "on")


@command(
    TABLE,
    assignments("--set", "a property to store; an empty value removes it"),
    gives_rows=True,
)
def properties(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List a table's properties after applying any requested updates."""
    table = warehouse.table(options.table)
    if options.set:
        table.set_properties({name: value or None for name, value in options.set})
    return create_literal_df(
        warehouse.spark, sorted(table.properties.items()), "name string, value string"
    )


@command(gives_rows=True)
def tables(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """List the warehouse's tables."""
    return create_literal_df(
        warehouse.spark,
        [(name,) for name in warehouse.table_names()],
        "table_name string",
    )


@command(TABLE, gives_rows=True)
def describe(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List a table's columns and types."""
    return warehouse.describe(options.table)


@command(
    TABLE,
    Option("--version", type=int, help="an earlier version (default: the current one)"),
    Option(
        "--between",
        nargs=2,
        type=parse_time,
        metavar=("START", "END"),
        help="a time range, END excluded",
    ),
    gives_rows=True,
)
def read(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Read a table, optionally at an earlier version or filtered to a time range."""
    snapshot = warehouse.table(options.table).snapshot(options.version)
    return (
        snapshot.read_between(*options.between) if options.between else snapshot.read()
    )


@command(TABLE, gives_rows=True)
def history(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List a table's commits, latest first."""
    return warehouse.table(options.table).history().sort("entry", ascending=False)


@command(TABLE, gives_rows=True)
def files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List a table's current data files with their row counts and sizes."""
    return warehouse.table(options.table).snapshot().files()


@command(TABLE, gives_rows=True)
def partitions(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Report the row count, file count and size in bytes of each table partition."""
    totals_df = warehouse.table(options.table).snapshot().partition_totals()
    return totals_df.sort(totals_df.columns[0])


@command(TABLE)
def verify(warehouse: Warehouse, options: Namespace) -> None:
    """Fail if a table's files are unreadable or do not match the committed row count."""
    warehouse.table(options.table).snapshot().verify()


@command(TABLE, Option("before", type=int), Option("after", type=int), gives_rows=True)
def diff(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the rows that differ between two table versions."""
    return compare_versions(
        warehouse.table(options.table), options.before, options.after
    )


@command(TABLE, Option("version", type=int))
def rollback(warehouse: Warehouse, options: Namespace) -> None:
    """Roll a table back to an earlier version."""
    warehouse.table(options.table).rollback(options.version)


@command(
    TABLE,
    DATES,
    Option(
        "--target-mib",
        type=_parse_target_mib,
        default=TARGET_FILE_BYTES // MIB,
        help="file size (default: %(default)s)",
    ),
)
def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact small data files into larger ones."""
    table = warehouse.table(options.table)
    partitioning = table.snapshot().partitioning
    target_partitions = (
        [partitioning.partition_for(date) for date in options.dates]
        if partitioning and options.dates
        else None
    )
    compaction.compact(table, target_partitions, options.target_mib * MIB)


@command(TABLE, input_option("--changes", "record_changes"))
def merge(warehouse: Warehouse, options: Namespace) -> None:
    """Merge a change log of inserts, updates and deletes into a table."""
    merge_change_log(warehouse.table(options.table), warehouse.read(options.changes))


@command(
    TABLE,
    input_option("--records", "timed_records"),
    input_option("--changes", "record_changes"),
)
def keep_versions(warehouse: Warehouse, options: Namespace) -> None:
    """Apply a change log to a record history table, initialising it from --records if it does not exist."""
    history_table = warehouse.table(options.table)
    if not history_table.exists:
        record_versions.initialize_history(
            history_table, warehouse.read(options.records)
        )
    record_versions.add_changes(history_table, warehouse.read(options.changes))


@command(
    TABLE,
    Option("--as-of", type=parse_time, metavar="TIME", help="only what held then"),
    gives_rows=True,
)
def read_versions(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Read the record versions written by keep-versions."""
    return record_versions.read_versions(warehouse.table(options.table), options.as_of)


@command(TABLE, _WHERE)
def delete(warehouse: Warehouse, options: Namespace) -> None:
    """Delete the rows that match a condition."""
    delete_where(warehouse.table(options.table), F.expr(options.where))


@command(
    TABLE,
    Option("assignments", nargs="+", type=assignment, metavar="COLUMN=EXPRESSION"),
    _WHERE,
)
def update(warehouse: Warehouse, options: Namespace) -> None:
    """Update columns in the rows that match a condition."""
    update_exprs = {
        column.strip(): F.expr(expression) for column, expression in options.assignments
    }
    update_where(warehouse.table(options.table), update_exprs, F.expr(options.where))


@command(TABLE, PRODUCTS)
def delete_unlisted(warehouse: Warehouse, options: Namespace) -> None:
    """Delete rows whose product is missing from the product lookup table."""
    upkeep.delete_unlisted(warehouse, options.table, warehouse.read(options.products))


@command(TABLE, PRODUCTS)
def update_names(warehouse: Warehouse, options: Namespace) -> None:
    """Update each row's name from the product lookup table."""
    upkeep.apply_listed_names(
        warehouse, options.table, warehouse.read(options.products)
    )


@command(TABLE, DATES)
def repair(warehouse: Warehouse, options: Namespace) -> None:
    """Deduplicate a table and correct its daily results."""
    upkeep.repair_duplicates(warehouse, options.table, options.dates)


@command(
    TABLE,
    Option("--to", required=True, help="name of the archive"),
    day("--before", "first date to stay"),
)
def archive(warehouse: Warehouse, options: Namespace) -> None:
    """Move rows dated before a cutoff to an archive table."""
    upkeep.archive_before(warehouse, options.table, options.to, options.before)
