"""Execution of user-supplied SQL and Python against the warehouse."""

import importlib
import re
import runpy
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.plans.statements import parse_query, rename_tables
from daytally.session import using_settings
from daytally.tables.schemas import match_by_position
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

Job = Callable[[Warehouse, list[str]], object]

_VERSION = re.compile("v[0-9]+")
_METADATA_VIEWS: dict[str, Callable[[Table], DataFrame]] = {
    "history": Table.history,
    "snapshots": lambda table: table.history()
    .filter(F.col("mode") != "rollback")
    .drop("entry"),
    "files": lambda table: table.snapshot().files(),
    "partitions": lambda table: table.snapshot().partition_totals(),
}


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query that references tables and inputs by name and parameters as `:name`.

    Spark binds the parameters as values, so they are never parsed as SQL. `<table>.history`, `.snapshots`,
    `.files` and `.partitions` are metadata views, and `<table>.v3` time travels to version 3; `__` may replace the dot.
    DDL and DML statements are rejected.
    """
    table_names = set(warehouse.folder.names())

    def get_view_name(table: str, suffix: str) -> str | None:
        is_known = table in table_names and (
            suffix in _METADATA_VIEWS or _VERSION.fullmatch(suffix)
        )
        return f"{table}__{suffix}" if is_known else None

    statement = rename_tables(
        statement, parse_query(warehouse.spark, statement), get_view_name
    )
    with ExitStack() as stack:
        for name, df in _referenced_tables(warehouse, statement):
            stack.enter_context(_temporary_view(name, df))
        return warehouse.spark.sql(statement, args=dict(parameters or {}))


def insert_sql(
    warehouse: Warehouse,
    table: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> int:
    """Append the result of a VALUES or SELECT query, like `INSERT INTO <table>`. Return the number of rows inserted."""
    target = warehouse.table(table)
    return target.append(
        match_by_position(
            run_sql(warehouse, statement, parameters), target.snapshot().schema
        )
    )


def run_job(
    warehouse: Warehouse,
    job: Job | str,
    arguments: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> object:
    """Call `job(warehouse, arguments)` with the runtime session `settings` applied, and return its result.

    `job` may also be the path of a script or the name of a module that defines `main` with that signature.
    """
    main = job
    if isinstance(job, str):
        main = (
            runpy.run_path(job)
            if job.endswith(".py")
            else vars(importlib.import_module(job))
        ).get("main")
    if not callable(main):
        raise InvalidArgumentError(
            f"{job} defines no function main(warehouse, arguments)"
        )
    with using_settings(warehouse.spark, settings or {}):
        return main(warehouse, list(arguments))


def _referenced_tables(
    warehouse: Warehouse, statement: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (name, DataFrame) only for tables named in the statement, since opening a table lists its files."""
    table_names = set(warehouse.folder.names())
    input_names = {name.lower(): name for name in warehouse.input_names()}
    for token in set(re.findall(r"\w+", statement.lower())):
        name, _, suffix = token.rpartition("__")
        if token in input_names or (
            token in table_names and warehouse.table(token).exists
        ):
            yield token, warehouse.read(input_names.get(token, token))
        elif name in table_names and suffix in _METADATA_VIEWS:
            yield token, _METADATA_VIEWS[suffix](warehouse.table(name))
        elif name in table_names and _VERSION.fullmatch(suffix):
            yield token, warehouse.table(name).snapshot(int(suffix[1:])).read()


@contextmanager
def _temporary_view(name: str, rows: DataFrame) -> Iterator[None]:
    """Register `rows` as a temporary view for the block, then drop it or restore the view it shadowed."""
    spark = rows.sparkSession
    shadows_view = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    shadowed_df = spark.table(name) if shadows_view else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        if shadowed_df is None:
            spark.catalog.dropTempView(name)
        else:
            shadowed_df.createOrReplaceTempView(name)
