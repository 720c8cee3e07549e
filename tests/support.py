"""Test helpers for row assertions, DuckDB reference queries, and fault injection."""

import math
import os
import subprocess
import sys
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.joins import BROADCAST_LIMIT_SETTING
from daytally.operators.staging import stage
from daytally.tables.table import Table

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets. Doubles use a tolerance for summation order, and NaN equals NaN."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, input_dir: str, unstated: Sequence[str] = ()
) -> None:
    """Assert that `actual` matches the DuckDB query result, excluding the columns in `unstated`."""
    relation = connect_duckdb(input_dir).sql(sql)
    assert actual.drop(*unstated).columns == relation.columns
    assert set(unstated) <= set(actual.columns)
    assert_rows(actual.drop(*unstated), relation.fetchall())


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.default_connection()
    for file in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem, replace=True)
    return connection


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return `df` with an injected error that fails the Spark task evaluating it."""
    return stage(df).withColumn("id", F.raise_error("lost").cast("long"))


def file_paths(table: Table, condition: str = "true") -> set[str]:
    return {
        file.file_path for file in table.snapshot().files().filter(condition).collect()
    }


def local_path(url: str) -> Path:
    return Path(unquote(urlparse(url).path))


def corrupt_files(urls: Iterable[str]) -> None:
    """Simulate corruption by overwriting data files, so any job that opens one fails."""
    for url in urls:
        local_path(url).write_text("no longer Parquet")


def run_command_line(
    args: Sequence[str], cwd: Path, **env_overrides: str
) -> subprocess.CompletedProcess:
    """Run the CLI in a subprocess with the repository root prepended to the inherited PYTHONPATH."""
    python_path = os.pathsep.join(
        [str(Path(__file__).parents[1]), *filter(None, [os.environ.get("PYTHONPATH")])]
    )
    command = [sys.executable, "-m", "daytally", *args]
    env = {**os.environ, "PYTHONPATH": python_path}
    return subprocess.run(
        command,
        env=env | env_overrides,
        cwd=cwd,
        capture_output=True,
        text=True,
        timeout=300,
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _row_sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]
