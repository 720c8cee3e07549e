"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from daytally import Warehouse
from daytally.session import build_session
from daytally.sources.inputs import INPUT_SCHEMAS, RECORD_SCHEMA, TIMED_SCHEMA
from daytally.sources.literals import create_literal_df
from tests.odd_inputs import generate_edge_case_tables, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone far from UTC that observes DST, to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
    }
    with build_session("daytally tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def sample_inputs() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_inputs(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_inputs(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables()},
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def inputs(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input folders."""
    return request.getfixturevalue(f"{request.param}_inputs")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def records(spark):
    """Makes a DataFrame from (id, name, value, date) rows."""
    return lambda *rows: create_literal_df(spark, rows, RECORD_SCHEMA)


@pytest.fixture
def feed(spark):
    """Makes a DataFrame from (id, name, value, date, received_at) rows."""
    return lambda *rows: create_literal_df(spark, rows, INPUT_SCHEMAS["product_feed"])


@pytest.fixture
def timed(spark):
    """Return a factory that builds a DataFrame from (id, name, value, created_at) rows."""
    return lambda *rows: create_literal_df(spark, rows, TIMED_SCHEMA)
