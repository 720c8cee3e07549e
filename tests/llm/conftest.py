"""Fixtures for the corpus operator tests."""

import pytest

from daytally.sources.literals import create_literal_df
from tests.llm.prose import TextGenerator


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) rows."""
    return lambda rows: create_literal_df(spark, rows, "doc_id bigint, text string")


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator()
