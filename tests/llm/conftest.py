"""Fixtures for the corpus operators."""

from pathlib import Path

import pytest

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    """Return edge-case documents with nulls in every column, duplicates, ties and extra columns."""
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def large_data(medium_data):
    return str(Path(medium_data).with_name("sf0.1"))
