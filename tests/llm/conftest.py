"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import make_edge_case_rows, make_documents_df
from tests.support.settings import session_settings


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture
def docs(spark, rows):
    """Yield the edge-case corpus, using small Arrow batches so that groups span batch boundaries."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield make_documents_df(spark, rows)


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
