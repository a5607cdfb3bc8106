"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: null ids, null, empty and very long texts, duplicate rows and internal column name clashes."""
    return create_documents_df(spark, EDGE_CASE_ROWS, with_clashing_columns=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
