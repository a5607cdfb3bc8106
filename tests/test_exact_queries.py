"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

from importlib.resources import files
from inspect import getmembers, isfunction

import pytest

from tests.helpers import assert_same_rows, run_reference_sql
from waitline.queries import (
    forecasts,
    loading,
    mergers,
    performance,
    quality,
    risk,
    streams,
)

SQL_STATEMENT_NAMES = {
    path.name.removesuffix(".sql") for path in files("waitline.queries.sql").iterdir()
}
EXACT_QUERIES = {
    name: query
    for module in (loading, quality, performance, risk, mergers, forecasts, streams)
    for name, query in getmembers(module, isfunction)
    if name in SQL_STATEMENT_NAMES and query.__module__ == module.__name__
}
EXACT_QUERIES["newest_issues"] = streams.stream_latest_issue


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_reference_sql(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(EXACT_QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        EXACT_QUERIES[name](spark, small_dir), run_reference_sql(small_dir, name)
    )
