"""Tests that compare catalog queries with their DuckDB reference SQL."""

from pathlib import Path

import pytest

from pathcredit.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(params=QUERIES_WITH_SQL)
def query(request):
    selected_query = QUERIES[request.param]
    if selected_query.package in ("plans", "streaming"):
        request.getfixturevalue("two_partitions")
    return selected_query


def test_matches_reference_on_sample_data(spark, small_data, query):
    assert_matches_sql(query.run(spark, small_data), query.sql, small_data)


def test_matches_reference_on_edge_case_data_with_hot_keys(
    spark, awkward_data, hot_keys, query
):
    assert_matches_sql(query.run(spark, awkward_data), query.sql, awkward_data)


def test_every_query_has_purpose_and_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in QUERIES.items():
        assert query.purpose.endswith(".")
        assert f"| `{name}` |" in docs
