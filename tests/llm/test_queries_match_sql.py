"""Tests that corpus queries with a SQL equivalent match the DuckDB results."""

import pytest

from meteolake.llm import queries
from tests.support import assert_query_matches_sql


@pytest.mark.parametrize("query", [queries.line_rules, queries.jaccard_join])
def test_query_matches_reference_sql(spark, sample_lake, query):
    assert_query_matches_sql(query, spark, sample_lake)
