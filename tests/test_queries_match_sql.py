"""Check that every query with reference SQL returns the same result as DuckDB."""

import pytest

from meteolake import crosscheck
from meteolake.catalog import discover_queries
from tests.support import assert_result_matches_sql, assert_query_matches_sql, run_once

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if crosscheck.load_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, lake, name):
    result, _ = run_once(QUERIES[name], spark, lake)
    assert_result_matches_sql(result, crosscheck.load_query_sql(QUERIES[name]), lake)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "match_history_sites",
        "neighbour_check",
        "feed_agreement",
        "raw_file_audit",
        "reload_partitions",
        "condition_penalty",
        "repair_history_units",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(spark, odd_lake, name):
    assert_query_matches_sql(QUERIES[name], spark, odd_lake)
