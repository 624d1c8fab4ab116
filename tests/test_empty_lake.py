"""Tests for empty input: loads with a quality gate fail, and other queries return no rows or zero totals."""

import pytest

from meteolake.catalog import discover_queries
from meteolake.sources.raw import EmptyInputError
from tests.support import assert_rows_equal, write_lake

QUALITY_GATED_QUERIES = (
    "count_gate",
    "daily_ingest",
    "current_snapshot",
    "raw_to_gold",
    "backfill_from_history",
)
EXPECTED_TOTAL_ROWS = {"approx_distinct_readings": [("all", None, 0, 0)]}


@pytest.fixture(scope="module")
def empty_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty-lake"))


@pytest.mark.parametrize("name", QUALITY_GATED_QUERIES)
def test_quality_gated_loads_raise_on_empty_input(spark, empty_lake, name):
    with pytest.raises(EmptyInputError):
        discover_queries()[name](spark, empty_lake)


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in QUALITY_GATED_QUERIES]
)
def test_ungated_queries_return_no_rows_or_zero_totals(spark, empty_lake, name):
    assert_rows_equal(
        discover_queries()[name](spark, empty_lake).collect(),
        EXPECTED_TOTAL_ROWS.get(name, []),
    )
