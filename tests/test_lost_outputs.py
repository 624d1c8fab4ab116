"""Tests that jobs writing tables produce the same rows when stages are recomputed."""

import pytest

from meteolake.plans import queries
from tests.outages import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("query", [queries.upsert_silver, queries.raw_to_bronze])
def test_table_writes_recover_from_lost_shuffle_outputs(
    spark, in_waves, data_root, query
):
    assert_recovers_from_shuffle_loss(spark, query, str(data_root / "sf0.001"))
