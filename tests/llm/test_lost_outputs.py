"""Tests that the corpus jobs return the same rows after stage retries."""

import pytest

import corpus_pipeline
from meteolake.llm import queries
from tests.outages import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("query", [queries.token_files, corpus_pipeline.run])
def test_token_jobs_recover_from_shuffle_loss(spark, in_waves, sample_lake, query):
    assert_recovers_from_shuffle_loss(spark, query, sample_lake)
