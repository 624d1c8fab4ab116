"""Tests for mixing sources to target weights. The texts are synthetic."""

import random
from collections import Counter

import pytest

from meteolake.llm.mixing import mix_documents, plan_mix
from meteolake.llm.queries import STANDARD_MIX
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
    split_words,
)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    sources = ["big"] * 12 + ["", "B", "a", "a", "é", "￿", "🌦", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " + generate_prose(seed, rng.randint(1, 90)) for seed in range(600)),
        generate_prose(0, 9000),
    ]
    rows = [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        table(
            spark, [*rows, (-1, "", None, "empty"), (None, "no id here", None, "big")]
        )
    )


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def sum_by_key(rows, key, value_fn):
    totals = Counter()
    for row in rows:
        totals[row[key]] += value_fn(row)
    return totals


def test_samples_exact_budget_per_source_in_hash_order(corpus, as_if_large):
    plan = collect_sorted_by_id(plan_mix(corpus, **STANDARD_MIX))
    sizes = sum_by_key(
        corpus.collect(), "source", lambda row: len(split_words(row.text))
    )
    targets = reference_targets(sizes)
    assert len(plan) == corpus.count() and {row.epochs for row in plan} == {0, 1, 2}
    for source, target in targets.items():
        rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row.key
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        remaining_budget = int(rows[0].target + 0.5)
        expected_counts = Counter()
        for row in rows * 2:
            expected_counts[row.doc_id] += min(row.size, remaining_budget)
            remaining_budget -= min(row.size, remaining_budget)
        assert (
            remaining_budget == 0
            and {row.doc_id: row.taken for row in rows} == expected_counts
        )
    assert collect_sorted_by_id(plan_mix(corpus.repartition(5), **STANDARD_MIX)) == plan


def test_mixed_documents_match_planned_word_counts(corpus):
    mixed_df = mix_documents(corpus, **STANDARD_MIX)
    rows = mixed_df.collect()
    texts_by_id = {row.doc_id: row.text for row in corpus.collect()}
    planned_counts = {
        row.doc_id: row.taken
        for row in plan_mix(corpus, **STANDARD_MIX).collect()
        if row.taken
    }
    assert (
        mixed_df.columns == corpus.columns
        and sum_by_key(rows, "doc_id", lambda row: len(split_words(row.text)))
        == planned_counts
    )
    assert all(texts_by_id[row.doc_id].startswith(row.text) for row in rows)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_named_weights_with_duplicate_rows_at_budget_cutoff(spark):
    docs_df = table(
        spark,
        [(1, "a b c d e f g h i j", None, "x")] * 2
        + [(2, "k " * 20, None, None), (3, "l", None, "y")],
    )
    mixed_df = mix_documents(docs_df, {"x": 1, None: 2}, share=21 / 41)
    assert [row.text for row in collect_sorted_by_id(mixed_df)] == [
        "a b c",
        "a b c",
        " ".join("k" * 14),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(documents(spark, []), **STANDARD_MIX).collect() == []
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [1, -1])
