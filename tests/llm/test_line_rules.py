"""Tests for line-level text cleaning. The texts are synthetic and intentionally include low-quality content."""

import random
from collections import Counter

from meteolake.llm import queries
from meteolake.llm.line_rules import RULES, RuleThresholds, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "\n", "#\t", "é "], k=rng.randint(0, 60))
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a",
        "a a a a a a",
        generate_prose(1, 60_000) + " " + generate_prose(1, 5000),
        "z " * 50_000,
    ]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert list(map(counts, rows)) == list(map(plain_counts, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_each_rule_removes_only_matching_lines(spark):
    expected_rules = {
        "Home | News | About us | Contact.": "navigation",
        "Shop > Shoes > Boots": "navigation",
        "  Read more...": "navigation",
        "Copyright 2031 Nobody. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "A heading without a stop": "punctuation",
        "WIN!!! CASH!!! NOW!!!": "punctuation",
        "buy$$$ now### cheap***.": "punctuation",
        "": None,
        "We went home. It cost $5, or 3% more": None,
        "If a > b holds for the first pair and b > c for the second, the order is settled.": None,
        "The privacy policy was discussed "
        + "at very great length, " * 10
        + "and dropped.": None,
    }
    body = generate_prose(2, 200)
    for (line, rule), row in zip(
        expected_rules.items(),
        collect_sorted_by_id(
            clean_lines(documents(spark, [f"{x}\n{body}" for x in expected_rules]))
        ),
    ):
        assert [name for name in RULES if row[f"{name}_lines"]] == (
            [rule] if rule else []
        ), line
        assert (row.clean_text, row.removed_chars) == (
            (body, len(line)) if rule else (row.text, 0)
        )
        assert row.kept


def test_rejects_document_exceeding_max_loss_percent(spark):
    body = "a b c d e f g h i j " + "k" * 49 + "."
    docs_df = documents(spark, [f"{body}\n{'x' * 30}", f"{body}\n{'x' * 31}"])
    assert [
        (row.base_failed, row.kept)
        for row in collect_sorted_by_id(clean_lines(docs_df))
    ] == [(False, True), (False, False)]
    assert (
        clean_lines(docs_df, RuleThresholds(max_loss_percent=40)).filter("kept").count()
        == 2
    )


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    docs_df = with_clashing_columns(
        table(
            spark,
            [(1, generate_prose(3), None, None)] * 2
            + [(None, generate_prose(3), None, None)],
        )
    )
    assert [
        (row.kept, row.n_words, row["a.b"])
        for row in collect_sorted_by_id(clean_lines(docs_df))
    ] == [
        (True, 80, True),
        *[(True, 80, False)] * 2,
    ]
    assert clean_lines(documents(spark, [])).collect() == []


def test_filters_sample_corpus_without_python_udfs_or_shuffle(spark, sample_lake):
    result_df = queries.line_rules(spark, sample_lake)
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    labelled_rows = (
        result_df.join(queries.read_corpus(spark, sample_lake, "labels"), "doc_id")
        .filter("n_words >= 10")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.98 * len(
        labelled_rows
    )
