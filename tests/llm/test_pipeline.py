"""Tests for each corpus pipeline stage. The texts are synthetic and intentionally include low-quality content."""

from collections import Counter

import pytest

import corpus_pipeline
from meteolake.llm.frames import stored
from meteolake.llm.packing import explode_pieces
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    plain_ids,
    generate_prose,
    table,
    with_clashing_columns,
    split_words,
)

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 60 + doc_id) for doc_id in range(90)} | {
    90: generate_prose(90, 20_000)
}
COPYRIGHT_NOTICE_DOCS = {91: "All rights reserved.\n" + generate_prose(91)}
RULE_VIOLATING_DOCS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            " | ".join(generate_prose(100).split()),
            "again and again. " * 30,
        ],
        start=100,
    )
)
UPPERCASE_DOCS = {doc_id: generate_prose(doc_id).upper() for doc_id in range(200, 230)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[80] + " One more line."}


def write_corpus(spark, data_dir, texts_by_id):
    rows = [
        (
            doc_id,
            text,
            None,
            ["big", "big", "big", "small", None][doc_id % 5],
            len(text or ""),
        )
        for doc_id, text in texts_by_id.items()
    ]
    table(spark, rows, f"{DOCUMENTS_SCHEMA}, n_chars bigint").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in texts_by_id
        if doc_id in CLEAN_DOCS | UPPERCASE_DOCS
    ]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        | COPYRIGHT_NOTICE_DOCS
        | RULE_VIOLATING_DOCS
        | UPPERCASE_DOCS
        | DUPLICATE_DOCS,
    )
    stage_dfs = [
        with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    cleaned, quality_filtered, deduplicated, mixed = (
        df.collect() for df in stage_dfs[1:-1]
    )

    assert {row.doc_id: row.text for row in cleaned} == CLEAN_DOCS | {
        91: generate_prose(91)
    } | UPPERCASE_DOCS | DUPLICATE_DOCS
    assert {row.doc_id for row in quality_filtered} == {
        *CLEAN_DOCS,
        *COPYRIGHT_NOTICE_DOCS,
        *DUPLICATE_DOCS,
    }
    assert {row.doc_id for row in deduplicated} == {*CLEAN_DOCS, *COPYRIGHT_NOTICE_DOCS}
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in mixed:
        expected_token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    for piece in explode_pieces(stage_dfs[-1]).collect():
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == expected_token_counts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
