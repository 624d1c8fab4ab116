"""Tests for token encoding, counting, packing and storage against full-text tokenization. The texts are synthetic."""

import os
import random
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm import queries, tokenizer
from meteolake.llm.packing import best_fit_decreasing, pack_documents, explode_pieces
from meteolake.llm.shard_format import ShardReader, ShardWriter
from meteolake.llm.token_counts import (
    RULES,
    count_by_field,
    count_by_span,
    split_sentences,
)
from meteolake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_ids,
    plain_tokenizer,
    generate_prose,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("as't.,1é漢🌦 \n\t\r\x1c\x85\xa0    　")
    | st.characters(codec="utf-8")
)


def unpack(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder(tokenizer.read_tokenizer())


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_PIECES", 30)
    for seed in range(5):
        assert encoder.encode(pa.array([generate_prose(seed)]), end_id=7)[
            0
        ].tolist() == [*plain_ids(generate_prose(seed)), 7]


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def reference_attribution(text, spans, rule):
    span_by_pos = {}
    token_counts = Counter()
    n_crossing = 0
    non_null_spans = [
        (span[0], span_idx, span[1])
        for span_idx, span in enumerate(spans)
        if span and None not in span
    ]
    for start, span_idx, end in sorted(
        (max(start, 0), span_idx, end) for start, span_idx, end in non_null_spans
    ):
        for pos in range(start, end):
            span_by_pos.setdefault(pos, span_idx)
    offsets = plain_tokenizer().encode(text or "", add_special_tokens=False).offsets
    for start, end in offsets:
        overlap_lengths = Counter(
            span_by_pos[pos] for pos in range(start, end) if pos in span_by_pos
        )
        if overlapping_spans := list(overlap_lengths):
            span_by_rule = {
                "first": overlapping_spans[0],
                "last": overlapping_spans[-1],
                "majority": max(overlapping_spans[::-1], key=overlap_lengths.get),
            }
            token_counts[span_by_rule[rule]] += 1
            n_crossing += max(overlap_lengths.values()) < end - start
    return (
        len(offsets),
        [token_counts[span_idx] for span_idx in range(len(spans))],
        n_crossing,
        len(offsets) - token_counts.total(),
    )


@pytest.mark.parametrize("rule", RULES)
def test_tokens_are_attributed_to_spans_by_offset(spark, rule):
    rng, rows = random.Random(5), []
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 12) for seed in range(20)),
    ] * 5:
        starts = [rng.randint(-3, 50) for _ in range(rng.randint(0, 9))]
        rows.append(
            (
                len(rows),
                text,
                [
                    *((start, start + rng.randint(-2, 12)) for start in starts),
                    None,
                    (1, None),
                ],
            )
        )
    rows += [
        (len(rows), "no spans", None),
        (len(rows) + 1, generate_prose(1, 20_000), [(0, 100_001), (100_001, 300_000)]),
    ]
    docs_df = table(
        spark, rows, "doc_id int, text string, spans array<struct<start int, end int>>"
    )
    actual = collect_sorted_by_id(count_by_span(docs_df, "spans", rule))
    assert [row[3:] for row in actual] == [
        reference_attribution(text, spans or [], rule) for _, text, spans in rows
    ]


def test_fields_are_tokenized_as_concatenated_text(spark):
    rows = [
        (1, ["A title", None, "The body"]),
        (2, None),
        (3, []),
        (None, ["x"]),
        (None, ["x"]),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, "doc_id bigint, fields array<string>")
    )
    actual = [
        (row.n_tokens, row.section_tokens, row.n_outside)
        for row in collect_sorted_by_id(count_by_field(docs_df, "fields", "\n"))
    ]
    assert actual == [
        (1, [1], 0),
        (1, [1], 0),
        (6, [2, 0, 2], 2),
        (0, [], 0),
        (0, [], 0),
    ]
    assert count_by_field(docs_df.limit(0), "fields").collect() == []


def test_sentence_token_counts_sum_to_document_total(spark):
    rows = collect_sorted_by_id(
        count_by_field(
            documents(spark, ["One two. Three four! A\nb", *EDGE_CASE_TEXTS]),
            split_sentences("text"),
        )
    )
    assert (rows[0].section_tokens, rows[0].n_crossing) == ([3, 3, 2, 1], 2)
    assert all(
        sum(row.section_tokens) == row.n_tokens == len(plain_ids(row.text))
        for row in rows
    )


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_picks_fullest_window_that_fits(case):
    capacity, sizes = case
    windows, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    window_loads = Counter()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_load = max(
            (load for load in window_loads.values() if load + sizes[item] <= capacity),
            default=0,
        )
        assert offsets[item] == window_loads[windows[item]] == best_fit_load
        window_loads[windows[item]] += sizes[item]


def test_packing_round_trips_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed % 60 + 1) for seed in range(400)),
        generate_prose(0, 20_000),
        " a" * 63,
        " a" * 64,
    ]
    packed_df = pack_documents(
        documents(spark, texts), window=64, end_id=9, pad_id=50_256, task_bytes=80_000
    )
    sequences = collect_sorted_by_id(packed_df)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        explode_pieces(packed_df).collect(), key=lambda piece: piece.start
    ):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.length == min(
            64, piece.doc_tokens - piece.start
        )
        tokens_by_doc[piece.doc_id] += unpack(piece.token_ids)
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 9] for doc_id, text in enumerate(texts)
    }
    for sequence in sequences:
        n_tokens = sum(sequence.lengths)
        assert sequence.offsets == [
            sum(sequence.lengths[:i]) for i in range(len(sequence.lengths))
        ]
        assert unpack(sequence.token_ids)[n_tokens:] == [50_256] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        < 1.01 * sum(map(len, tokens_by_doc.values())) / 64
    )
    repartitioned_df = documents(spark, texts).repartition(7)
    assert (
        collect_sorted_by_id(
            pack_documents(
                repartitioned_df, window=64, end_id=9, pad_id=50_256, task_bytes=80_000
            )
        )
        == sequences
    )


def test_packing_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    docs_df = with_clashing_columns(
        table(spark, [(1, "a b", None, None)] * 2 + [(None, "c", None, None)])
    )
    (sequence,) = pack_documents(docs_df).collect()
    assert sequence.doc_ids == [1, 1, None] and len(unpack(sequence.token_ids)) == 8
    assert pack_documents(documents(spark, [])).collect() == []


def shard_bytes(ids, chunk_ids, plane_bits):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, chunk_ids, plane_bits, level=1)
    writer.add(pa.array([1]), np.array([len(ids)]), np.array(ids, "<u4"))
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_shard_round_trips_any_range(ids, chunk_ids, plane_bits, data):
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = ShardReader(pa.BufferReader(shard_bytes(ids, chunk_ids, plane_bits)))
    assert reader.ids(start, stop).tolist() == ids[start:stop]


def test_shard_reader_detects_corrupt_chunk_and_truncation():
    # Intentionally flip a bit in the first chunk.
    corrupted = bytearray(shard_bytes(range(400), 200, 8))
    corrupted[60] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(corrupted)))
    assert reader.ids(200, 400).tolist() == list(range(200, 400))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(bytes(corrupted[:-1])))


@pytest.mark.parametrize("plane_bits, end", [(8, [2]), (1, [])])
def test_token_files_store_all_documents_in_order(
    spark, as_if_large, tmp_path, plane_bits, end
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 30) for seed in range(150)),
        generate_prose(0, 20_000),
    ]
    rows = [
        (None, "first"),
        (-7, "a"),
        (-7, "a"),
        (-7, "b"),
        *((3 * n, text) for n, text in enumerate(texts)),
    ]
    unordered_df = with_clashing_columns(
        table(spark, rows[::-1], "doc_id bigint, text string")
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        unordered_df,
        str(output_dir),
        *end,
        plane_bits=plane_bits,
        chunk_ids=100,
        shard_ids=700,
    )
    shard_paths = list((output_dir / "shards").iterdir())
    assert len(shard_paths) > 8
    # Simulate an orphaned shard left by a task whose executor was lost.
    shutil.copy(shard_paths[0], output_dir / "shards" / "000000-0000-lost.ids")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(),
        key=lambda row: (row.start, row.n_tokens, row[0]),
    )
    assert [(row.doc_id, unpack(row.token_ids)) for row in actual] == [
        (doc_id, plain_ids(text) + end) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path))


def test_sample_corpus_checksums_and_counts_match_reference(spark, sample_lake):
    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    tokens_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in queries.read_corpus(spark, sample_lake).collect()
    }
    stored_checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.token_files(spark, sample_lake).collect()
    }
    assert stored_checksums == {
        doc_id: checksum([*token_ids, 2]) for doc_id, token_ids in tokens_by_doc.items()
    }
    pieces = queries.packing(spark, sample_lake).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in tokens_by_doc.values()
    )
    assert all(
        piece.ids_crc32
        == checksum([*tokens_by_doc[piece.doc_id], 0][piece.start :][: piece.length])
        for piece in pieces
    )
    token_counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, sample_lake).collect()
    }
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
