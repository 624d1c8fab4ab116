"""Tests for Jaccard and embedding near-duplicate detection against brute force. Texts and vectors are synthetic."""

import random
import string
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from meteolake.llm import embedding_dedup, links
from meteolake.llm.embedding_dedup import Hashing, group_embeddings
from meteolake.llm.jaccard_join import drop_near_duplicates, group_similar_documents
from meteolake.llm.links import Nodes, count_links
from meteolake.llm.set_relations import form_families, scan_lists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    brute_force_components,
    generate_prose,
    table,
    with_clashing_columns,
    split_words,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def assert_join_is_exact(spark, texts, threshold=0.75, width=5, **join_options):
    shingle_sets = [shingles(text, width) for text in texts]
    min_jaccard = Fraction(str(threshold))
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: bool(shingle_sets[a])
        and len(shingle_sets[a] & shingle_sets[b])
        >= min_jaccard * len(shingle_sets[a] | shingle_sets[b]),
    )
    rows = collect_sorted_by_id(
        group_similar_documents(
            documents(spark, texts), threshold, width, **join_options
        )
    )
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert {row.doc_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return expected


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.mark.parametrize("family_members", [1024, 10])
def test_jaccard_join_is_exact_for_duplicates_chains_and_shared_passages(
    spark, family_members
):
    rng = random.Random(0)
    passage = generate_prose("passage", 70)
    long_text = generate_prose("long", 30_000)
    near_duplicates = [
        apply_random_edits(generate_prose("crowd", 120), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    sliding_windows = [
        " ".join(generate_prose("chain", 600).split()[start : start + 100])
        for start in range(0, 500, 10)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_prose(seed, seed)}" for seed in range(1, 60)
    ]
    case_variants = [
        "Only Four Words Here",
        "only four  words here",
        "only four words",
        "É",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *sliding_windows,
        *shared_prefix_texts,
        *case_variants,
        long_text,
        apply_random_edits(long_text, 300, rng),
        long_text[:100_000],
    ]
    rng.shuffle(texts)
    assert_join_is_exact(spark, texts, family_members=family_members)


@pytest.mark.parametrize("threshold, family_members", [(0.75, 7), (0.5, 1)])
def test_jaccard_join_is_exact_for_dense_sets_with_small_families_and_tiles(
    spark, as_if_large, threshold, family_members
):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample(string.ascii_lowercase[:14], rng.randint(1, 12)))
        for _ in range(250)
    ]
    expected = assert_join_is_exact(
        spark, texts, threshold, 1, family_members=family_members, part_rows=16
    )
    assert sum(n_links for n_links, _ in expected.values()) > 500


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    expected = assert_join_is_exact(
        spark,
        [
            make_text("a", 100),
            make_text("a", 75),
            make_text("b", 100),
            make_text("b", 74),
        ],
    )
    assert [component_id for _, component_id in expected.values()] == [0, 0, 2, 3]


def test_near_duplicates_form_one_family_and_links_aggregate_per_node():
    shingle_sets = [
        np.delete(np.arange(100), [i % 100, i * 7 % 100]) for i in range(500)
    ]
    columns = {
        "anchor": [0] * 500,
        "id": range(500),
        "copies": [1] * 500,
        "size": list(map(len, shingle_sets)),
        "shingles": shingle_sets,
    }
    (families,) = form_families(
        [pa.record_batch(columns | {"clique": [None] * 500})], Fraction(3, 4), 1024
    )
    assert (
        len(families) == 1
        and len(families["shingle"][0]) < 30
        and len(families["changes"][0]) <= 3 * 500
    )
    nodes = Nodes(np.arange(500), np.ones(500, np.int64))
    (link_counts,) = count_links(
        [(nodes, nodes, np.triu(np.ones((500, 500), bool), 1))]
    )
    assert (
        len(link_counts) < 1000 and sum(link_counts["links"].to_pylist()) == 500 * 499
    )


def test_posting_list_pruning_keeps_all_pairs_within_size_bounds():
    rng = np.random.default_rng(2)
    sizes = rng.integers(20, 30, 200)
    max_match_sizes = sizes + rng.integers(-5, 8, 200)
    zeros = np.zeros(200, np.int64)
    entries = {
        "family": np.arange(200),
        "size": sizes,
        "reach": max_match_sizes,
        "part": zeros,
        "low": zeros,
        "high": zeros,
    }
    entries["clique"] = entries["family"]
    actual = pa.Table.from_batches(
        scan_lists(pa.record_batch(entries), np.array([0, 120, 200]))
    )
    pairs = [*combinations(range(120), 2), *combinations(range(120, 200), 2)]
    expected = [
        (a, b)
        for a, b in pairs
        if sizes[a] <= max_match_sizes[b] and sizes[b] <= max_match_sizes[a]
    ]
    assert sorted(zip(*actual.to_pydict().values())) == expected


def test_drop_near_duplicates_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (3, None),
        (4, None),
        (5, text_b),
        (5, text_a + text_b),
    ]
    docs_df = with_clashing_columns(table(spark, [(*row, None, None) for row in rows]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and [
        row.doc_id for row in collect_sorted_by_id(deduplicated_df)
    ] == [None, 1, 1, 3, 4, 5, 5]


def test_empty_input_returns_no_groups(spark):
    assert group_similar_documents(documents(spark, [])).collect() == []
    assert group_embeddings(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_embedding_groups_match_brute_force_cosine_similarity(spark, as_if_large):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 32))
    noise_scales = rng.uniform(0.03, 0.2, size=(300, 1))
    vectors = (
        centroids[np.minimum(rng.integers(0, 70, 300), 39)]
        + rng.normal(size=(300, 32)) * noise_scales
    )
    vectors = np.vstack(
        [vectors, vectors[:40], vectors[40:60] * 1e200, vectors[[0] * 30]]
    )
    labels, unit_vectors = rng.integers(0, 2, len(vectors)), vectors / np.abs(
        vectors
    ).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    expected = brute_force_components(
        range(len(unit_vectors)),
        lambda a, b: labels[a] == labels[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.98,
    )
    embeddings_df = table(
        spark,
        list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    actual = group_embeddings(
        embeddings_df, label_column="label", part_rows=24
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected
    assert sum(n_links for n_links, _ in expected.values()) > 2000


def test_dense_clusters_are_linked_without_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    words = generate_prose("crowd", 120).split()
    texts = [
        " ".join([*words[: n % 120], f"w{n}", *words[n % 120 + 1 :]])
        for n in range(3000)
    ]
    vectors = (rng.normal(size=32) + rng.normal(size=(3000, 32)) * 0.01).tolist()
    with patch.object(
        links, "with_component", wraps=links.with_component
    ) as with_component_spy:
        result_dfs = [
            group_similar_documents(documents(spark, texts)),
            group_embeddings(
                table(
                    spark,
                    [(n, vector, 1) for n, vector in enumerate(vectors)],
                    EMBEDDINGS_SCHEMA,
                )
            ),
        ]
    for result_df, call in zip(
        result_dfs, with_component_spy.call_args_list, strict=True
    ):
        assert result_df.groupBy("n_links", "component_id").count().collect() == [
            (2999, 0, 3000)
        ]
        assert call.args[2].count() == 3000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unlinked_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (32, [5.0, 0.1], 1),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, unlinked_rows + linked_rows, EMBEDDINGS_SCHEMA), but=["label"]
    )
    actual = collect_sorted_by_id(group_embeddings(embeddings_df, label_column="label"))
    assert all(row[1:] == (0, row.vec_id, True) for row in actual[: len(unlinked_rows)])
    assert actual[len(unlinked_rows) :] == [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]


@pytest.mark.parametrize("vectors", [10**3, 10**10])
def test_lsh_meets_target_recall_at_threshold(vectors):
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(4).normal(size=(3000, 64, 2))
    )[0]
    base = orthonormal_pairs[..., 0]
    orthogonal = orthonormal_pairs[..., 1]
    lsh = Hashing.tuned(vectors, threshold=0.98, recall=0.99)
    base_hashes, near_hashes, far_hashes = (
        lsh.hash(pa.array(list(batch)))
        for batch in (base, 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal, orthogonal)
    )

    def shares_bucket(other_hashes):
        return np.equal(
            base_hashes.field("buckets").to_pylist(),
            other_hashes.field("buckets").to_pylist(),
        ).any(axis=1)

    def passes_hamming_filter(other_hashes):
        sketch_xor = (
            base_hashes.field("sketch").to_numpy()
            ^ other_hashes.field("sketch").to_numpy()
        )
        return np.bitwise_count(sketch_xor.view(np.uint64)) <= lsh.differing_bits

    assert (
        shares_bucket(near_hashes) & passes_hamming_filter(near_hashes)
    ).mean() > 0.98 and passes_hamming_filter(near_hashes).mean() > 0.999
    assert (
        shares_bucket(far_hashes).mean() < 0.005
        and passes_hamming_filter(far_hashes).mean() < 0.005
    )


def test_fetches_only_candidate_vectors_and_each_pair_once(spark, as_if_large):
    rng = np.random.default_rng(6)
    random_vectors = rng.normal(size=(4000, 64))
    vectors = np.vstack(
        [random_vectors, random_vectors[:100] + rng.normal(size=(100, 64)) * 0.05]
    ).tolist()
    embeddings_df = table(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    with patch.object(embedding_dedup, "sift", wraps=embedding_dedup.sift) as fetch_spy:
        dropped_rows = group_embeddings(embeddings_df).filter("NOT kept").collect()
    assert sorted(dropped_rows) == [
        (4000 + vec_id, 1, vec_id, False) for vec_id in range(100)
    ]
    assert 200 <= fetch_spy.call_args.args[1].count() < 250
