"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each stage reduces the work for the next without introducing false negatives:

1. Deduplicate documents with identical shingle sets into a single node.
2. Prune sets that have too many unshared shingles to reach the threshold.
3. Sort each remaining set by ascending shingle frequency. In a large cluster, link all sets near its consensus set.
4. Group similar sets into families, and find candidate family pairs with an inverted index of their rarest shingles.
5. Derive the overlaps between members from the overlaps between their family representatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.frames import sift, stored, sanitize_text, with_struct_fields
from meteolake.llm.links import (
    LINK_COUNTS_SCHEMA,
    count_clique_links,
    empty_link_counts,
    count_links,
    with_clique,
    with_components,
)
from meteolake.llm.set_relations import (
    INDEX_ENTRY_COLUMNS,
    FAMILY_SCHEMA,
    MEMBER_COLUMNS,
    compare_families,
    form_families,
    scan_lists,
)
from meteolake.llm.shingles import shingle_set
from meteolake.llm.tasks import map_batches
from meteolake.llm.tiles import PART_ROWS, assign_tiles, map_tiles
from meteolake.operators.joins import lookup

MAX_FAMILY_MEMBERS = 1024

# Stage 2 samples shingles at this multiple of (1 - threshold). Any rate is safe; a higher one prunes more sets.
_PREFILTER_MARGIN = 1.6


def group_similar_documents(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    family_members: int = MAX_FAMILY_MEMBERS,
    part_rows: int = PART_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` flag.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; a shorter text forms
    one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the minimum id in the connected component, and that document is kept. Texts are compared in full, and the
    result is exact except for 64-bit hash collisions.

    A row has no links if its id is null or its text is null or contains no words. Duplicate rows are counted
    individually and link to each other. If distinct sets share the same minimum id, the largest set represents
    them all in comparisons. Other columns are ignored, and empty input produces empty output.

    ``family_members`` and ``part_rows`` limit how much a task compares at once and do not affect the result.
    """
    if not (0 < threshold <= 1 and width > 0):
        raise ValueError("threshold must lie in (0, 1] and width be positive")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    content_hash = F.when(F.isnotnull("id") & (F.col("size") > 0), F.col("content"))
    rows = with_struct_fields(texts, shingle_set(F.col("text"), width, share=0)).select(
        "id", "size", content_hash.alias("content")
    )
    rows = stored(rows, "summaries")
    nodes = (
        rows.dropna()
        .groupBy("content", "size")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = stored(nodes, "nodes")
    sets = stored(_prefilter_sets(texts, nodes, min_jaccard, width), "sets")
    ordered_sets = stored(_order_shingles_by_frequency(sets, min_jaccard), "ordered")
    cliques = _find_cliques(ordered_sets, min_jaccard, crowded=family_members)
    families = stored(
        _build_families(
            with_clique(ordered_sets, cliques), min_jaccard, family_members
        ),
        "families",
    )

    pairs = _with_family_members(_find_candidate_pairs(families, part_rows), families)
    link_counts = map_batches(
        pairs,
        lambda batches: count_links(compare_families(batches, min_jaccard)),
        LINK_COUNTS_SCHEMA,
    )
    grouped = with_components(
        rows, nodes, link_counts.union(cliques)
    ).withColumnsRenamed({"size": "n_shingles"})
    return grouped.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows that ``group_similar_documents`` keeps. Rows sharing an id are kept or dropped together."""
    groups = group_similar_documents(
        documents, threshold, width, id_column=id_column, text_column=text_column
    )
    duplicate_ids = stored(groups.filter("NOT kept").select(id_column), "duplicates")
    candidates, unmatched = sift(documents, duplicate_ids, id_column)
    return unmatched.union(
        candidates.join(
            duplicate_ids, candidates[id_column] == duplicate_ids[id_column], "anti"
        )
    )


def _prefilter_sets(
    texts: DataFrame, nodes: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Return nodes with their shingles, pruning those proven to have too many unshared shingles to reach the threshold.

    Counting the shingles in one slice of the hash range, across all texts, gives a lower bound that is safe to prune on.
    """
    sampled = with_struct_fields(
        texts,
        shingle_set(F.col("text"), width, _PREFILTER_MARGIN * float(1 - min_jaccard)),
    )
    postings = sampled.select(
        F.xxhash64("content").alias("set"), F.explode("shingles").alias("shingle")
    )
    set_bounds = postings.groupBy("shingle").agg(
        F.min("set").alias("set"), F.max("set").alias("last")
    )
    unshared_counts = (
        set_bounds.filter("set = last").groupBy("set").agg(F.count("*").alias("lone"))
    )
    with_counts = nodes.join(
        unshared_counts, F.xxhash64("content") == F.col("set"), "left"
    )
    linkable = with_counts.filter(
        _can_reach_threshold(F.col("size") - F.coalesce("lone", F.lit(0)), min_jaccard)
    )
    linkable = stored(
        linkable.select("id", "copies", F.col("content").alias("wanted")), "linkable"
    )

    candidates, _ = sift(texts, linkable, "id")
    sets = with_struct_fields(
        candidates.join(linkable, "id"), shingle_set(F.col("text"), width)
    ).filter("content = wanted")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("size"), "content")
    )
    return (
        sets.select("id", "copies", "size", "shingles", row_number.alias("place"))
        .filter("place = 1")
        .drop("place")
    )


def _order_shingles_by_frequency(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return sets that can reach the threshold, with only their shared shingles (rarest first) and an ``anchor``."""
    postings = sets.select("id", F.explode("shingles").alias("shingle"))
    # Materialize so that Spark can split the skewed join when a shingle occurs in much of the corpus.
    frequencies = stored(
        postings.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1"),
        "frequencies",
    )
    shared_by_id = postings.join(frequencies, "shingle").groupBy("id")
    ordered_sets = shared_by_id.agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared")
    )
    ordered_sets = ordered_sets.join(sets.drop("shingles"), "id").filter(
        _can_reach_threshold(F.size("shared").cast("long"), min_jaccard)
    )

    # Near-duplicates usually share the same minimum hash among shingles of near-median frequency: shingles
    # from edits are rarer than that, and boilerplate is more common.
    median_frequency = F.col("shared")[(F.size("shared") / 2).cast("int")]["sets"]
    near_median = F.filter(
        "shared",
        lambda entry: entry["sets"].between(median_frequency / 2, median_frequency * 2),
    )
    columns = {
        "anchor": F.array_min(near_median["shingle"]),
        "shingles": F.col("shared.shingle"),
    }
    return ordered_sets.withColumns(columns).drop("shared")


def _find_cliques(
    ordered_sets: DataFrame, min_jaccard: Fraction, crowded: int
) -> DataFrame:
    """Return link counts for sets that deviate from a cluster's consensus by at most half of what the threshold allows.

    A cluster is more than ``crowded`` sets with the same anchor. Its consensus is the shingles present in most of them.
    """
    clusters = stored(
        ordered_sets.groupBy("anchor").count().filter(F.col("count") > crowded),
        "crowds",
    )
    if clusters.isEmpty():
        return empty_link_counts(ordered_sets)
    cluster_shingles = lookup(
        ordered_sets, clusters, ["anchor"], "inner", counted="count"
    )
    cluster_shingles = cluster_shingles.select(
        F.struct("count", "anchor").alias("crowd"),
        F.explode("shingles").alias("shingle"),
    )
    majority_shingles = stored(
        cluster_shingles.groupBy("crowd", "shingle")
        .count()
        .filter("2 * count > crowd.count"),
        "consensus",
    )
    # A set that lost the cluster's anchor to an edit is anchored on another consensus shingle instead.
    anchor_to_cluster = majority_shingles.groupBy(F.col("shingle").alias("anchor")).agg(
        F.max("crowd").alias("crowd")
    )
    consensus = majority_shingles.groupBy("crowd").agg(
        F.collect_list("shingle").alias("consensus")
    )
    candidates = lookup(
        lookup(ordered_sets, anchor_to_cluster, ["anchor"], "inner"),
        consensus,
        ["crowd"],
        "inner",
    )
    consensus_size, overlap = (
        F.size(column).cast("long")
        for column in ("consensus", F.array_intersect("shingles", "consensus"))
    )
    deviation = min_jaccard.denominator * (
        consensus_size - overlap
    ) + min_jaccard.numerator * (F.col("size") - overlap)
    return count_clique_links(
        candidates.filter(
            2 * deviation
            <= (min_jaccard.denominator - min_jaccard.numerator) * consensus_size
        )
    )


def _build_families(
    ordered_sets: DataFrame, min_jaccard: Fraction, max_members: int
) -> DataFrame:
    sort_keys = ["clique", "anchor", "size", "id"]
    partitioned = ordered_sets.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        partitioned,
        lambda batches: form_families(batches, min_jaccard, max_members),
        FAMILY_SCHEMA,
    )


def _find_candidate_pairs(families: DataFrame, part_rows: int) -> DataFrame:
    """Return the pairs of distinct families that the inverted index cannot rule out."""
    entries = families.select(
        "family", "clique", F.inline(F.arrays_zip(*INDEX_ENTRY_COLUMNS))
    )
    tiled = assign_tiles(entries, ["shingle"], "family", part_rows)
    return map_tiles(
        tiled, ["shingle"], scan_lists, "left bigint, right bigint"
    ).distinct()


def _with_family_members(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Join each pair to both families' members, and add a self-pair for each multi-member family outside a clique."""
    members = families.select(
        "family", "clique", F.struct(*MEMBER_COLUMNS).alias("members")
    )
    for side in ("left", "right"):
        joined = pairs.join(members, F.col(side) == F.col("family"))
        pairs = joined.withColumn(side, F.col("members")).select("left", "right")
    return pairs.union(
        members.filter("size(members.ids) > 1 AND clique IS NULL").select(
            "members", "members"
        )
    )


def _can_reach_threshold(shared_count: Column, min_jaccard: Fraction) -> Column:
    """Check whether a set with ``shared_count`` shared shingles could reach the threshold."""
    return min_jaccard.denominator * shared_count >= min_jaccard.numerator * F.col(
        "size"
    )
