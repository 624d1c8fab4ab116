"""Build near-duplicate groups from pairwise comparisons without materializing a row per linked pair.

Rows with the same ``content`` are exact duplicates, represented by a single node with their minimum id.
Tasks compare blocks of nodes and emit link counts: each node's number of links in that comparison and a connected
representative (``leader``). A fully connected block therefore produces one row per node rather than per pair.

A clique is a cluster of nodes so close to a common centre that every pair must link, so those pairs are not compared.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.frames import stored
from meteolake.llm.tasks import Batches
from meteolake.operators.components import with_component
from meteolake.operators.joins import lookup

LINK_COUNTS_SCHEMA = "id bigint, links bigint, leader bigint"

_LINK_COUNTS_PER_BATCH = 2**16
_NO_REPRESENTATIVE = np.iinfo(np.int64).max


class Nodes(NamedTuple):
    """A block of node ids and the number of rows each node represents."""

    ids: np.ndarray
    copies: np.ndarray


def count_links(comparisons: Iterable[tuple[Nodes, Nodes, np.ndarray]]) -> Batches:
    """Yield batches of link counts. Each comparison is two node blocks and an adjacency matrix marking each link once."""
    buffer, buffered_rows = [], 0
    for left, right, linked in comparisons:
        if linked.any():
            buffer.append(_count_block_links(left, right, linked))
            buffered_rows += buffer[-1].shape[1]
        if buffered_rows >= _LINK_COUNTS_PER_BATCH:
            yield pa.record_batch(
                list(np.hstack(buffer)), names=["id", "links", "leader"]
            )
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), names=["id", "links", "leader"])


def count_clique_links(members: DataFrame) -> DataFrame:
    """Return link counts for nodes with ``id`` and ``copies``, treating each ``crowd`` group as fully connected."""
    members = stored(members.select("id", "copies", "crowd"), "cliques")
    totals = members.groupBy("crowd").agg(
        F.count("*").alias("nodes"),
        F.sum("copies").alias("rows"),
        F.min("id").alias("leader"),
    )
    links = (F.col("rows") - F.col("copies")).alias("links")
    return lookup(members, totals, ["crowd"], counted="nodes").select(
        "id", links, "leader"
    )


def empty_link_counts(nodes: DataFrame) -> DataFrame:
    """Return an empty DataFrame of link counts, which Spark optimizes out of the query plan."""
    return nodes.select("id", "id", "id").toDF("id", "links", "leader").limit(0)


def with_clique(nodes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add ``clique``: each node's ``leader`` from ``count_clique_links``, or null if it is not in a clique."""
    return nodes.join(
        cliques.select("id", F.col("leader").alias("clique")), "id", "left"
    )


def with_components(
    rows: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``id`` and ``content`` columns.

    ``nodes`` holds each node's ``id``, ``content`` and number of ``copies``. Exact duplicates link to each other,
    and a row with no matching node has no links. Each connected component is labelled by its minimum id, which is kept.
    """
    link_counts = stored(link_counts, "tallies")
    linked_nodes = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
    linked_nodes = stored(
        with_component(linked_nodes, "id", link_counts.select("id", "leader")), "linked"
    )
    # Spark can split skewed partitions when joining materialized tables, but not when joining aggregates directly.
    min_ids = stored(
        linked_nodes.groupBy("component").agg(F.min("id").alias("smallest")),
        "components",
    )
    groups = nodes.join(linked_nodes.join(min_ids, "component"), "id", "left").select(
        "content",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
    )
    joined = rows.join(
        stored(groups.filter("n_links > 0"), "groups"), "content", "left"
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return joined.withColumns(singleton_defaults).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )


def _count_block_links(left: Nodes, right: Nodes, linked: np.ndarray) -> np.ndarray:
    left_labels, right_labels = left.ids, right.ids
    while True:
        left_labels = np.minimum(
            left_labels, np.where(linked, right_labels, _NO_REPRESENTATIVE).min(axis=1)
        )
        propagated_labels = np.where(
            linked, left_labels[:, None], _NO_REPRESENTATIVE
        ).min(axis=0)
        if (propagated_labels >= right_labels).all():
            break
        right_labels = np.minimum(right_labels, propagated_labels)
    sides = (
        [left.ids, linked @ right.copies, left_labels],
        [right.ids, left.copies @ linked, right_labels],
    )
    link_counts = np.hstack(sides)
    return link_counts[:, link_counts[1] > 0]
