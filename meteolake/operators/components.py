"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
draws a new pseudo-random ordering and merges every node into the first locally reachable node in that
ordering, which removes at least a quarter of the nodes in expectation. The iteration count therefore
scales with the logarithm of the graph's size rather than with its diameter.
"""

from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.sources.scratch import materialize

# Number of Arrow batches that a task holds in memory at once: one million edges by default.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the connected component ID, to each row of ``nodes``.

    ``edges`` must have two bigint columns containing IDs from the column named by ``node``.
    """
    edges = materialize(_canonicalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while edge_count := edges.count():
        # Larger chunks connect more nodes locally, so fewer iterations are needed.
        coalesced_edges = edges.coalesce(ceil(edge_count / _EDGES_PER_TASK))
        mapping = materialize(
            _find_local_representatives(coalesced_edges, seed=len(mappings)), "leaders"
        )
        edges = materialize(
            _canonicalize_edges(
                _replace_with_representatives(
                    _replace_with_representatives(edges, "a", mapping), "b", mapping
                )
            ),
            "edges",
        )
        mappings.append(mapping)

    # Compose the mappings in reverse so that each join is bounded by the size of that iteration's mapping.
    while len(mappings) > 1:
        next_mapping = mappings.pop()
        mappings[-1] = _replace_with_representatives(
            mappings[-1], "leader", next_mapping
        )
    labelled_nodes = nodes.withColumn("component", F.col(node))
    return (
        _replace_with_representatives(labelled_nodes, "component", mappings[0])
        if mappings
        else labelled_nodes
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _replace_with_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node ID in ``column`` with its representative, leaving unmapped IDs unchanged."""
    joined = df.join(
        mapping.toDF("_node", "_leader"), F.col(column) == F.col("_node"), "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash that is reachable within any single chunk of edges."""

    def hash_node(node: str) -> Column:
        # For a fixed seed, hashing a bigint is a permutation, so the ordering has no ties.
        return F.xxhash64(F.lit(seed), node)

    def contract_chunks(batches):
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            _, indices, endpoints = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[indices]
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                roots = parent[endpoints]
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    hashed_edges = edges.select(
        "a", "b", hash_node("a").alias("order_a"), hash_node("b").alias("order_b")
    )
    candidates = hashed_edges.mapInArrow(contract_chunks, "node bigint, leader bigint")
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )
