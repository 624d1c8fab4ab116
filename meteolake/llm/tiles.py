"""Tiled pairwise comparison within buckets, with bounded task size.

A large bucket is hash-partitioned into parts, and each pair of parts forms a tile. Each pair of members is
compared in exactly one tile, and tiles are distributed across the cluster, so bucket sizes need no cap. Pairs
within a bucket's largest clique are skipped because their edges are already known, so that clique generates
no internal comparisons regardless of its size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.frames import stored
from meteolake.llm.tasks import Batches, map_batches

PART_ROWS = 512


def assign_tiles(
    df: DataFrame,
    bucket_keys: Sequence[str],
    id_column: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return one row per bucket member and assigned tile, dropping singleton buckets.

    Adds ``low`` and ``high``, the tile's two parts, and ``part``, the member's own part. When ``low`` and
    ``high`` differ, only members of different parts should be compared. Members of the same ``clique`` should
    not be compared; a null ``clique`` defaults to the member's id. ``df`` is scanned more than once.
    """
    clique_sizes = (
        df.filter(F.isnotnull("clique")).groupBy(*bucket_keys, "clique").count()
    )
    largest_cliques = clique_sizes.groupBy(*bucket_keys).agg(
        F.max(F.struct("count", "clique")).alias("largest")
    )
    largest_clique_size = F.coalesce("largest.count", F.lit(0))
    bucket_sizes = (
        df.groupBy(*bucket_keys)
        .count()
        .filter("count > 1")
        .join(largest_cliques, list(bucket_keys), "left")
    )
    part_counts = bucket_sizes.filter(F.col("count") > largest_clique_size).select(
        *bucket_keys,
        F.col("largest.clique").alias("largest"),
        F.ceil((F.col("count") - largest_clique_size) / part_rows).alias("loose_parts"),
        F.ceil(largest_clique_size / part_rows).alias("clique_parts"),
    )
    is_in_largest = F.col("clique") == F.col("largest")
    n_loose = F.col("loose_parts")
    id_hash = F.xxhash64(id_column)
    part = F.when(is_in_largest, n_loose + F.pmod(id_hash, "clique_parts")).otherwise(
        F.pmod(id_hash, n_loose)
    )
    n_tiles = F.when(is_in_largest, n_loose).otherwise(n_loose + F.col("clique_parts"))
    # Materialize the part counts: Spark only splits skewed join keys when neither side is an aggregate.
    return (
        df.join(stored(part_counts, "buckets"), list(bucket_keys))
        .select(
            *df.columns,
            part.alias("part"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .withColumn("clique", F.coalesce("clique", id_column))
        .drop("other")
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles and their row offsets. Rows within a tile are sorted by ``part``."""
    tile_keys = [*bucket_keys, "low", "high"]

    def process_tiles(batches: Batches) -> Batches:
        for batch, offsets in _iter_complete_groups(batches, tile_keys):
            yield from func(batch, offsets)

    return map_batches(
        tiled_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "part"),
        process_tiles,
        schema,
    )


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        group_starts = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        if group_starts[-1]:
            yield rows[: group_starts[-1]], group_starts
        pending_rows = rows[group_starts[-1] :]
    if pending_rows:
        yield pending_rows, np.array([0, len(pending_rows)])
