"""Near-duplicate detection for embeddings, using p-stable LSH and exact cosine similarity.

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable distributions"
(SoCG 2004). Each unit vector is projected onto Gaussian directions, and each projection is quantized into cells. A
bucket in a hash table is one combination of cells, and only vectors that share a bucket in some table are compared.

Most bucket collisions are false positives, so the tables store only a sketch of each vector: the signs of 64 more
projections. The full vector is fetched only when its bucket contains another vector with a similar sketch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise
from math import acos, ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.arrays import (
    from_list_array,
    row_indices,
    to_list_array,
    to_struct_array,
)
from meteolake.llm.frames import sift, stored, with_struct_fields
from meteolake.llm.links import (
    LINK_COUNTS_SCHEMA,
    Nodes,
    count_clique_links,
    empty_link_counts,
    count_links,
    with_clique,
    with_components,
)
from meteolake.llm.tasks import Batches, apply_arrow_udf
from meteolake.llm.tiles import PART_ROWS, assign_tiles, map_tiles
from meteolake.llm.words import HASH_MULTIPLIER
from meteolake.operators.joins import lookup

# Cell width as a multiple of the Euclidean distance at the similarity threshold.
_CELL_WIDTH_FACTOR = 7.5
_PROJECTION_COUNTS = range(12, 25)
# Projections are added until roughly this many unrelated vectors share a bucket.
_FALSE_POSITIVES_PER_BUCKET = 16
_VECTORS_PER_BATCH = 1024
# With this many tables, a dense cluster is likely to fall entirely within one bucket in at least one of them.
_CLIQUE_DETECTION_TABLES = 8
# Tables shuffled per batch. This bounds shuffle disk usage regardless of the total number of tables.
_TABLES_PER_BATCH = 16
_SKETCH_BITS = 64
# Fraction of the false negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_MISS_RATE = 0.01

_TILE_ASSIGNMENT_COLUMNS = ("id", "clique", "bucket", "table", "low", "high", "part")


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: table count, projections per table, cell width and maximum Hamming distance between sketches."""

    tables: int
    projections: int
    width: float
    differing_bits: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "Hashing":
        """Choose enough projections to keep buckets small and enough tables to reach ``recall`` at the threshold."""
        distance = max(sqrt(2 - 2 * threshold), 1e-3)
        width = _CELL_WIDTH_FACTOR * distance
        required_projections = log(
            _FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1)
        ) / log(_collision_probability(sqrt(2), width))
        projections = min(
            max(ceil(required_projections), _PROJECTION_COUNTS[0]),
            _PROJECTION_COUNTS[-1],
        )
        same_bucket_prob = _collision_probability(distance, width) ** projections
        tables = ceil(
            log((1 - recall) * (1 - _SKETCH_MISS_RATE)) / log(1 - same_bucket_prob)
        )
        return cls(
            tables,
            projections,
            width,
            _max_hamming_distance(threshold, (1 - recall) * _SKETCH_MISS_RATE),
            seed,
        )

    def hash(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's ``buckets`` (one per table) and ``sketch``."""
        values, bounds = from_list_array(vectors)
        buckets = np.zeros((len(vectors), self.tables), np.int64)
        sketches = np.zeros(len(vectors), np.int64)
        dims = np.diff(bounds)
        for dim in np.unique(dims):
            rng = np.random.RandomState(self.seed)
            total_projections = self.tables * self.projections
            directions = rng.standard_normal((dim, total_projections)) / self.width
            shifts = rng.random_sample(total_projections)
            multipliers = rng.randint(2**63, size=total_projections, dtype=np.int64)
            hyperplanes = rng.standard_normal((dim, _SKETCH_BITS))
            same_dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                same_dim_rows, ceil(len(same_dim_rows) / _VECTORS_PER_BATCH)
            ):
                matrix, norms = _rescale_vectors(
                    values[bounds[rows, None] + np.arange(dim)]
                )
                cells = np.floor(matrix / norms[:, None] @ directions + shifts).astype(
                    np.int64
                )
                buckets[rows] = (
                    (cells * multipliers)
                    .reshape(len(rows), self.tables, -1)
                    .sum(axis=2)
                )
                sketches[rows] = np.packbits(matrix @ hyperplanes > 0).view(np.int64)
        return to_struct_array(
            buckets=to_list_array(
                buckets.ravel(), self.tables * np.arange(len(vectors) + 1)
            ),
            sketch=sketches,
        )


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    label_column: str | None = None,
    seed: int = 0,
    part_rows: int = PART_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept`` flag.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``threshold``. There are no
    false positives. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. If ``label_column`` is set, only vectors with the same label are compared.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are counted individually,
    link to each other and are kept or dropped together; distinct vectors must have distinct ids. Other columns
    are ignored, and empty input produces empty output.

    Identical vectors are deduplicated before comparison. In buckets larger than ``part_rows``, vectors near the
    centroid are linked without pairwise comparison, and the remaining pairs are split across tasks. Buckets are
    never truncated.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    row_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        )
    )
    content_hash = F.when(row_id.isNotNull() & label.isNotNull() & is_valid, digest)
    rows = embeddings.select(
        row_id.alias("id"),
        content_hash.alias("content"),
        label.alias("label"),
        vector.alias("vector"),
    )
    nodes = rows.dropna().groupBy("content", "label", "vector")
    nodes = stored(
        nodes.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )

    hashing = Hashing.tuned(nodes.count(), threshold, recall, seed)
    hashes = apply_arrow_udf(
        hashing.hash, "buckets array<bigint>, sketch bigint", "vector"
    )
    hashed = stored(
        with_struct_fields(
            nodes.drop("content").withColumn("size", F.size("vector")), hashes
        ),
        "hashed",
    )
    cliques = _find_cliques(hashed, threshold, part_rows)
    assignments = _candidate_tile_assignments(
        with_clique(hashed, cliques), hashing, part_rows
    )
    candidates, _ = sift(hashed, assignments, "id")
    tiled = assignments.join(candidates, "id").withColumn(
        "earlier", F.slice("buckets", 1, F.col("table").cast("int"))
    )
    link_counts = map_tiles(
        tiled.drop("buckets", "sketch"),
        ["bucket", "table", "label", "size"],
        lambda tiles, bounds: count_links(_compare_tiles(tiles, bounds, threshold)),
        LINK_COUNTS_SCHEMA,
    )
    grouped = with_components(rows, nodes, link_counts.union(cliques))
    return grouped.select(
        F.col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _explode_buckets(
    hashed: DataFrame, first_table: int, num_tables: int, *extra_columns: str
) -> DataFrame:
    """Explode to one row per vector and table, hashing the table, label and dimension into ``bucket`` (may collide)."""
    exploded = hashed.select(
        "*", F.posexplode(F.slice("buckets", first_table + 1, num_tables))
    )
    table = (first_table + F.col("pos")).cast("long")
    bucket = F.xxhash64("col", table, "label", "size")
    return exploded.select(
        "id", bucket.alias("bucket"), table.alias("table"), *extra_columns
    )


def _candidate_tile_assignments(
    hashed: DataFrame, hashing: Hashing, part_rows: int
) -> DataFrame:
    """Assign vectors to the tiles where they have a candidate match, skipping candidate sets seen in an earlier table."""
    sketch_filter = partial(_filter_by_sketch, differing_bits=hashing.differing_bits)
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_TILE_ASSIGNMENT_COLUMNS, "least_id", "id_digest")
    )
    candidate_batches = []
    for first_table in range(0, hashing.tables, _TABLES_PER_BATCH):
        members = _explode_buckets(
            hashed, first_table, _TABLES_PER_BATCH, "clique", "sketch"
        )
        tiled = assign_tiles(members, ["bucket"], "id", part_rows)
        candidate_batches.append(
            stored(map_tiles(tiled, ["bucket"], sketch_filter, schema), "screened")
        )
    earliest_table = F.min("table").over(Window.partitionBy("least_id", "id_digest"))
    assignments = reduce(DataFrame.union, candidate_batches).withColumn(
        "is_first", F.col("table") == earliest_table
    )
    return stored(
        assignments.filter("is_first").select(*_TILE_ASSIGNMENT_COLUMNS), "places"
    )


def _filter_by_sketch(
    tiles: pa.RecordBatch, bounds: np.ndarray, differing_bits: int
) -> Batches:
    """Yield rows whose sketch is close to a candidate's, with the minimum and a digest of each tile's retained ids."""
    ids, sketch, clique, part, low, high = (
        tiles[name].to_numpy()
        for name in ("id", "sketch", "clique", "part", "low", "high")
    )
    tile = row_indices(np.diff(bounds))
    active_rows = np.arange(len(tiles))
    has_match = np.zeros(len(tiles), bool)
    # Most tiles are tiny, so vectorize across tiles: compare every row with the row `offset` positions after it.
    for offset in range(1, np.diff(bounds).max()):
        active_rows = active_rows[active_rows + offset < bounds[tile[active_rows] + 1]]
        left = active_rows[
            np.bitwise_count(
                (sketch[active_rows] ^ sketch[active_rows + offset]).view(np.uint64)
            )
            <= differing_bits
        ]
        right = left + offset
        is_candidate = ((low[left] == high[left]) | (part[left] != part[right])) & (
            clique[left] != clique[right]
        )
        has_match[left[is_candidate]] = has_match[right[is_candidate]] = True
    if has_match.any():
        _, starts, group = np.unique(
            tile[has_match], return_index=True, return_inverse=True
        )
        id_hashes = (ids[has_match].view(np.uint64) + HASH_MULTIPLIER) * HASH_MULTIPLIER
        digest = np.add.reduceat(
            (id_hashes ^ id_hashes >> 29) * HASH_MULTIPLIER, starts
        ).view(np.int64)
        min_ids = np.minimum.reduceat(ids[has_match], starts)
        assignments = {
            name: tiles[name].to_numpy()[has_match] for name in _TILE_ASSIGNMENT_COLUMNS
        }
        yield pa.record_batch(
            {**assignments, "least_id": min_ids[group], "id_digest": digest[group]}
        )


def _find_cliques(hashed: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Return link counts for vectors within half the threshold angle of their largest oversized bucket's centroid."""
    members = _explode_buckets(hashed, 0, _CLIQUE_DETECTION_TABLES, "label", "size")
    large_buckets = stored(
        members.groupBy("bucket").count().filter(F.col("count") > crowded), "crowds"
    )
    if large_buckets.isEmpty():
        return empty_link_counts(hashed)
    assignments = lookup(
        members, large_buckets, ["bucket"], "inner", counted="count"
    ).groupBy("id")
    assignments = assignments.agg(
        F.max(F.struct("count", "bucket", "label", "size")).alias("crowd")
    )
    unit_vectors = hashed.join(assignments, "id").select(
        "id", "copies", "crowd", _l2_normalize(F.col("vector")).alias("unit")
    )
    unit_vectors = stored(unit_vectors, "units")
    sums = (
        unit_vectors.select("crowd", F.posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("crowd").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    products = F.zip_with("unit", "centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    with_centroids = lookup(
        unit_vectors,
        centroids.withColumn("centre", _l2_normalize(F.col("centre"))),
        ["crowd"],
    )
    return count_clique_links(
        with_centroids.filter(cosine > sqrt((1 + threshold) / 2) + 1e-9)
    )


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return F.transform(vector, lambda value: F.try_divide(value, norm))

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x), divide_by_norm
    )


def _compare_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Iterator[tuple[Nodes, Nodes, np.ndarray]]:
    """Yield the links in each tile, counting a pair only in the first table where it shares a bucket."""
    names = ("id", "copies", "clique", "part", "low", "high")
    ids, copies, clique, part, low, high = (tiles[name].to_numpy() for name in names)
    (values, value_bounds), (buckets, bucket_bounds) = from_list_array(
        tiles["vector"]
    ), from_list_array(tiles["earlier"])
    for start, stop in pairwise(bounds.tolist()):
        vectors, norms = _rescale_vectors(
            values[value_bounds[start] : value_bounds[stop]].reshape(stop - start, -1)
        )
        is_diagonal = low[start] == high[start]
        split = part[start:stop].searchsorted(high[start])
        left, right = slice(None if is_diagonal else split), slice(split, None)
        linked = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        linked &= clique[start:stop][left, None] != clique[start:stop][right]
        if is_diagonal:
            linked = np.triu(linked, 1)
        if linked.any():
            earlier_buckets = (
                buckets[bucket_bounds[start] : bucket_bounds[stop]]
                .reshape(stop - start, -1)
                .T
            )
            linked &= (
                earlier_buckets[:, left, None] != earlier_buckets[:, None, right]
            ).all(axis=0)
            yield *(
                Nodes(ids[start:stop][side], copies[start:stop][side])
                for side in (left, right)
            ), linked


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their L2 norms, scaled exactly by powers of two to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _collision_probability(distance: float, width: float) -> float:
    ratio = width / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def _max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the Hamming distance that two sketches at this cosine exceed with probability at most ``miss_rate``."""
    flip_prob = acos(cosine) / pi
    probs = (
        comb(_SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS, 0, -1)
    )
    return max(1, sum(tail > miss_rate for tail in accumulate(probs)))
