"""Spatial joins by distance on the Earth's surface.

Positions are indexed on a 3D grid of cubes and compared only within adjacent cubes, which turns each
spatial join into an equi-join. In dense areas, positions are aggregated by cube to avoid generating
every pair. All results are exact. All input positions must be valid.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.geo import chord_to_arc_km, cartesian_km, distance_km
from meteolake.operators.joins import lookup
from meteolake.session import shuffle_partitions
from meteolake.sources.scratch import materialize

DISTANCE = "distance_km"

# Latitude and longitude column names.
Position = tuple[str, str]

# The column that identifies a group of positions within a neighbourhood.
GROUP = "neighbour_group"

# A cube with more positions than this is considered dense.
DENSE_CUBE_THRESHOLD = 100

_OTHER_POSITION: Position = ("_other_lat", "_other_lon")
_CUBES_PER_AXIS = 2**21
_MIN_SIDE_KM = 0.01
_REFINEMENT_FACTOR = 4
# Groups up to this size are checked position by position instead of being subdivided.
_SMALL_GROUP_SIZE = 8
_METRE_KM = 0.001


def cube_id(at: Position, side_km: float, shift_km: float = 0.0) -> Column:
    """Return the ID of the cube containing a position after shifting it by ``shift_km`` along each axis."""
    x, y, z = (
        F.floor((axis + shift_km) / side_km) for axis in cartesian_km(*map(F.col, at))
    )
    return _encode_cube_id(x, y, z)


def cube_offsets(steps: Sequence[int]) -> list[int]:
    """Return the cube ID offsets for every combination of ``steps`` along the three axes."""
    return [_encode_cube_id(*step) for step in product(steps, repeat=3)]


def join_within_distance(
    centres: DataFrame,
    centre_cols: Position,
    others: DataFrame,
    other_cols: Position,
    km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each centre to the rows of ``others`` within ``km`` that match on ``on``, adding ``DISTANCE``.

    The two DataFrames must not share any column names other than the join keys.
    """
    # A sphere spans at most two cubes per axis when the cube side equals its diameter.
    side_km = max(2 * km, _MIN_SIDE_KM)
    corners = centres.select(
        "*", cube_id(centre_cols, side_km, -side_km / 2).alias("_corner")
    )
    with_offsets = corners.withColumn("_step", F.explode(F.lit(cube_offsets([0, 1]))))
    centre_cubes = with_offsets.select(
        *centres.columns, (F.col("_corner") + F.col("_step")).alias("_cube")
    )
    pairs = _expand_cubes(
        centre_cubes,
        centre_cols,
        others.withColumn("_cube", cube_id(other_cols, side_km)),
        other_cols,
        on,
    )
    return pairs.filter(F.col(DISTANCE) <= km)


def join_nearest(
    centres: DataFrame,
    centre_cols: Position,
    candidates: DataFrame,
    candidate_cols: Position,
    km: float,
    ties: Sequence[Column | str],
    crowded: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Join each distinct centre position to its nearest candidate within ``km``, if any, adding ``DISTANCE``.

    Distances are compared in whole metres, with ties broken by ``ties`` in ascending order.
    """
    centres = centres.select(*centre_cols).distinct()
    candidates = materialize(candidates, "candidates")
    if _has_dense_cube(candidates, candidate_cols, 2 * km, crowded):
        pairs = _prune_candidates(
            centres, centre_cols, candidates, candidate_cols, km, crowded
        )
    else:
        pairs = join_within_distance(
            centres, centre_cols, candidates, candidate_cols, km + _METRE_KM
        )
    distance_m = F.floor(F.col(DISTANCE) * 1000 + 0.5)
    best_match = F.min_by(
        F.struct(*candidates.columns, DISTANCE), F.struct(distance_m, *ties)
    )
    nearest = (
        pairs.filter(distance_m <= round(km * 1000))
        .groupBy(*centre_cols)
        .agg(best_match.alias("_best"))
    )
    return nearest.select(*centre_cols, "_best.*")


class Neighbourhoods:
    """Spatial index of the ``others`` within ``km`` of each centre that match on ``on``, without listing all pairs.

    ``others`` are grouped into a hierarchy of nested cubes, down to single positions. A centre's neighbourhood
    consists of the largest groups entirely within the radius; only groups on the boundary are subdivided. A compact
    cluster is therefore one group, while in a spread-out cluster a centre's group count is roughly the square root
    of its neighbour count. Per-group aggregates can be reused by every centre whose neighbourhood includes the group.
    """

    def __init__(
        self,
        centres: DataFrame,
        others: DataFrame,
        at: Position,
        km: float,
        on: Sequence[str] = (),
    ):
        self._keys = [*on, *at]
        side_km = max(km, _MIN_SIDE_KM)
        members = _build_group_hierarchy(
            others.select(*self._keys).distinct().toDF(*on, *_OTHER_POSITION), side_km
        )
        self._reached = _find_groups_within_radius(
            centres.select(*self._keys).distinct(), at, members, km, side_km, on
        )
        matched_members = lookup(
            members,
            self._reached.select(*on, GROUP).distinct(),
            [*on, GROUP],
            "left_semi",
        )
        self._members = matched_members.select(*on, *_OTHER_POSITION, GROUP).toDF(
            *self._keys, GROUP
        )

    def reaching(self, centres: DataFrame) -> DataFrame:
        """Join each centre to every ``GROUP`` in its neighbourhood. Each neighbour is in exactly one of them."""
        return lookup(centres, self._reached, self._keys, "inner")

    def grouped(self, others: DataFrame) -> DataFrame:
        """Join each row of ``others`` to every ``GROUP`` that contains it and is part of some neighbourhood."""
        return lookup(others, self._members, self._keys, "inner")


def _build_group_hierarchy(positions: DataFrame, side_km: float) -> DataFrame:
    """Map each position to its ``GROUP`` at every level, halving the cube side down to the leaf group ``_itself``."""
    cube_ids = []
    while side_km >= _MIN_SIDE_KM:
        cube_ids.append(cube_id(_OTHER_POSITION, side_km))
        side_km /= 2
    paths = materialize(
        positions.withColumn(
            "_path", F.array(*cube_ids, F.monotonically_increasing_id())
        ),
        "positions",
    )

    def build_group_id(level: Column) -> Column:
        return F.struct(level.alias("level"), F.get("_path", level).alias("number"))

    level = F.col("_level")
    leaf_level = F.lit(len(cube_ids))
    levels = paths.withColumn("_level", F.explode(F.sequence(F.lit(0), leaf_level)))
    group_cols = {
        GROUP: build_group_id(level),
        "_parent": build_group_id(level - 1),
        "_itself": build_group_id(leaf_level),
    }
    return levels.withColumns(group_cols).drop("_path", "_level")


def _find_groups_within_radius(
    centres: DataFrame,
    at: Position,
    members: DataFrame,
    km: float,
    side_km: float,
    on: Sequence[str],
) -> DataFrame:
    """Pair each centre with the largest groups that lie entirely within ``km`` of it."""
    diagonal = F.sqrt(
        sum(
            (F.max(axis) - F.min(axis)) ** 2
            for axis in cartesian_km(*map(F.col, _OTHER_POSITION))
        )
    )
    groups = members.groupBy(*on, GROUP, F.col("_parent").alias("_cube")).agg(
        F.min(F.struct(*_OTHER_POSITION)).alias("_first"),
        F.when(F.count("*") > 1, chord_to_arc_km(diagonal) + _METRE_KM)
        .otherwise(0.0)
        .alias("_span"),
        F.count("*").alias("_size"),
    )
    groups = materialize(groups.select("*", "_first.*").drop("_first"), "groups")

    distance = F.col(DISTANCE)
    span = F.col("_span")
    level_dfs = []
    action = (
        F.when(distance + span <= km, "whole")
        .when(F.col("_size") <= _SMALL_GROUP_SIZE, "singly")
        .otherwise("split")
    )
    root_groups = groups.filter(f"{GROUP}.level = 0").drop("_cube")
    pairs = join_within_distance(
        centres,
        at,
        root_groups,
        _OTHER_POSITION,
        km + _cube_diagonal_bound_km(side_km),
        on,
    )

    def select_cubes(df: DataFrame, action_name: str) -> DataFrame:
        return df.filter(F.col("_verdict") == action_name).select(
            *on, *at, F.col(GROUP).alias("_cube")
        )

    while True:
        classified = pairs.filter(distance - span <= km).select(
            *on, *at, GROUP, action.alias("_verdict")
        )
        level_dfs.append(materialize(classified, "neighbourhoods"))
        if select_cubes(level_dfs[-1], "split").isEmpty():
            break
        pairs = _expand_cubes(
            select_cubes(level_dfs[-1], "split"),
            at,
            groups.filter(f"{GROUP}.level = {len(level_dfs)}"),
            _OTHER_POSITION,
            on,
        )
    all_levels = reduce(DataFrame.union, level_dfs)
    leaves = members.select(
        *on,
        *_OTHER_POSITION,
        F.col(GROUP).alias("_cube"),
        F.col("_itself").alias(GROUP),
    )
    leaf_matches = _expand_cubes(
        select_cubes(all_levels, "singly"), at, leaves, _OTHER_POSITION, on
    ).filter(distance <= km)
    return materialize(leaf_matches.select(*on, *at, GROUP), "neighbours").union(
        select_cubes(all_levels, "whole")
    )


def _prune_candidates(
    centres: DataFrame,
    centre_cols: Position,
    candidates: DataFrame,
    at: Position,
    km: float,
    crowded: int,
) -> DataFrame:
    """Pair each centre with a reduced candidate set that includes all within a metre of the minimum distance.

    Each cube is represented by one candidate. A cube is retained while another of its candidates could
    be nearer than the current best, and is subdivided until no cube is dense.
    """

    def get_representatives(**cube_sides: float) -> DataFrame:
        cubes = candidates.groupBy(
            *(cube_id(at, side_km).alias(name) for name, side_km in cube_sides.items())
        )
        return cubes.agg(F.min(F.struct(*at)).alias("_first")).select(
            *cube_sides, "_first.*"
        )

    def prune_cubes(pairs: DataFrame, side_km: float) -> DataFrame:
        min_distance = F.min(DISTANCE).over(Window.partitionBy(*centre_cols))
        within_bound = pairs.withColumn(
            "_behind", F.col(DISTANCE) - min_distance
        ).filter(F.col("_behind") <= _cube_diagonal_bound_km(side_km))
        return materialize(
            within_bound.select(*centre_cols, F.col("_part").alias("_cube")),
            "contenders",
        )

    side_km = max(km / _REFINEMENT_FACTOR, _MIN_SIDE_KM)
    candidate_cubes = prune_cubes(
        join_within_distance(
            centres,
            centre_cols,
            get_representatives(_part=side_km),
            at,
            km + _cube_diagonal_bound_km(side_km),
        ),
        side_km,
    )
    while side_km / _REFINEMENT_FACTOR >= _MIN_SIDE_KM and _has_dense_cube(
        candidates, at, side_km, crowded
    ):
        subcubes = get_representatives(
            _cube=side_km, _part=side_km / _REFINEMENT_FACTOR
        )
        side_km /= _REFINEMENT_FACTOR
        candidate_cubes = prune_cubes(
            _expand_cubes(candidate_cubes, centre_cols, subcubes, at), side_km
        )
    return _expand_cubes(
        candidate_cubes,
        centre_cols,
        candidates.withColumn("_cube", cube_id(at, side_km)),
        at,
    )


def _expand_cubes(
    centre_cubes: DataFrame,
    centre_cols: Position,
    cube_members: DataFrame,
    at: Position,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each centre to the members of its ``_cube`` and add the distance to each."""
    # The join fans out, so repartition first to spread the centres across all tasks.
    repartitioned = centre_cubes.repartition(
        shuffle_partitions(centre_cubes.sparkSession), *centre_cols
    )
    pairs = lookup(repartitioned, cube_members, [*on, "_cube"], "inner").drop("_cube")
    return pairs.withColumn(DISTANCE, distance_km(*map(F.col, (*centre_cols, *at))))


def _has_dense_cube(
    positions: DataFrame, at: Position, side_km: float, crowded: int
) -> bool:
    cube_counts = positions.groupBy(cube_id(at, max(side_km, _MIN_SIDE_KM))).count()
    return not cube_counts.filter(F.col("count") > crowded).isEmpty()


def _cube_diagonal_bound_km(side_km: float) -> float:
    """Return an upper bound on the distance between two positions in one cube, with over a metre of margin."""
    return 2 * side_km + _METRE_KM


def _encode_cube_id(x, y, z):
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z
