"""Spatial interpolation and clustering of energy potential."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.analytics.series import find_low_spells
from meteolake.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from meteolake.operators.components import with_component
from meteolake.operators.joins import SALT_COLUMN, lookup, salt_hot_keys
from meteolake.operators.observations import MEAN_POTENTIAL, daily_means_with_position
from meteolake.operators.places import MATCH_RADIUS_KM
from meteolake.operators.proximity import cube_id, cube_offsets
from meteolake.sources.scratch import materialize


def potential_map(
    readings: DataFrame, radius_km: float = MATCH_RADIUS_KM, points_per_degree: int = 4
) -> DataFrame:
    """Interpolate mean potential onto a regular grid by inverse squared distance weighting within ``radius_km``.

    Each place is exploded to the grid points in its radius, which avoids building the full grid and joining to it.
    """
    places = (
        daily_means_with_position(readings)
        .filter(F.col(c.LATITUDE).isNotNull())
        .groupBy(*c.PLACE, *c.POSITION)
        .agg(F.avg(MEAN_POTENTIAL).alias(MEAN_POTENTIAL))
    )
    latitude, longitude = map(F.col, c.POSITION)
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_index_limit = 90 * points_per_degree
    lon_index_limit = 180 * points_per_degree
    lat_indices = F.sequence(
        F.greatest(
            F.floor((latitude - math.degrees(angular_radius)) * points_per_degree),
            F.lit(-lat_index_limit),
        ),
        F.least(
            F.floor((latitude + math.degrees(angular_radius)) * points_per_degree),
            F.lit(lat_index_limit),
        ),
    )
    # A circle spans more degrees of longitude towards a pole, and all of them once it covers the pole.
    sin_half_width = math.sin(angular_radius) / F.cos(F.radians(latitude))
    half_width = F.when(
        sin_half_width < 1, F.degrees(F.asin(sin_half_width))
    ).otherwise(180)
    west, east = (
        F.floor((longitude + sign * half_width) * points_per_degree) for sign in (-1, 1)
    )
    lon_indices = F.sequence(west, F.least(east, west + 2 * lon_index_limit - 1))

    wrapped_lon_index = (
        F.pmod(F.col("column") + lon_index_limit, F.lit(2 * lon_index_limit))
        - lon_index_limit
    )
    weight = F.greatest("distance", F.lit(1.0)) ** -2
    return (
        places.withColumn("row", F.explode(lat_indices))
        .withColumn("column", F.explode(lon_indices))
        .withColumns(
            {
                "grid_lat": F.col("row") / points_per_degree,
                "grid_lon": wrapped_lon_index / points_per_degree,
            }
        )
        .withColumn(
            "distance",
            distance_km(latitude, longitude, F.col("grid_lat"), F.col("grid_lon")),
        )
        .filter(F.col("distance") <= radius_km)
        .groupBy("grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("places"),
            F.min("distance").alias("nearest_km"),
            (F.sum(weight * F.col(MEAN_POTENTIAL)) / F.sum(weight)).alias("potential"),
        )
    )


def low_potential_events(
    readings: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Cluster low-potential days into regional events using connected components.

    Days are connected if they are consecutive at one place, or share a date at places within ``radius_km``.
    An event is identified by its first day and the place that sorts first on that day.
    """
    spells = find_low_spells(
        daily_means_with_position(readings), min_days=1, keep=c.POSITION
    )
    # Materialize the non-deterministic ids so they stay stable across task retries.
    spells = materialize(
        spells.withColumn("spell", F.monotonically_increasing_id()), "spells"
    )
    events = (
        with_component(spells, "spell", _build_spell_edges(spells, radius_km))
        .groupBy("component")
        .agg(
            F.min(F.struct(F.col("spell_start").alias("first_day"), *c.PLACE)).alias(
                "origin"
            ),
            F.max("spell_end").alias("last_day"),
            F.count_distinct(*c.PLACE).alias("places"),
            F.sum("spell_days").alias("place_days"),
        )
    )
    return events.select("origin.*", "last_day", "places", "place_days")


def _build_spell_edges(spells: DataFrame, radius_km: float) -> DataFrame:
    """Build enough edges to connect spells that share a day within ``radius_km``, without enumerating all pairs.

    Cubes are sized so that all places in one are within the radius, so one spell (the hub) represents each cube and
    day. Two occupied cubes are linked directly if their hubs are within the radius. For the remaining cube pairs,
    members in range of the other cube's bounding box are compared by a semi join that stops at the first match.
    """
    cube_side_km = (
        2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2) / math.sqrt(3)
    )
    members = spells.filter(F.col(c.LATITUDE).isNotNull()).select(
        "spell",
        *c.POSITION,
        cube_id(c.POSITION, cube_side_km).alias("cube"),
        F.explode(
            F.sequence(F.unix_date("spell_start"), F.unix_date("spell_end"))
        ).alias("day"),
    )
    coords = cartesian_km(*map(F.col, c.POSITION))
    cubes = members.groupBy("cube", "day").agg(
        F.min(F.struct("spell", *c.POSITION)).alias("hub"),
        F.struct(
            F.array(*map(F.min, coords)).alias("low"),
            F.array(*map(F.max, coords)).alias("high"),
        ).alias("box"),
        F.count("*").alias("members"),
    )
    cubes = materialize(cubes, "cubes")
    intra_cube_edges = lookup(
        members, cubes, ["cube", "day"], counted="members"
    ).select("spell", "hub.spell")

    # Neighbours are at most two cubes apart. Edges are undirected, so only positive offsets are needed.
    forward_offset = F.explode(
        F.lit([offset for offset in cube_offsets(range(-2, 3)) if offset > 0])
    )
    occupied = cubes.select("cube").distinct()
    adjacent = occupied.withColumn("step", forward_offset).select(
        "cube", (F.col("cube") + F.col("step")).alias("other_cube")
    )
    adjacent = adjacent.join(occupied.toDF("other_cube"), "other_cube", "left_semi")
    other_cubes = cubes.drop("members").toDF(
        "other_cube", "day", "other_hub", "other_box"
    )
    hubs_in_range = (
        distance_km(
            *(F.col(hub)[axis] for hub in ("hub", "other_hub") for axis in c.POSITION)
        )
        <= radius_km
    )
    pairs = (
        cubes.join(adjacent, "cube")
        .join(other_cubes, ["other_cube", "day"])
        .withColumn("is_linked", hubs_in_range)
    )
    pairs = materialize(
        pairs.filter(
            _squared_box_distance(F.col("box"), F.col("other_box")) <= radius_km**2
        ),
        "cube-pairs",
    )

    def find_candidates(cube_column: str, box_column: str) -> DataFrame:
        unlinked = pairs.filter("NOT is_linked").select(
            F.struct("cube", "other_cube", "day").alias("pair"),
            F.col(cube_column).alias("cube"),
            "day",
            box_column,
            "other_hub",
        )
        point_box = F.struct(
            F.array(*coords).alias("low"), F.array(*coords).alias("high")
        )
        return lookup(members, unlinked, ["cube", "day"], "inner").filter(
            _squared_box_distance(point_box, F.col(box_column)) <= radius_km**2
        )

    targets = (
        find_candidates("other_cube", "box")
        .select("pair", *c.POSITION)
        .distinct()
        .toDF("pair", "other_lat", "other_lon")
    )
    probes, targets = salt_hot_keys(
        materialize(find_candidates("cube", "other_box"), "probes"), targets, ["pair"]
    )
    targets = targets.withColumnsRenamed(
        {"pair": "other_pair", SALT_COLUMN: "other_salt"}
    )
    is_in_range = (
        distance_km(*map(F.col, (*c.POSITION, "other_lat", "other_lon"))) <= radius_km
    )
    join_conditions = [
        F.col("pair") == F.col("other_pair"),
        F.col(SALT_COLUMN) == F.col("other_salt"),
        is_in_range,
    ]
    boundary_edges = probes.join(targets, join_conditions, "left_semi").select(
        "spell", "other_hub.spell"
    )
    return intra_cube_edges.union(
        pairs.filter("is_linked").select("hub.spell", "other_hub.spell")
    ).union(boundary_edges)


def _squared_box_distance(box: Column, other_box: Column) -> Column:
    def axis_gap(axis: int) -> Column:
        return F.greatest(
            box["low"][axis] - other_box["high"][axis],
            other_box["low"][axis] - box["high"][axis],
            F.lit(0.0),
        )

    return sum(axis_gap(axis) ** 2 for axis in range(3))
