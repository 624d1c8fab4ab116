"""Track the position history of places and match history sites to nearby places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.operators.joins import lookup
from meteolake.operators.normalize import current_readings, has_reading_key
from meteolake.operators.proximity import DISTANCE, Position, join_nearest
from meteolake.operators.ranking import get_latest_records, rank_within
from meteolake.operators.runs import collapse_runs
from meteolake.sources.scratch import materialize

# Positions within SITE_RADIUS_KM count as the same place; places within MATCH_RADIUS_KM have similar weather.
SITE_RADIUS_KM = 25.0
MATCH_RADIUS_KM = 50.0


def match_sites(
    history: DataFrame, readings: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Match each history site to the nearest known place within ``radius_km``, or nulls. Site names are ignored."""
    position = ("lat", "lon")
    sites = materialize(history.select("city_name", *position).distinct(), "sites")
    return lookup(
        sites, find_nearest_places(sites, position, readings, radius_km), position
    )


def with_country(
    df: DataFrame, readings: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Add the country of the nearest known place within ``radius_km``, or null. No row is dropped or duplicated."""
    countries = find_nearest_places(df, c.POSITION, readings, radius_km).select(
        *c.POSITION, c.COUNTRY
    )
    return lookup(df, countries, c.POSITION)


def find_nearest_places(
    df: DataFrame, position: Position, readings: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest reporting station's place and distance for each distinct position in ``df``.

    Ties are broken by highest reading count, then by place name in ascending order.
    """
    named = (F.col(c.CITY) != "") & (F.col(c.COUNTRY) != "")
    stations = (
        readings.filter(named & is_valid_position(*map(F.col, c.POSITION)))
        .groupBy(*c.PLACE, *c.POSITION)
        .count()
    )
    tie_breaker = F.struct((-F.col("count")).alias("rarity"), *c.PLACE)
    # Deduplicate by position before the search, since only the top-ranked place at each position can match.
    candidates = stations.groupBy(*c.POSITION).agg(F.min(tie_breaker).alias("place"))

    aliases = ("site_lat", "site_lon")
    sites = (
        df.filter(is_valid_position(*map(F.col, position)))
        .select(*position)
        .toDF(*aliases)
    )
    joined = join_nearest(
        sites, aliases, candidates, c.POSITION, radius_km, ties=["place", *c.POSITION]
    )
    return joined.select(
        *aliases, f"place.{c.CITY}", f"place.{c.COUNTRY}", DISTANCE
    ).toDF(*position, *c.PLACE, DISTANCE)


def build_place_versions(documents: DataFrame) -> DataFrame:
    """Build a numbered SCD Type 2 history of each place's region and coordinates by measurement time.

    Keeps the last-ingested document per place and timestamp. Reverting to earlier values creates a new version.
    """
    attributes = [c.REGION, *c.POSITION]
    order_by = ["landed_at", "doc_id"]
    df = (
        current_readings(documents, keep=order_by)
        .filter(
            has_reading_key()
            & F.col(c.REGION).isNotNull()
            & is_valid_position(*map(F.col, c.POSITION))
        )
        .select(*c.PLACE, c.MEASURED_AT, *attributes, *order_by)
    )
    runs = collapse_runs(
        get_latest_records(df, [*c.PLACE, c.MEASURED_AT], order_by),
        c.PLACE,
        c.MEASURED_AT,
        attributes,
    )
    versions = runs.select(
        *c.PLACE,
        *attributes,
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
    )
    numbered_versions = rank_within(versions, c.PLACE, {"version": ["valid_from"]})
    return numbered_versions.select(
        *c.PLACE, "version", *attributes, "valid_from", "valid_to"
    )
