"""Positions and distances on a spherical Earth. Angles are in degrees, lengths in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Earth-centred (x, y, z), which avoids special cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
