"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and within range."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def to_point(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centred Cartesian coordinates in km, avoiding special cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = when(
        F.abs(latitude) < 90, EARTH_RADIUS_KM * cos(lat_rad)
    ).otherwise(0.0)
    return struct(
        (axis_distance * cos(lon_rad)).alias("x"),
        (axis_distance * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to the great-circle distance, both in km."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))
