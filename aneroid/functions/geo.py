"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def unit_vector() -> Column:
    """Convert coordinates to a 3D unit vector, avoiding edge cases at the poles and date line."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance on Earth to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def is_within_distance(left_col: str, right_col: str, distance_km: float) -> Column:
    """Check whether two unit vector columns are at most ``distance_km`` apart on Earth."""
    squared_distance = " + ".join(
        f"pow({left_col}.{axis} - {right_col}.{axis}, 2)" for axis in AXES
    )
    return F.expr(squared_distance) <= chord_length(distance_km) ** 2
