"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN fails, as Spark sorts it above all numbers."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def cartesian_km(latitude: Column, longitude: Column) -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, continuous across the poles and date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return [
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    ]


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between the endpoints of a great-circle arc."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
