"""Geospatial column expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_NM = 3440.065


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Transponders send 91 and 181 for "unknown"."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_nm(start: Column, end: Column) -> Column:
    """Return the great-circle distance in nautical miles between two ``latitude``/``longitude`` structs."""
    start_lat = F.radians(start["latitude"])
    end_lat = F.radians(end["latitude"])
    sin_half_dlat = F.sin((end_lat - start_lat) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(start_lat) * F.cos(end_lat) * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_NM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef_nm(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred (ECEF) x, y and z, which are continuous at the antimeridian and poles."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_NM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_NM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_NM * F.sin(lat),
    }
