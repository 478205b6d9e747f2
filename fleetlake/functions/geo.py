"""Positions on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import config

EARTH_RADIUS_M = 6_371_000.0


def is_located(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present and in range; never NULL. NaN is out of range."""
    return F.coalesce(F.col(lat).between(*config.LAT_RANGE) & F.col(lon).between(*config.LON_RANGE), F.lit(False))


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two positions, NULL if one is missing; exact for small distances as well (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    # Rounding may lift a above 1 between opposite positions.
    return F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a))) * (2 * EARTH_RADIUS_M)


def in_space(lat: str = "latitude", lon: str = "longitude") -> list[Column]:
    """The position as x, y, z in metres from the earth's centre: no seam at 180 degrees, no poles.

    Points are never further apart in space than along the surface.
    """
    phi, theta = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(theta) * EARTH_RADIUS_M, F.cos(phi) * F.sin(theta) * EARTH_RADIUS_M, F.sin(phi) * EARTH_RADIUS_M]
