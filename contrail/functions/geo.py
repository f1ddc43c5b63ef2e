"""Coordinates and great-circle distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """Split ``"lon, lat"`` (longitude first) into (longitude, latitude) doubles.

    Text that does not split into two numbers gives nulls.
    """
    parts = F.split(text, ",")
    n = F.size(parts)
    lon = F.when(n == 2, F.trim(F.get(parts, 0)).try_cast("double"))
    lat = F.when(n == 2, F.trim(F.get(parts, 1)).try_cast("double"))
    return lon, lat


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push the term just above 1, where asin is NaN; clamp it but
    # let a null coordinate stay null.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length orders pairs like arc length."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
