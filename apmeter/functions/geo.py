"""Great-circle geometry as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6_371_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``a`` is capped at 1 so that rounding near antipodes never yields NaN;
    ``when`` (not ``least``) keeps a NULL ``a`` NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_xyz(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in metres on the sphere of radius ``EARTH_RADIUS_M``."""
    phi = F.radians(_col(lat))
    lmb = F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """True when latitude lies in [-90, 90] and longitude in [-180, 180]."""
    return _col(lat).between(-90.0, 90.0) & _col(lon).between(-180.0, 180.0)


# The same distance as a DuckDB expression, for independent checks.
HAVERSINE_SQL = """(2 * 6371000 * atan2(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END),
                     sqrt(1 - CASE WHEN {a} > 1 THEN 1 ELSE {a} END)))"""
HAV_A_SQL = ("(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
             " * pow(sin(radians({lon2} - {lon1}) / 2), 2))")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The haversine distance in metres as a DuckDB expression."""
    a = HAV_A_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)
    return HAVERSINE_SQL.format(a=a)
