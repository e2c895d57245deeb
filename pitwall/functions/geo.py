"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for GPS gaps.
EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points in decimal degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2.0
    half_dlambda = F.radians(lon2 - lon1) / 2.0
    s1, s2 = F.sin(half_dphi), F.sin(half_dlambda)
    a = s1 * s1 + F.cos(phi1) * F.cos(phi2) * (s2 * s2)
    a = F.least(a, F.lit(1.0))
    return F.lit(EARTH_RADIUS_M) * (2 * F.atan2(F.sqrt(a), F.sqrt(1 - a)))
