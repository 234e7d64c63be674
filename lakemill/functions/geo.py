"""Great-circle distance between coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """2R*asin(sqrt(h)), h = (1 - cos dlat + cos lat1 * cos lat2 * (1 - cos dlon)) / 2.

    Angles are degrees. h is clamped to [0, 1] so rounding never yields NaN; any null input
    gives null (``least`` would ignore a null, so the clamp is a ``when``).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = (F.lit(1.0) - F.cos(dlat) + F.cos(p1) * F.cos(p2) * (F.lit(1.0) - F.cos(dlon))) / F.lit(2.0)
    clamped = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(clamped))
