"""Arithmetic helpers: NULL-safe sums, histogram buckets, great-circle distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions._util import col, lit

# Earth radius the distance helper uses, in miles, and miles to kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MI = 1.60934


def safe_add(*cols) -> Column:
    """Row-wise sum with NULL taken as 0 (all NULL gives 0)."""
    return reduce(lambda a, b: a + b, [F.coalesce(col(c), F.lit(0)) for c in cols])


def width_bucket(value, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket over [min, max): 0 below, n + 1 from max up."""
    return F.width_bucket(col(value), lit(min_value), lit(max_value), lit(num_buckets))


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push ``a`` a hair above 1; asin would then be NaN.
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(a))
    return miles * KM_PER_MI if unit == "km" else miles
