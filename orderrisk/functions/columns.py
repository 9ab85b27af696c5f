"""Reusable column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0
SECONDS_PER_HOUR = 3600.0
EARTH_RADIUS_KM = 6371.0
DEG_TO_RAD = math.pi / 180.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` for zone-less timestamps; NULL if either is NULL."""
    return (col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz")).cast("interval second").cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / F.lit(SECONDS_PER_DAY)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / F.lit(SECONDS_PER_HOUR)


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; NULL when any coordinate is NULL (tested before clamping)."""
    rad = F.lit(DEG_TO_RAD)
    p1, p2 = col(lat1) * rad, col(lat2) * rad
    dphi = p2 - p1
    dlmb = col(lng2) * rad - col(lng1) * rad
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    any_null = col(lat1).isNull() | col(lng1).isNull() | col(lat2).isNull() | col(lng2).isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(
        F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def safe_ratio(num: Column, den: Column, fallback: float | None = 0.0) -> Column:
    """``num / den`` with ``fallback`` on a zero or NULL denominator."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if fallback is None else F.coalesce(out, F.lit(float(fallback)))


# Abramowitz and Stegun 26.2.17 polynomial for the standard normal upper tail
# (absolute error below 7.5e-8): p and the five coefficients b1..b5.
NORMAL_TAIL_P = 0.2316419
NORMAL_TAIL_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > |z|) for a standard normal Z, by the polynomial above."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(NORMAL_TAIL_P) * x)
    poly = F.lit(0.0)
    for b in reversed(NORMAL_TAIL_B):
        poly = (poly + F.lit(b)) * t
    density = F.exp(-x * x / 2) / F.lit(math.sqrt(2 * math.pi))
    return density * poly


def two_sided_p(z: Column) -> Column:
    return F.least(F.lit(1.0), F.lit(2.0) * normal_upper_tail(z))


def normal_upper_tail_py(z: float) -> float:
    """The same polynomial in plain Python, for checks."""
    x = abs(z)
    t = 1.0 / (1.0 + NORMAL_TAIL_P * x)
    poly = 0.0
    for b in reversed(NORMAL_TAIL_B):
        poly = (poly + b) * t
    return math.exp(-x * x / 2) / math.sqrt(2 * math.pi) * poly


def money_sum(c: str | Column) -> Column:
    """Sum of a 2-decimal money column, exact and independent of summation order."""
    return F.sum(col(c).cast("decimal(18,2)")).cast("double")


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it fails or is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
