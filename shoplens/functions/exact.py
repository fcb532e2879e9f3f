"""Exact decimal arithmetic for measurements stored as doubles.

A double is taken as the decimal its shortest text spells (640.8163, not its
binary expansion), summed exactly and rounded half-even once, at the end, so
means do not depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 20 integer and 18 fraction digits: enough for the shortest text of the
# percentages and MiB figures measured here, and for their sums.
MEASURE = T.DecimalType(38, 18)
# Narrower copy for scaling: times 10**places (places <= 4) still fits 38 digits
# without Spark trimming fraction digits. Holds per-run sums below 1e16.
_SCALABLE = T.DecimalType(34, 18)
_INTEGER = T.DecimalType(20, 0)


def exact(x: Column) -> Column:
    """The double's shortest decimal text as an exact decimal."""
    return x.cast(MEASURE)


def round_half_even(x: Column, places: int) -> Column:
    """An exact decimal rounded half-even to ``places`` digits, as a double."""
    return F.bround(x, places).cast("double")


def round_half_even_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded half-even to ``places`` digits, as a double.

    Done in integers, with no intermediate rounding: q = |total| * 10**places
    div count; round up when the remainder is above half of count, or exactly
    half and q is odd. Null when count is zero or total is null.
    """
    n = count.cast(_INTEGER)
    scaled = F.abs(total).cast(_SCALABLE) * F.lit(10 ** places).cast(T.DecimalType(places + 1, 0))
    q = F.call_function("div", scaled, n)
    lower = q.cast(_INTEGER) * n
    midpoint = lower + n * F.lit(0.5).cast(T.DecimalType(1, 1))
    up = (scaled > midpoint) | ((scaled == midpoint) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    value = rounded.cast("double") / F.lit(float(10 ** places))
    signed = F.when(total < 0, -value).otherwise(value)
    return F.when(count > 0, signed)
