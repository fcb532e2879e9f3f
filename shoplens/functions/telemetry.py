"""Expressions of the run monitor: the adaptive sampling interval and the
text fields of a run record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Adaptive sampling rule, in microseconds of elapsed run time: sample every
# 0.1 s during the first 10 s, every 1 s until 60 s, every 10 s after that;
# a memory change strictly above 10 % halves the interval, never below 0.1 s.
FIRST_TIER_END_US = 10_000_000
SECOND_TIER_END_US = 60_000_000
FIRST_TIER_US = 100_000
SECOND_TIER_US = 1_000_000
THIRD_TIER_US = 10_000_000
MIN_INTERVAL_US = 100_000
CHANGE_THRESHOLD = 0.1


def base_interval_us(elapsed_us: Column) -> Column:
    return (F.when(elapsed_us < FIRST_TIER_END_US, F.lit(FIRST_TIER_US))
             .when(elapsed_us < SECOND_TIER_END_US, F.lit(SECOND_TIER_US))
             .otherwise(F.lit(THIRD_TIER_US))).cast("long")


def sampling_interval_us(elapsed_us: Column, change: Column) -> Column:
    """Interval from the sample's own elapsed time and its memory change."""
    base = base_interval_us(elapsed_us)
    return F.when(change > CHANGE_THRESHOLD,
                  F.greatest(F.call_function("div", base, F.lit(2)), F.lit(MIN_INTERVAL_US)).cast("long")
                  ).otherwise(base)


def relative_change(value: Column, previous: Column) -> Column:
    """|value - previous| / previous; +Infinity without a previous value or when
    it is zero."""
    return F.when(previous.isNull() | (previous == 0), F.lit(float("inf"))).otherwise(
        F.abs(value - previous) / previous)


def mib(size: Column) -> Column:
    """Bytes as MiB."""
    return size / F.lit(1048576.0)


def iso_text(ts: Column) -> Column:
    """ISO text of a timestamp: seconds, plus six fraction digits unless the
    fraction is zero (2025-01-02T03:04:05, 2025-01-02T03:04:05.250000)."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def duration_sec(elapsed_us: Column) -> Column:
    """Microseconds as seconds, rounded half-even to 4 places, exactly."""
    seconds = elapsed_us.cast(T.DecimalType(20, 0)) / F.lit(1_000_000).cast(T.DecimalType(7, 0))
    return F.bround(seconds, 4).cast("double")


def run_status(error: Column) -> Column:
    """'success' for a run without error, else 'failed: ' and the message."""
    return F.when(error.isNull(), F.lit("success")).otherwise(F.concat(F.lit("failed: "), error))
