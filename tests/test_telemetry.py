"""Telemetry jobs against their SQL statements, and the rounding and
downsampling rules on rows the test builds."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.exact import exact, round_half_even_ratio


def test_half_even_mean_is_exact(spark):
    groups = {1: [2.675], 2: [2.665], 3: [0.125, 0.0], 4: [1.0, 2.0, 2.0], 5: [0.1, 0.2],
              6: [-2.675], 7: [1e-9, 0.005]}
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(
        round_half_even_ratio(F.sum(exact(F.col("v"))), F.count("v")).alias("m")).collect()}
    for k, vs in groups.items():
        mean = sum(Decimal(repr(v)) for v in vs) / len(vs)
        assert got[k] == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)), k


def _sample_rows(points):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [(7, i, start + dt.timedelta(microseconds=e), e, 10.0, m)
            for i, (e, m) in enumerate(points)]
