"""Shipping and returns jobs against their SQL statements, plus the JSON
truthiness cases on rows the test builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.flags import json_truthy, shipment_class
from shoplens.plans import fulfilment, job_sql

JOBS = ["late_flags", "shipment_classes", "carrier_performance", "first_seen_carriers",
        "return_reasons", "first_seen_reasons"]


FALSE_TEXTS = [None, "", "  ", "null", "false", "0", "0.0", "-0", "0e3", '""', "[]", "{}",
               " [ ] ", "{ }", " false "]
TRUE_TEXTS = ["true", "1", "-2.5", '"false"', '"0"', '"yes"', "[0]", '{"days": 3}', '{"a": 1}',
              " true", "[[]]", '" "', "not json"]


def test_json_truthiness(spark):
    rows = [(t, False) for t in FALSE_TEXTS] + [(t, True) for t in TRUE_TEXTS]
    df = spark.createDataFrame(rows, "late string, expected boolean")
    got = df.select("late", "expected", json_truthy(F.col("late")).alias("got")).collect()
    wrong = [(r.late, r.expected, r.got) for r in got if r.got != r.expected]
    assert not wrong


def test_shipment_class_rules(spark):
    rows = [("delivered", "true", "on_time"), ("Delivered", "true", "delayed"),
            (" delivered", None, "undelivered"), (None, "1", "delayed"), (None, None, "undelivered"),
            ("returned", "false", "undelivered"), ("returned", '"false"', "delayed")]
    df = spark.createDataFrame(rows, "status string, late string, expected string")
    got = df.select("expected", shipment_class(F.col("status"), F.col("late")).alias("got")).collect()
    assert all(r.got == r.expected for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_carrier_performance_bounds(spark, data_root, scale):
    from conftest import duck
    folder = str(data_root / scale)
    exact = {r[4]: r for r in duck(folder).execute(job_sql("carrier_performance")).fetchall()}
    total = sum(r[1] for r in exact.values())
    got = {r.carrier: r for r in fulfilment.approx_carrier_performance(spark, folder).collect()}
    for carrier, (pos, n, on, de, _, un) in exact.items():
        if n >= 0.01 * total:
            assert carrier in got
        if carrier in got:
            g = got[carrier]
            assert abs(g.est_total_shipments - n) <= 0.05 * n
            for est, cnt in ((g.on_time_share, on), (g.delayed_share, de), (g.undelivered_share, un)):
                assert abs(est - cnt / n) <= 0.02
            assert abs(g.on_time_share + g.delayed_share + g.undelivered_share - 1) <= 1e-9


def test_carrier_shares_come_from_a_sample(spark):
    from shoplens.operators import fulfilment as ops
    # made-up shipments: one large carrier and one small one
    rows = [(f"s{i}", "o", "Big" if i % 10 else "Small", None,
             "delivered" if i % 3 == 0 else "lost", "true" if i % 2 else None, None, i)
            for i in range(30_000)]
    from shoplens import schemas
    df = spark.createDataFrame(rows, schemas.FULFILMENTS)
    got = {r.carrier: r for r in ops.approx_carrier_performance(df, sample_rows=2_000).collect()}
    assert got["Big"].est_total_shipments == 27_000 and got["Small"].est_total_shipments == 3_000
    big_on_time = sum(1 for i in range(30_000) if i % 10 and i % 3 == 0) / 27_000
    assert abs(got["Big"].on_time_share - big_on_time) <= 0.04
