"""Properties on generated order lines and shipments (Hypothesis)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens import schemas
from shoplens.operators import fulfilment, sales

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

line = st.tuples(st.sampled_from(["C1", "C2", "c1", "C3 "]), st.integers(0, 4), st.integers(-3, 50))
flag = st.sampled_from([None, "true", "false", "0", "1", '""', "[]", "{}", '"no"', "-2.5", "null"])
ship = st.tuples(st.sampled_from([None, "UPS", "ups", "Dhl "]),
                 st.sampled_from([None, "delivered", "Delivered", "returned", "lost"]), flag)


def _dims(spark):
    # made-up catalogue (product 4 unlisted) and customers for the properties
    catalog = spark.createDataFrame(
        [(p, f"p{p}", None, Decimal(f"{p + 1}.25"), None, p) for p in range(4)]
        + [(1, "p1", None, Decimal("9.99"), None, 10)], schemas.PRODUCT_CATALOG)
    shoppers = spark.createDataFrame([("C1", "a", None, None, None, 1), ("C2", "b", None, None, None, 2)],
                                     schemas.SHOPPERS)
    return catalog, shoppers


def _lines(spark, rows):
    return spark.createDataFrame([(f"l{i}", c, p, q, None, i) for i, (c, p, q) in enumerate(rows)],
                                 schemas.PURCHASES)


@SETTINGS
@given(st.lists(line, max_size=25))
def test_spend_and_revenue_add_up_and_ignore_partitioning(spark, rows):
    catalog, shoppers = _dims(spark)
    lines = _lines(spark, rows)
    rec = sales.sales_reconciliation(lines, catalog, shoppers).collect()[0]
    assert rec.total_spent == rec.total_revenue
    assert rec.valid_lines + rec.orphan_lines == len(rows)
    one = sorted(tuple(r) for r in sales.customer_spend(lines, catalog, shoppers).collect())
    spread = lines.repartition(7)
    other = sorted(tuple(r) for r in sales.customer_spend(spread, catalog, shoppers).collect())
    assert one == other


@SETTINGS
@given(st.lists(ship, min_size=1, max_size=25))
def test_shipment_classes_add_up(spark, rows):
    df = spark.createDataFrame([(f"s{i}", "o", c, None, s, l, None, i) for i, (c, s, l) in enumerate(rows)],
                               schemas.FULFILMENTS)
    perf = fulfilment.carrier_performance(df).collect()
    assert sum(r.total_shipments for r in perf) == len(rows)
    for r in perf:
        assert r.on_time_deliveries + r.delayed_shipments + r.undelivered_shipments == r.total_shipments
        assert r.undelivered_shipments >= 0
    assert [r.position for r in perf] == list(range(1, len(perf) + 1))


series = st.lists(st.tuples(st.integers(1, 4_000_000), st.sampled_from([0.0, 50.0, 100.0, 104.0, 111.0, 130.0, 400.0])),
                  min_size=1, max_size=120)


weights = st.lists(st.tuples(st.integers(0, 40), st.integers(1, 500)), min_size=1, max_size=200)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(weights, st.integers(0, 5))
def test_heavy_hitters_bounds_hold_with_pruning(spark, pairs, refunds):
    # k = 24 keeps every key above 2 / (k + 1) = 8 % of the gross weight, below the 10 % share
    from shoplens.operators.heavy_hitters import heavy_hitters
    # skewed made-up weights: key i gets weight * (1 + 40 // (i + 1)), plus a few small refunds
    rows = [(f"k{i}", float(w * (1 + 40 // (i + 1)))) for i, w in pairs]
    rows += [(f"k{i}", -1.0) for i, _ in pairs[:refunds]]
    df = spark.createDataFrame(rows, "key string, amount double").repartition(3)
    totals = {}
    for k, a in rows:
        totals[k] = totals.get(k, 0.0) + a
    s = sum(abs(v) for v in totals.values())
    got = {r.key: r.total for r in heavy_hitters(df, "key", "amount", share=0.1, k=24).collect()}
    assert {k for k, v in totals.items() if abs(v) >= 0.1 * s} <= set(got)
    assert not {k for k, v in totals.items() if abs(v) < 0.05 * s} & set(got)
    assert all(abs(got[k] - totals[k]) <= 1e-6 for k in got)
