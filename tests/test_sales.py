"""Sales jobs against their SQL statements on the sf0.01 feeds and the odd
feeds (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.operators import sales as sales_operators
from shoplens.plans import job_sql, sales

from conftest import compare_with_sql, duck

JOBS = ["latest_catalog", "latest_shoppers", "order_intake", "orphan_orders", "priced_orders",
        "customer_spend", "product_revenue", "named_customer_spend", "named_product_revenue",
        "top_customers", "top_products", "sales_reconciliation"]


@pytest.mark.parametrize("name", JOBS)
def test_sales_job_on_odd_feeds(spark, data_root, name):
    if not (data_root / "odd").exists():
        pytest.skip("no odd feeds in the test data")
    folder = str(data_root / "odd")
    df = getattr(sales, name)(spark, folder)
    if name in PRICED and _null_price_on_valid_line(folder):
        # A valid line whose product has no current price must stop the job.
        with pytest.raises(Exception, match="no current price"):
            df.collect()
        return
    compare_with_sql(df, job_sql(name), folder)


PRICED = {"priced_orders", "customer_spend", "product_revenue", "named_customer_spend",
          "named_product_revenue", "top_customers", "top_products", "sales_reconciliation"}


def _null_price_on_valid_line(folder: str) -> bool:
    con = duck(folder)
    return con.execute(NULL_PRICE_SQL).fetchone()[0] > 0


NULL_PRICE_SQL = """
with cur as (select * from product_catalog
             qualify row_number() over (partition by id order by seq desc) = 1)
select count(*) from purchases p join cur on p.product_id = cur.id
where cur.price is null and p.customer_id in (select id from shoppers)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_ordering_customers_within_three_percent(spark, data_root, scale):
    folder = str(data_root / scale)
    got = sales.approx_ordering_customers(spark, folder).collect()
    exact = duck(folder).execute(
        "select count(distinct customer_id) from purchases "
        "where customer_id in (select id from shoppers) "
        "and product_id in (select id from product_catalog)").fetchone()[0]
    assert len(got) == 1 and abs(got[0].customers - exact) <= 0.03 * exact
    again = sales.approx_ordering_customers(spark, folder).collect()[0].customers
    assert again == got[0].customers


def test_heavy_hitter_summary_prunes_light_keys(spark):
    from shoplens.operators.heavy_hitters import heavy_hitters
    # made-up weighted lines: three heavy keys among 400 light ones, with refunds
    rows = [(f"k{i % 400}", 1.0) for i in range(4000)]
    rows += [("big1", 300.0)] * 20 + [("big2", 150.0)] * 20 + [("big3", -2500.0)] * 2
    rows += [("big1", -50.0)] * 3
    df = spark.createDataFrame(rows, "key string, amount double").repartition(4)
    got = {r.key: r.total for r in heavy_hitters(df, "key", "amount", share=0.05, k=16).collect()}
    assert got == {"big1": 5850.0, "big2": 3000.0, "big3": -5000.0}


def test_missing_price_fails_even_a_count(spark):
    lines = spark.createDataFrame([(1, "o1", "c1", 1, 2)], "seq long, id string, customer_id string, product_id long, quantity long")
    shoppers = spark.createDataFrame([("c1", "Name", 1)], "id string, name string, seq long")
    schema = "id long, name string, price decimal(18,2), seq long"
    unpriced = spark.createDataFrame([(1, "Item", None, 1)], schema)
    unordered = spark.createDataFrame([(1, "Item", Decimal("1.50"), 1), (2, "Other", None, 2)], schema)
    for job in (sales_operators.priced_orders, sales_operators.customer_totals, sales_operators.product_totals):
        with pytest.raises(Exception, match="no current price"):
            job(lines, unpriced, shoppers).count()
        assert job(lines, unordered, shoppers).count() == 1
        assert job(lines, unpriced, shoppers.where("id = 'c2'")).count() == 0


def test_strict_orders_stop_on_unknown_ids(spark):
    schema = "seq long, id string, customer_id string, product_id long, quantity long"
    catalog = spark.createDataFrame([(1,)], "id long")
    shoppers = spark.createDataFrame([("c1",)], "id string")
    good = [(1, "o1", "c1", 1, 2)]
    assert sales_operators.strict_orders(spark.createDataFrame(good, schema), catalog, shoppers).count() == 1
    for line, what in (((2, "o2", "C1", 1, 1), "customer"), ((3, "o3", "c1", None, 1), "product")):
        with pytest.raises(Exception, match=f"unknown {what} in order {line[1]}"):
            sales_operators.strict_orders(spark.createDataFrame([*good, line], schema), catalog, shoppers).count()
