"""Order tracking, daily report runs, category sales, net revenue and job health: against their SQL on the
feeds, and on small built rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.backfill import daily_reports
from shoplens.operators.customers import customer_profile, customer_retention
from shoplens.operators.health import host_load, job_health
from shoplens.operators.identities import shopper_identities
from shoplens.operators.orders import order_tracking, refund_audit
from shoplens.operators.percentiles import nearest_rank
from shoplens.operators.products import monthly_category_sales, net_product_revenue
from shoplens.plans import  report, sales


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2025, month, n)


def rows(spark, schema, values):
    """Rows of a feed; the place in the list is the seq."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({"seq": seq, **value}.get(name) for name in names)
                                  for seq, value in enumerate(values)], schema)


def order(id, customer, product, quantity=1, date=None):
    return {"id": id, "customer_id": customer, "product_id": product, "quantity": quantity, "date": date}


def shop(spark, orders, prices=(("2.00", "a"), ("3.00", "b"), (None, "c"))):
    catalog = rows(spark, schemas.PRODUCT_CATALOG, [
        {"id": k + 1, "name": f"P{k + 1}", "price": price and Decimal(price), "category": category}
        for k, (price, category) in enumerate(prices)])
    shoppers = rows(spark, schemas.SHOPPERS, [{"id": name, "name": name.upper()} for name in ("ann", "bob", "cid")])
    return rows(spark, schemas.PURCHASES, orders), catalog, shoppers


def test_each_faulty_date_stops_alone(spark):
    orders = [order("1", "ann", 1, 5, day(1)), order("2", "ann", 9, 1, day(2)), order("3", "eve", 1, 1, day(3)),
              order("4", "eve", 1, 1, day(4)), order("5", "ann", 3, 1, day(4)), order("6", "ann", 3, 1, day(4)),
              order("7", "bob", 2, 5, day(1)), order("8", "bob", 1, 1, None), order("7", "bob", 2, 5, day(1))]
    shipments = [{"id": "s1", "order_id": "7", "carrier": "X", "status": "delivered"}, {"id": "s2", "order_id": "8", "carrier": None},
                 {"id": "s3", "order_id": "1", "carrier": "W", "late": "true"}, {"id": "s4", "order_id": "none", "carrier": "W"}]
    returns = [{"id": "r1", "order_id": "1", "product_id": 2, "reason": "broken", "refund": Decimal("1.10")},
               {"id": "r2", "order_id": "2", "product_id": 2, "reason": "late", "refund": Decimal("1.00")}]
    found = {r.date: r for r in daily_reports(*shop(spark, orders), rows(spark, schemas.FULFILMENTS, shipments),
                                              rows(spark, schemas.REFUNDS, returns)).collect()}
    assert {date: r.stopped_at for date, r in found.items()} == {day(1): None, day(2): 1, day(3): 2, day(4): 4, None: None}
    assert all((r.status == "success") == (r.stopped_at is None) for r in found.values())
    assert all(r.status.startswith("failed: ") and not any(r[3:]) and r[3] is None for r in found.values() if r.stopped_at)
    first = [[tuple(x) for x in part] for part in found[day(1)][3:]]
    assert first == [[("bob", "BOB", 30.0), ("ann", "ANN", 10.0)], [("2", "P2", 30.0), ("1", "P1", 10.0)],
                     [(1, 1, 0, "X", 0), (1, 0, 1, "W", 0)], [("broken", 1, 1.1)]]
    undated = [[tuple(x) for x in part] for part in found[None][3:]]
    assert undated == [[("bob", "BOB", 2.0)], [("1", "P1", 2.0)], [(1, 0, 0, None, 1)], []]


def test_a_strict_report_fails_even_if_only_counted(spark, sf0001, scratch):
    with pytest.raises(Exception, match="unknown (product|customer)"):
        report.run_business_report(spark, report.parquet_sources(sf0001), scratch, on_missing="error").count()


def test_shipments_and_returns_do_not_multiply(spark):
    orders = [order("a", "ann", 1, 5, day(1)), order("b", "eve", 9), order("a", None, 2, None, None)]
    sent = dt.datetime(2025, 1, 5)
    shipments = [{"id": "2", "order_id": "a", "carrier": "X", "status": "delivered", "shipped_at": sent, "seq": 7},
                 {"id": "1", "order_id": "a", "carrier": "Y", "status": "lost", "late": "1", "shipped_at": sent.replace(day=9), "seq": 8},
                 {"id": "3", "order_id": "c", "carrier": "Z", "shipped_at": sent}]
    returns = [{"id": i, "order_id": "a", "product_id": 5, "refund": Decimal(refund)} for i, refund in (("r", "1.25"), ("q", "2.50"))]
    found = order_tracking(rows(spark, schemas.PURCHASES, orders), rows(spark, schemas.FULFILMENTS, shipments),
                           rows(spark, schemas.REFUNDS, returns)).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [
        ("a", None, 2, None, None, 2, sent, "Y", "delayed", 2, Decimal("3.75")),
        ("b", "eve", 9, 1, None, 0, None, None, None, 0, Decimal("0.00"))]


def test_months_compare_with_the_calendar_month_before(spark):
    orders = [order("1", "ann", 1, 1, day(3)), order("2", "ann", 1, 4, day(9)), order("3", "bob", 1, 1, day(1, 2)),
              order("4", "bob", 1, 5, day(1, 4)), order("5", "eve", 1, 5, day(1, 3)), order("6", "cid", 2, 1, None),
              order("7", "eve", 3, 1, day(1))]
    found = sorted(map(tuple, monthly_category_sales(*shop(spark, orders)).collect()), key=str)
    assert found == sorted([(day(1), "a", 2, 1, 10.0, None), (day(1, 2), "a", 1, 1, 2.0, -8.0), (day(1, 4), "a", 1, 1, 10.0, None),
                            (None, "b", 1, 1, 3.0, None)], key=str)
    with pytest.raises(Exception, match="no current price for product 3 ordered by ann"):
        monthly_category_sales(*shop(spark, [order("1", "ann", 3)])).count()


def test_sold_returned_and_unlisted_products_all_appear(spark):
    returns = [{"id": str(i), "order_id": "x", "product_id": product, "refund": Decimal("2.50")} for i, product in enumerate((1, 1, 2, 9))]
    found = net_product_revenue(*shop(spark, [order("1", "ann", 1, 2), order("2", "eve", 2), order("3", "ann", 4)],
                                      (("2.00", "a"), ("3.00", "b"), (None, "c"), ("1.00", "d"))), rows(spark, schemas.REFUNDS, returns))
    assert sorted(map(tuple, found.collect())) == [(1, "P1", 4.0, 2, 5.0, -1.0), (2, "P2", 0.0, 1, 2.5, -2.5),
                                                   (4, "P4", 1.0, 0, 0.0, 1.0), (9, None, 0.0, 1, 2.5, -2.5)]


def test_job_health_counts_each_run_once(spark):
    ended = dt.datetime(2025, 3, 31, 23, 30)
    runs = [(i, "load", ended, seconds * 1_000_000, error) for i, (seconds, error) in enumerate(
        [(1, None), (1, ""), (5, "boom"), (9, None)])]
    runs += [runs[3], (7, None, dt.datetime(2025, 4, 1), 123_456_789, None)]
    samples = [(1, k, ended, k, 1.0, memory) for k, memory in enumerate((10.0, 99.995, 20.0))]
    found = job_health(spark.createDataFrame(runs, schemas.JOB_RUNS), spark.createDataFrame(samples, schemas.RESOURCE_SAMPLES))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (day(1, 3), "load", 4, 2, 1.0, 9.0, 100.0), (day(1, 4), None, 1, 0, 123.4568, 123.4568, None)]


def test_nearest_ranks_match_a_sort(spark):
    rng = random.Random(4)
    values = [(rng.choice(["a", "b", None]), int(rng.paretovariate(0.5) * 7) * rng.choice([1, -1])) for _ in range(900)] + [("one", 5)]
    found = nearest_rank(spark.createDataFrame(values, "g string, v long"), ["g"], "v", [1, 50, 95, 100], bin_width=16)
    expected = set()
    for group in {g for g, _ in values}:
        own = sorted(v for g, v in values if g == group)
        expected |= {(group, p, own[-(-len(own) * p // 100) - 1]) for p in (1, 50, 95, 100)}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_reruns_and_other_inputs_leave_earlier_results_readable(spark, sf0001, sf001):
    first = report.business_report(spark, sf0001)
    before, lines = first.collect(), sales.order_intake(spark, sf0001)
    report.business_report(spark, sf001)
    sales.order_intake(spark, sf001)
    report.business_report(spark, sf0001)
    sales.order_intake(spark, sf0001)
    assert first.collect() == before == report.stored_report(spark, sf0001).collect()
    assert lines.count() == sum(sales.stored_orders(spark, sf0001, name).count() for name in ("curated", "quarantine"))
    assert report.stored_report(spark, sf001).collect() != before


def test_a_run_that_stopped_halfway_is_not_read(spark, scratch):
    from shoplens.sources.versions import new_run, newest_run
    with pytest.raises(FileNotFoundError):
        newest_run(spark, scratch, "report")
    done, half = new_run(scratch), new_run(scratch)
    for folder in (f"{done}/quarantine", f"{done}/report", f"{half}/quarantine"):
        spark.range(1).write.parquet(folder)
    assert newest_run(spark, scratch, "report").endswith(done)


def test_fractions_of_cents_stay_exact(spark):
    orders, catalog, shoppers = shop(spark, [order("1", "ann", 1, 3), order("2", "bob", 1, 1)])
    orders = orders.withColumn("quantity", (F.col("quantity") * F.lit(Decimal("0.25"))).cast("decimal(12,2)"))
    catalog = catalog.withColumn("price", F.lit(Decimal("0.00125")).cast("decimal(18,5)"))
    from shoplens.operators.sales import customer_totals, product_totals
    assert {r.total for r in customer_totals(orders, catalog, shoppers).collect()} == {Decimal("0.0009375"), Decimal("0.0003125")}
    assert [r.total for r in product_totals(orders, catalog, shoppers).collect()] == [Decimal("0.00125")]


def test_refunds_are_checked_against_their_order(spark):
    orders, catalog, _ = shop(spark, [order("a", "eve", 1, 1), order("a", "eve", 1, 3), order("b", "ann", 3), order("c", "ann", 8)])
    returns = [{"id": id, "order_id": of, "product_id": product, "refund": Decimal(refund), "seq": seq} for id, of, product, refund, seq in (
        ("r2", "a", 2, "2.01", 9), ("r1", "a", 1, "4.00", 5), ("r3", "b", 3, "1.00", 1), ("r4", "c", 8, "1.00", 2), ("r5", "x", 1, "1.00", 3))]
    found = {r.id: tuple(r)[4:] for r in refund_audit(
        orders, catalog, rows(spark, schemas.REFUNDS, returns)).collect()}
    d = Decimal
    assert found == {"r1": (True, True, d("6.00"), d("4.00"), False), "r2": (True, False, d("6.00"), d("6.01"), True),
                     "r3": (True, True, None, d("1.00"), None), "r4": (True, True, None, d("1.00"), None),
                     "r5": (False, None, None, d("1.00"), None)}


def test_profiles_cover_customers_without_orders(spark):
    orders, catalog, shoppers = shop(spark, [order("a", "ann", 1, 3, day(4)), order("a", "ann", 1, 3, day(4)), order("b", "ann", 2, 4, day(2))])
    shipments = [{"id": i, "order_id": "a", "late": late} for i, late in (("1", "1"), ("2", None))]
    returns = [{"id": "r", "order_id": "a", "product_id": 1, "refund": Decimal("1.50")}]
    found = {r.customer_id: tuple(r)[1:] for r in customer_profile(
        orders, catalog, shoppers, rows(spark, schemas.FULFILMENTS, shipments), rows(spark, schemas.REFUNDS, returns)).collect()}
    assert found == {"ann": ("ANN", 3, day(2), day(4), 24.0, "a", 2, 1, 1.5), "bob": ("BOB", 0, None, None, 0.0, None, 0, 0, 0.0),
                     "cid": ("CID", 0, None, None, 0.0, None, 0, 0, 0.0)}


def test_cohorts_follow_the_earliest_date(spark):
    orders = [order("1", "ann", 1, 1, day(9, 3)), order("2", "ann", 1, 1, day(2)), order("3", "bob", 1, 1, day(3)),
              order("4", "bob", 9, 1, day(3, 2)), order("5", "eve", 1, 1, day(3)), order("6", "cid", 1, 1, None)]
    assert sorted(map(tuple, customer_retention(*shop(spark, orders)).collect())) == [
        (day(1), day(1), 2, 2, 1.0), (day(1), day(1, 3), 2, 1, 0.5)]


def test_people_are_found_over_chains_of_accounts(spark):
    # made-up accounts: a chain that joins neighbours by email and phone in turn, and a number that many share
    accounts = [{"id": f"c{k:02}", "email": f" Mail{k // 2}@x ", "phone": f"p{(k + 1) // 2}"} for k in range(20)]
    accounts += [{"id": f"d{k}", "phone": " 77"} for k in range(9)] + [{"id": "e", "email": " ", "phone": ""}, {"id": "E", "email": "77"}]
    accounts += [{"id": "e", "email": None}]
    random.Random(1).shuffle(accounts)
    found = {tuple(r) for r in shopper_identities(rows(spark, schemas.SHOPPERS, accounts)).collect()}
    assert found == ({(f"c{k:02}", "c00", 20) for k in range(20)} | {(f"d{k}", "d0", 9) for k in range(9)} | {("e", "e", 1), ("E", "E", 1)})


def test_load_counts_runs_that_go_on_without_samples(spark):
    at = lambda *when: dt.datetime(2025, 1, *when, tzinfo=dt.timezone.utc)
    samples = [(1, 1, at(1, 10), 5.0), (1, 2, at(1, 10), 7.5), (1, 3, at(4, 1), 1.0), (2, 4, at(1, 9), 2.0), (2, 5, at(1, 10), 2.25),
               (3, 6, at(4, 1), 4.0), (3, 6, at(4, 1), 4.0), (4, 7, at(6, 0), 3.0),
               (5, 8, at(7, 23), 9.0), (5, 9, at(8, 0), 1.0)]
    found = host_load(spark.createDataFrame([(run, seq, ts, 0, 1.0, memory) for run, seq, ts, memory in samples], schemas.RESOURCE_SAMPLES))
    assert sorted(map(tuple, found.collect())) == [(day(1), 2, 9.75), (day(2), 1, 7.5), (day(3), 1, 7.5), (day(4), 2, 7.5), (day(6), 1, 3.0),
                                                  (day(7), 1, 9.0), (day(8), 1, 1.0)]


def test_summaries_take_memory_in_bytes(spark):
    from shoplens.operators.telemetry import resource_summary
    samples = spark.createDataFrame([(1, 1, 2.0, 1 << 20), (1, 2, 4.0, 3 << 19)], "run_id long, seq long, cpu_pct double, mem_bytes long")
    assert [tuple(r) for r in resource_summary(samples).collect()] == [(1, 3.0, 4.0, 1.25, 1.5, 2)]


def test_partitioned_output_is_written_without_a_sort(spark, scratch):
    from shoplens.sources.sinks import replace_parquet
    rows = spark.range(1000).withColumn("outcome", F.when(F.col("id") % 3 == 0, "quarantine").otherwise("curated"))
    replace_parquet(rows, scratch, partition_by="outcome")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert sorted(map(tuple, spark.read.parquet(scratch).select("id", "outcome").collect())) == sorted(map(tuple, rows.collect()))


def test_repeated_ids_are_not_broadcast(spark, sf0001):
    from shoplens.operators.sales import order_intake
    from shoplens.sources.tables import Feeds
    f = Feeds(spark, sf0001)
    flagged = order_intake(f.purchases, f.product_catalog, f.shoppers)
    assert "BroadcastHashJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.count() == f.purchases.count()
