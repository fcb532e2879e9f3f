"""End to end on a small hand-checked case: five JSON array files in, one
JSON report out."""

from __future__ import annotations

import json
import posixpath

from shoplens.plans.report import run_business_report
from shoplens.sources.entities import ARRAY, EntitySource

# Made-up shop data for the test.
CUSTOMERS = [{"id": f"cust{i}", "name": f"Customer {i}", "email": f"c{i}@example.test",
              "address": f"{i} Test Road", "phone": None} for i in range(5)]
PRODUCTS = [{"id": i, "name": f"Item {i}", "category": "test", "price": p, "stock": 10}
            for i, p in enumerate([10.00, 2.50, 100.00, 0.99, 7.25])]
ORDERS = [{"id": f"o{i}", "customer_id": c, "product_id": p, "quantity": q, "date": "2025-01-0%d" % (i + 1)}
          for i, (c, p, q) in enumerate([("cust0", 0, 3), ("cust1", 2, 1), ("cust0", 4, 2),
                                         ("cust4", 1, 10), ("cust2", 3, 100), ("cust1", 0, 1)])]
SHIPMENTS = [{"id": f"s{i}", "order_id": f"o{i}", "carrier": c, "tracking": "T", "status": s}
             for i, (c, s) in enumerate([("Bluecart", "delivered"), ("Redwing", "delivered"), ("Bluecart", "lost"),
                                         ("Redwing", "delivered"), ("Bluecart", "in_transit")])]
RETURNS = [{"id": f"r{i}", "order_id": f"o{i}", "product_id": 0, "reason": r, "refund": a}
           for i, (r, a) in enumerate([("too small", 5.25), ("torn", 20.00), ("too small", 0.75)])]


def _write(folder, name, rows):
    path = posixpath.join(folder, f"{name}.json")
    with open(path, "w") as fh:
        json.dump(rows, fh, indent=2)
    return EntitySource(path, ARRAY)


def test_golden_report_from_json_files(spark, scratch):
    sources = {"shoppers": _write(scratch, "customers", CUSTOMERS),
               "product_catalog": _write(scratch, "products", PRODUCTS),
               "purchases": _write(scratch, "orders", ORDERS),
               "fulfilments": _write(scratch, "shipments", SHIPMENTS),
               "refunds": _write(scratch, "returns", RETURNS)}
    out = posixpath.join(scratch, "out")
    run_business_report(spark, sources, out)
    text = "".join(open(posixpath.join(out, "report", p)).read()
                   for p in __import__("os").listdir(posixpath.join(out, "report")) if p.endswith(".txt"))
    report = json.loads(text)
    # cust1: 1 * 100.00 + 1 * 10.00; cust2: 100 * 0.99; cust0: 3 * 10.00 + 2 * 7.25; cust4: 10 * 2.50
    assert [(r["customer_id"], r["total_spent"]) for r in report["top_5_customers_by_total_spend"]] == [
        ("cust1", 110.0), ("cust2", 99.0), ("cust0", 44.5), ("cust4", 25.0)]
    # item 0 sold 4 times at 10.00
    assert [(r["product_id"], r["total_revenue"]) for r in report["top_5_products_by_revenue"]] == [
        ("2", 100.0), ("3", 99.0), ("0", 40.0), ("1", 25.0), ("4", 14.5)]
    assert [list(r.values()) for r in report["shipping_performance_by_carrier"]] == [
        [3, 1, 0, "Bluecart", 2], [2, 2, 0, "Redwing", 0]]
    assert [list(r.values()) for r in report["return_reason_analysis"]] == [
        ["too small", 2, 6.0], ["torn", 1, 20.0]]
