"""The batch report, its JSON document, submission payloads, order intake
outputs and the entity readers."""

from __future__ import annotations

import json
import os
import posixpath

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from shoplens import schemas
from shoplens.operators import report
from shoplens.plans import job_sql, sales as sales_jobs
from shoplens.plans import report as report_jobs
from shoplens.plans.report import run_business_report
from shoplens.sources import sinks
from shoplens.sources.entities import ARRAY, EntitySource, read_json_array

from conftest import compare_with_sql, duck


def test_business_report_matches_sql(spark, sf001):
    compare_with_sql(report_jobs.business_report(spark, sf001), job_sql("business_report"), sf001)


def test_business_report_on_odd_feeds_fails_on_null_price(spark, data_root):
    with pytest.raises(Exception, match="no current price"):
        report_jobs.business_report(spark, str(data_root / "odd")).collect()


def test_report_json_parses_to_the_report(spark, sf001):
    doc = report_jobs.report_json(spark, sf001).collect()
    assert len(doc) == 1
    parsed = json.loads(doc[0].json)
    assert list(parsed) == list(report.SECTIONS)
    con = duck(sf001)
    expected = con.execute(job_sql("business_report")).fetchone()
    for name, want in zip(report.SECTIONS, expected):
        got = parsed[name]
        assert [list(e) for e in got] == [list(w) for w in want]
        assert [list(e.values()) for e in got] == [list(w.values()) for w in want]


def test_report_json_keeps_nulls(spark):
    # a null carrier and a null reason must be written as null, not dropped
    rows = spark.createDataFrame([(None, 3)], "carrier string, n bigint")
    doc = report.report_document(rows.select(
        F.array().alias("top_5_customers_by_total_spend"),
        F.array().alias("top_5_products_by_revenue"),
        F.array(F.struct(F.lit(1).alias("total_shipments"), F.col("carrier"))).alias(
            "shipping_performance_by_carrier"),
        F.array().alias("return_reason_analysis"))).collect()[0].json
    assert json.loads(doc)["shipping_performance_by_carrier"] == [{"total_shipments": 1, "carrier": None}]


def test_empty_inputs_give_four_empty_lists(spark, scratch):
    paths = {}
    for name in schemas.ENTITIES:
        path = posixpath.join(scratch, f"{name}.json")
        with open(path, "w") as fh:
            fh.write("[]")
        paths[name] = EntitySource(path, ARRAY)
    rep = run_business_report(spark, paths, posixpath.join(scratch, "out")).collect()
    assert len(rep) == 1 and all(list(v) == [] for v in rep[0])


def test_order_intake_writes_curated_and_quarantine(spark, sf001, scratch):
    out = posixpath.join(scratch, "intake")
    f = sales_jobs.Feeds(spark, sf001)
    for _ in range(2):  # a rerun replaces, never adds
        got = sales_jobs.run_order_intake(spark, f.purchases, f.product_catalog, f.shoppers, out)
    compare_with_sql(got, job_sql("order_intake"), sf001)
    curated = spark.read.parquet(posixpath.join(out, "orders", "outcome=curated"))
    quarantine = spark.read.parquet(posixpath.join(out, "orders", "outcome=quarantine"))
    assert curated.where(F.col("problem").isNotNull()).count() == 0
    assert quarantine.where(F.col("problem").isNull()).count() == 0
    assert curated.count() + quarantine.count() == f.purchases.count()


def test_json_array_reader_keeps_order_and_absent_fields(spark, scratch):
    path = os.path.join(scratch, "orders.json")
    # made-up order lines for the test; the second omits fields
    with open(path, "w") as fh:
        fh.write('[\n  {"id": "b", "customer_id": "c1", "product_id": 2, "quantity": 3,'
                 ' "date": "2025-01-02"},\n  {"id": "a"},\n  {"id": "b", "customer_id": "c1",'
                 ' "product_id": 2, "quantity": 3, "date": "2025-01-02"}\n]\n')
    rows = read_json_array(spark, "purchases", path).orderBy("_seq").collect()
    assert [r.id for r in rows] == ["b", "a", "b"]
    assert [r._seq for r in rows] == [0, 1, 2]
    assert rows[1].quantity is None and rows[1].date is None


def test_json_array_reader_fails_on_malformed_input(spark, scratch):
    path = os.path.join(scratch, "broken.json")
    # deliberately truncated JSON, made up for the test
    with open(path, "w") as fh:
        fh.write('[{"id": "a", "quantity": 1}, {"id": ')
    with pytest.raises(Exception):
        read_json_array(spark, "purchases", path).collect()


def test_monitored_run_logs_a_record(spark, sf0001, scratch):
    from shoplens.plans.monitor import run_monitored
    log = posixpath.join(scratch, "log")
    result, record = run_monitored(
        spark, "business_report", lambda: report_jobs.business_report(spark, sf0001).collect(), log)
    assert len(result) == 1
    rows = record.collect()
    assert len(rows) == 1 and rows[0].status == "success" and rows[0].function == "business_report"
    assert rows[0].sample_count >= 1 and rows[0].memory_max >= rows[0].memory_avg > 0
    with pytest.raises(RuntimeError, match="boom"):
        run_monitored(spark, "failing", lambda: (_ for _ in ()).throw(ValueError("boom")), log)
    statuses = sorted(r.status for r in sinks.read_run_log(spark, log).collect())
    assert statuses == ["failed: boom", "success"]


def test_json_lines_reader_reads_many_files_and_fails_on_bad_lines(spark, scratch):
    from shoplens.sources.entities import read_json_lines
    folder = os.path.join(scratch, "orders")
    os.makedirs(folder)
    # made-up order lines split over three files; one field absent
    lines = ['{"id": "a", "customer_id": "C1", "product_id": 1, "quantity": 2, "date": "2025-01-01", "seq": 0}',
             '{"id": "b", "customer_id": "C2", "product_id": 2, "quantity": 1, "seq": 1}',
             '{"id": "c", "customer_id": "C1", "product_id": 3, "quantity": -1, "date": "2025-01-03", "seq": 2}']
    for i, text in enumerate(lines):
        with open(os.path.join(folder, f"part-{i}.json"), "w") as fh:
            fh.write(text + "\n")
    rows = read_json_lines(spark, "purchases", folder).orderBy("seq").collect()
    assert [(r.id, r.quantity, r.seq) for r in rows] == [("a", 2, 0), ("b", 1, 1), ("c", -1, 2)]
    assert rows[1].date is None
    # a deliberately broken line, made up for the test
    with open(os.path.join(folder, "part-9.json"), "w") as fh:
        fh.write('{"id": "d", "quantity": \n')
    with pytest.raises(Exception):
        read_json_lines(spark, "purchases", folder).collect()


def test_process_probe_reads_proc_without_psutil():
    from shoplens.plans.monitor import ProcessProbe
    probe = ProcessProbe(os.getpid())
    probe._proc = None
    probe._last = (__import__("time").monotonic(), probe._cpu_seconds())
    sum(i * i for i in range(200_000))
    cpu, mem = probe.sample()
    assert cpu >= 0 and mem > 1


def test_json_files_keep_flag_types_and_path_order(spark, scratch):
    from shoplens.operators.fulfilment import shipment_classes
    # made-up shipments and listings; the older listing is in the larger file
    late = ["false", "true", '"false"', '"0"', '"null"', "0", "null", "[]"]
    with open(os.path.join(scratch, "shipments.json"), "w") as fh:
        fh.write("[" + ",".join(f'{{"id": "{i}", "late": {v}}}' for i, v in enumerate(late)) + ', {"id": "8"}]')
    shipments = read_json_array(spark, "fulfilments", os.path.join(scratch, "shipments.json"))
    delayed = {r.id for r in shipment_classes(shipments).collect() if r.shipment_class == "delayed"}
    assert delayed == {"1", "2", "3", "4"}
    folder = os.path.join(scratch, "two listings")
    os.makedirs(folder)
    for name, price, rows in (("a.json", "1.00", 200), ("b.json", "2.125", 1)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("[" + ",".join([f'{{"id": 1, "price": {price}}}'] * rows) + "]")
    schema = StructType([StructField("id", LongType()), StructField("price", DecimalType(18, 3))])
    listings = read_json_array(spark, "product_catalog", folder, schema).orderBy("_seq").collect()
    assert len(listings) == 201 and str(listings[-1].price) == "2.125"


@pytest.mark.parametrize("form", ["[%s\n]", "[\n%s]", "[%s]"])
def test_an_array_file_with_whole_objects_in_lines_is_split(spark, scratch, form):
    objects = [json.dumps({"id": "{O},{" + str(i), "customer_id": "C]", "product_id": i, "quantity": 1}) for i in range(600)]
    leading, trailing = "\n, ", ",\r\n"
    mark = trailing if form.startswith("[\n") else leading
    text = mark.join(objects[:300]) + ", " + mark.join(objects[300:])  # one line holds two objects
    path = os.path.join(scratch, "orders.json")
    given = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        Path(path).write_text(form % text, newline="")
        orders = read_json_array(spark, "purchases", path)
        assert orders.select(F.spark_partition_id()).distinct().count() > 5
        assert [(r["_seq"], r.product_id, r.id) for r in orders.orderBy("_seq").collect()] == [
            (i, i, "{O},{" + str(i)) for i in range(600)]
        for broken in ((form % text)[:-1].rstrip() + "\n", (form % text).replace(mark, "\n", 1), (form % text).replace('"C]"', '"C]', 1)):
            Path(path).write_text(broken, newline="")
            with pytest.raises(Exception):
                read_json_array(spark, "purchases", path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", given)


def test_no_task_gathers_the_rows_of_an_array_file(spark, scratch):
    for name, first in (("a", 0), ("b", 2)):  # made-up orders, pretty-printed
        orders = [{"id": str(i), "quantity": i} for i in range(first, first + 2)]
        Path(scratch, f"{name}.json").write_text(json.dumps(orders, indent=1))
    given = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files of many gigabytes
        orders = read_json_array(spark, "purchases", scratch)
        assert "Exchange hashpartitioning" not in orders._jdf.queryExecution().executedPlan().toString()
        assert [r.quantity for r in orders.orderBy("_seq").collect()] == [0, 1, 2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", given)
