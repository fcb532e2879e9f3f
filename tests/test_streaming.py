"""Streaming jobs on rows the test builds: results after the last batch equal
the batch jobs whatever the batch size, and a restart on the same checkpoint
neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import time
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import sales
from shoplens.streaming import sales as ss
from shoplens.streaming import telemetry as st
from shoplens.streaming.common import drain

# Made-up catalogue, customers and order lines for the test, with odd rows:
# a repriced product, an unknown product, a lower-case and a blank-padded
# customer id, zero and negative quantities and a line delivered twice.
CATALOG = [(1, "mug", "Kitchen", Decimal("10.00"), 5, 1), (2, "mug", " outdoor", Decimal("3.50"), None, 2),
           (1, "mug", "Kitchen", Decimal("12.00"), 5, 3)]
SHOPPERS = [("C1", "Ann", None, None, None, 1), ("C2", " Bo ", None, None, None, 2),
            ("C2", "BO", None, None, None, 3)]
LINES = [("a", "C1", 1, 2, None, 10), ("b", "C2", 2, 4, None, 11), ("c", "c1", 1, 1, None, 12),
         ("d", "C1 ", 2, 1, None, 13), ("e", "C1", 9, 1, None, 14), ("f", "C2", 1, 0, None, 15),
         ("g", "C2", 1, -1, None, 16), ("a", "C1", 1, 2, None, 17), ("h", "C1", 2, 3, None, 18)]


def _stage(spark, folder, rows, schema, parts):
    """Write ``rows`` as seq-ordered files, each stamped later than the last
    so the file stream reads them in that order."""
    df = spark.createDataFrame(rows, schema)
    at = schema.fieldNames().index("seq")
    seqs = sorted(r[at] for r in rows)
    step = max(1, len(seqs) // parts)
    cuts = [seqs[i] for i in range(0, len(seqs), step)] + [seqs[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(folder)
        stamp = max((os.path.getmtime(os.path.join(folder, n)) for n in before
                     if n.endswith(".parquet")), default=time.time() - 100) + 1
        for name in set(os.listdir(folder)) - before:
            if name.endswith(".parquet"):
                os.utime(os.path.join(folder, name), (stamp, stamp))


def _dims(spark):
    return (spark.createDataFrame(CATALOG, schemas.PRODUCT_CATALOG),
            spark.createDataFrame(SHOPPERS, schemas.SHOPPERS))


def _batch_spend(spark):
    catalog, shoppers = _dims(spark)
    lines = spark.createDataFrame(LINES, schemas.PURCHASES)
    return sorted(tuple(r) for r in sales.customer_spend(lines, catalog, shoppers).collect())


def test_customer_spend_stream_ignores_batch_size(spark, scratch):
    catalog, shoppers = _dims(spark)
    expected = _batch_spend(spark)
    assert expected == [("C1", 2 * 24.0 + 3 * 3.5, 10), ("C2", 14.0 - 12.0, 11)]
    for files in (1, 3):
        src = posixpath.join(scratch, f"in{files}")
        _stage(spark, src, LINES, schemas.PURCHASES, parts=4)
        out = posixpath.join(scratch, f"out{files}")
        drain(ss.start_customer_spend(spark, src, catalog, shoppers, out,
                                      posixpath.join(scratch, f"ck{files}"), files_per_batch=files))
        assert sorted(tuple(r) for r in ss.read_customer_spend(spark, out).collect()) == expected


def test_restart_neither_loses_nor_repeats(spark, scratch):
    catalog, shoppers = _dims(spark)
    src, out, ck = (posixpath.join(scratch, p) for p in ("in", "out", "ck"))
    first, rest = LINES[:4], LINES[4:]
    _stage(spark, src, first, schemas.PURCHASES, parts=2)
    drain(ss.start_order_intake(spark, src, catalog, shoppers, out, ck, files_per_batch=1))
    _stage(spark, src, rest, schemas.PURCHASES, parts=2)
    drain(ss.start_order_intake(spark, src, catalog, shoppers, out, ck, files_per_batch=1))
    drain(ss.start_order_intake(spark, src, catalog, shoppers, out, ck, files_per_batch=1))
    got = {r.seq: r.problem for r in ss.read_order_intake(spark, out).collect()}
    assert got == {10: None, 11: None, 12: "unknown_customer", 13: "unknown_customer",
                   14: "unknown_product", 15: None, 16: None, 17: None, 18: None}


def test_incremental_top_k_equals_full_ranking(spark, scratch):
    import random
    from shoplens.streaming.topk import IncrementalTopK
    rng = random.Random(7)
    ranking = IncrementalTopK(spark, posixpath.join(scratch, "rank"), "key", k=3, buffer=4)
    current = {}
    for batch_id in range(8):
        changed = {}
        for _ in range(rng.randint(1, 6)):
            key = f"k{rng.randint(0, 11)}"
            old = current.get(key, (Decimal("0"), 100 + batch_id))
            # totals rise and fall, sometimes sharply, so the fallback is used
            delta = Decimal(rng.choice([5, 40, -60, 12, -3, 90])) + Decimal("0.25")
            changed[key] = (old[0] + delta, min(old[1], 100 + batch_id))
        current.update(changed)
        rows = [(k, v[0], v[1]) for k, v in changed.items()]
        df = spark.createDataFrame(rows, "key string, total decimal(38,2), first_seq long")
        got = [(r.position, r.key, r.total) for r in ranking.update(df, batch_id).orderBy("position").collect()]
        best = sorted(current.items(), key=lambda kv: (-kv[1][0], kv[1][1]))[:3]
        assert got == [(i + 1, k, v[0]) for i, (k, v) in enumerate(best)], batch_id


def test_flags_of_one_customers_lines_are_spread(spark):
    catalog, shoppers = _dims(spark)
    lines = spark.createDataFrame([(str(i), "C1", 1, 1, None, i) for i in range(4000)], schemas.PURCHASES)
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    given = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        rows = sales.order_intake(lines, catalog, shoppers).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("lines"), F.count("problem").alias("problems")).collect()
    finally:
        for name, value in given.items():
            spark.conf.set(name, value)
    assert sum(r.lines for r in rows) == 4000 and not any(r.problems for r in rows)
    assert max(r.lines for r in rows) <= 4000 * 3 / 4


def test_lines_of_one_customer_are_spread(spark):
    catalog, shoppers = _dims(spark)
    lines = spark.createDataFrame([(str(i), "C1" if i % 10 else "c1", 1, 1, None, i) for i in range(4000)], schemas.PURCHASES)
    kept = sales.of_known_customers(lines, shoppers)
    assert sorted(r.seq for r in kept.collect()) == [i for i in range(4000) if i % 10]
    assert kept.columns == ["customer_id", *[c for c in lines.columns if c != "customer_id"]]
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    given = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        tasks = sales.of_known_customers(lines, shoppers).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in given.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in tasks) <= 3600 / 2


def _samples(points, run=3, first=0):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [(run, first + i, start + dt.timedelta(microseconds=e), e, 5.0, m) for i, (e, m) in enumerate(points)]


def test_a_late_sample_rewrites_its_chunk_and_one_row(spark, scratch):
    from shoplens.operators.telemetry import relative_changes
    src, work, ck = (posixpath.join(scratch, p) for p in ("in", "work", "ck"))
    rows = _samples([(i * 1_000_000, 100.0 + i) for i in range(200) if i != 59])  # three chunks and more of a minute
    _stage(spark, src, rows, schemas.RESOURCE_SAMPLES, parts=2)
    start = lambda: drain(st.start_relative_change(spark, src, work, ck, files_per_batch=1, buckets=4))
    start()
    late = _samples([(59_000_000, 500.0)], first=1000)
    _stage(spark, src, late, schemas.RESOURCE_SAMPLES, parts=1)
    start()
    out = spark.read.parquet(posixpath.join(work, "out"))
    newest = out.where(F.col("batch") == out.agg(F.max("batch")).first()[0]).select("elapsed_us").collect()
    assert sorted(r.elapsed_us // 1_000_000 for r in newest) == list(range(61))
    key = lambda df: sorted(tuple(r) for r in df.select("run_id", "seq", "elapsed_us", "mem_mib", "change").collect())
    assert key(st.read_relative_change(spark, work)) == key(
        relative_changes(spark.createDataFrame(rows + late, schemas.RESOURCE_SAMPLES)))


def test_run_log_with_a_lateness_bound(spark, scratch):
    runs, samples, work, ck = (posixpath.join(scratch, p) for p in ("runs", "samples", "work", "ck"))
    ended = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(k, "load", ended, 1, None) for k in (1, 2, 2)], schemas.JOB_RUNS).write.parquet(runs)
    start = lambda: drain(st.start_run_log(spark, runs, samples, work, ck, lateness_s=60, files_per_batch=1))
    _stage(spark, samples, _samples([(0, 10.0), (1_000_000, 20.0)], run=1), schemas.RESOURCE_SAMPLES, parts=1)
    start()
    assert st.read_run_log(spark, work).count() == 0
    _stage(spark, samples, _samples([(100_000_000, 5.0)], run=2, first=10), schemas.RESOURCE_SAMPLES, parts=1)
    start()
    first = st.read_run_log(spark, work).collect()
    assert [(r.run_id, r.sample_count) for r in first] == [(1, 2)]
    _stage(spark, samples, _samples([(500_000, 90.0)], run=1, first=20), schemas.RESOURCE_SAMPLES, parts=1)  # later than the bound
    start()
    st.flush_run_log(spark, work)
    st.flush_run_log(spark, work)
    found = {r.run_id: r for r in st.read_run_log(spark, work).collect()}
    assert found[1] == first[0] and found[2].sample_count == 1 and st.read_run_log(spark, work).count() == 2


def test_copies_count_once_across_batches_without_a_state_store(spark, scratch):
    from shoplens.operators import telemetry
    runs, src, out, ck = (posixpath.join(scratch, p) for p in ("runs", "in", "out", "ck"))
    logged = spark.createDataFrame([(k, "load", dt.datetime(2025, 1, 1), 1, None) for k in (1, 2)], schemas.JOB_RUNS)
    logged.write.parquet(runs)
    rows = _samples([(i * 1_000_000, 10.0 + i) for i in range(6)], run=1)
    rows += _samples([(i * 1_000_000, 50.0 + i) for i in range(6)], run=3, first=6)
    start = lambda: st.start_run_records(spark, runs, src, out, ck, files_per_batch=1)
    for part in (rows, rows[4:8] + _samples([(9_000_000, 99.0)], run=1, first=20), rows[:1]):  # the last two bring copies
        _stage(spark, src, part, schemas.RESOURCE_SAMPLES, parts=2)
        query = start()
        drain(query)
        assert query.lastProgress["stateOperators"] == []
    whole = spark.read.parquet(src)
    expected = telemetry.run_records(logged, telemetry.resource_summary(whole))
    assert sorted(map(tuple, st.read_records(spark, out).collect())) == sorted(map(tuple, expected.collect()))


def test_relative_change_stores_no_file_per_chunk(spark, scratch):
    src, work, ck = (posixpath.join(scratch, p) for p in ("in", "work", "ck"))
    _stage(spark, src, _samples([(i * 60_000_000, 100.0 + i) for i in range(300)]), schemas.RESOURCE_SAMPLES, parts=1)
    drain(st.start_relative_change(spark, src, work, ck))
    stored = [name for _, _, names in os.walk(posixpath.join(work, "samples")) for name in names if name.endswith(".parquet")]
    assert len(stored) <= 4
    assert st.read_relative_change(spark, work).count() == 300


def test_live_report_adds_batches_up_without_a_state_store(spark, scratch):
    from shoplens.operators.report import business_report
    from shoplens.plans.report import REPORT_SCHEMA
    catalog, shoppers = _dims(spark)
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # shipments and returns made up for the test
    feeds = {"purchases": LINES,
             "fulfilments": [(f"s{i}", "a", ("Ox", "Elk", None)[i % 3], None, "delivered", None, at, i) for i in range(7)],
             "refunds": [(f"r{i}", "a", 1, ("broken", None)[i % 2], Decimal("1.25"), i) for i in range(5)]}
    paths, out = {name: posixpath.join(scratch, name) for name in feeds}, posixpath.join(scratch, "out")
    for name, rows in feeds.items():
        _stage(spark, paths[name], rows, schemas.TABLES[name], parts=2)
    query = ss.start_business_report(spark, paths, catalog, shoppers, out, posixpath.join(scratch, "ck"), files_per_batch=1)
    drain(query)
    assert query.lastProgress["stateOperators"] == []
    expected = business_report(spark.createDataFrame(LINES, schemas.PURCHASES), catalog, shoppers,
                               *[spark.createDataFrame(feeds[name], schemas.TABLES[name]) for name in ("fulfilments", "refunds")])
    assert spark.read.schema(REPORT_SCHEMA).json(posixpath.join(out, "report")).collect() == expected.collect()
