"""Merged stored tables equal the one-shot results whatever the batching, and
a batch merged twice changes nothing."""

from __future__ import annotations

import posixpath
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import merges, job_sql
from shoplens.sources.tables import Feeds

from conftest import compare_with_sql


def _ranges(df, parts):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // parts + 1
    return [(lo + i * width, min(hi, lo + (i + 1) * width - 1)) for i in range(parts)]


def test_catalog_merge_in_batches(spark, sf001, scratch):
    feed = Feeds(spark, sf001).product_catalog
    store = merges.catalog_store(spark, posixpath.join(scratch, "catalog"))
    ranges = _ranges(feed, 3)
    for a, b in ranges:
        assert merges.merge_catalog_batch(store, feed.where(F.col("seq").between(a, b)), a, b)
    assert not merges.merge_catalog_batch(store, feed.where(F.col("seq").between(*ranges[0])),
                                          *ranges[0])
    compare_with_sql(store.current(), job_sql("latest_catalog"), sf001)
    log = store.log().orderBy("seq_min").collect()
    assert [(r.seq_min, r.seq_max) for r in log] == ranges


def test_older_row_never_replaces_newer(spark, scratch):
    store = merges.catalog_store(spark, posixpath.join(scratch, "catalog"))
    schema = "id bigint, name string, category string, price decimal(18,2), stock bigint, seq bigint"
    newer = spark.createDataFrame([(1, "new", None, None, 1, 10)], schema)
    older = spark.createDataFrame([(1, "old", "x", Decimal("5.00"), 2, 3),
                                   (2, "other", None, Decimal("1.00"), 0, 4)], schema)
    merges.merge_catalog_batch(store, newer, 10, 10)
    merges.merge_catalog_batch(store, older, 3, 4)
    rows = {r.id: r for r in store.current().collect()}
    assert rows[1].name == "new" and rows[1].price is None and rows[2].name == "other"


def test_shopper_merge_in_batches(spark, sf001, scratch):
    feed = Feeds(spark, sf001).shoppers
    store = merges.shopper_store(spark, posixpath.join(scratch, "shoppers"))
    for a, b in _ranges(feed, 11):
        merges.merge_shopper_batch(store, feed.where(F.col("seq").between(a, b)), a, b)
    compare_with_sql(store.current(), job_sql("latest_shoppers"), sf001)


def test_a_stopped_merge_is_redone_cleanly(spark, scratch):
    store = merges.customer_totals_store(spark, posixpath.join(scratch, "totals"))
    schema = "customer_id string, total decimal(38,2), first_seq bigint"
    first = spark.createDataFrame([("C1", Decimal("10.00"), 1)], schema)
    second = spark.createDataFrame([("C1", Decimal("5.50"), 7), ("C2", Decimal("1.25"), 8)], schema)
    assert store.merge(first, "seq:1-1", (1, 1))
    # a merge stopped before Spark committed its partition: made-up output left in the staging folder
    second.union(second).write.parquet(posixpath.join(store.root, ".spark-staging-1", "batch_id=x", "seq_min=7", "seq_max=8"))
    assert [r.total for r in store.current().collect()] == [Decimal("10.00")]
    assert store.merge(second, "seq:7-8", (7, 8))
    assert not store.merge(second, "seq:7-8", (7, 8))
    got = {r.customer_id: r.total for r in store.current().collect()}
    assert got == {"C1": Decimal("15.50"), "C2": Decimal("1.25")}


def test_totals_refuse_overlapping_batches(spark, scratch):
    store = merges.customer_totals_store(spark, posixpath.join(scratch, "totals"))
    batch = spark.createDataFrame([("C1", Decimal("10.00"), 1)], "customer_id string, total decimal(38,2), first_seq bigint")
    assert store.merge(batch, "seq:1-10", (1, 10))
    with pytest.raises(ValueError, match="overlaps"):
        store.merge(batch, "seq:1-20", (1, 20))
    assert store.current().first().total == Decimal("10.00")
