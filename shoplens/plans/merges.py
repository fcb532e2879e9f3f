"""Stored tables kept current by merging feed batches.

- the current catalogue and the current customer list, upserted by id: a row
  replaces the stored row of its id only when its seq is larger;
- per-customer spend and per-product revenue totals, to which each batch of
  order lines adds its exact decimal sums.

Every merge writes only its batch's rows, as a partition named after the seq range that
the batch covers; a batch already there is skipped (see :mod:`shoplens.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import sales
from shoplens.sources.store import StoredTable, add_totals, keep_latest

CUSTOMER_TOTALS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("total", sales.AMOUNT),
    T.StructField("first_seq", T.LongType()),
])
PRODUCT_TOTALS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("total", sales.AMOUNT),
    T.StructField("first_seq", T.LongType()),
])


def batch_id(seq_min: int, seq_max: int) -> str:
    """The id of a feed batch: the seq range it covers."""
    return f"seq:{seq_min}-{seq_max}"


def catalog_store(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, schemas.PRODUCT_CATALOG, keep_latest("id"))


def shopper_store(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, schemas.SHOPPERS, keep_latest("id"))


def customer_totals_store(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, CUSTOMER_TOTALS, add_totals("customer_id"), additive=True)


def product_totals_store(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, PRODUCT_TOTALS, add_totals("product_id"), additive=True)


def merge_catalog_batch(store: StoredTable, batch: DataFrame, seq_min: int, seq_max: int) -> bool:
    return store.merge(batch, batch_id(seq_min, seq_max), (seq_min, seq_max))


def merge_shopper_batch(store: StoredTable, batch: DataFrame, seq_min: int, seq_max: int) -> bool:
    return store.merge(batch, batch_id(seq_min, seq_max), (seq_min, seq_max))


def merge_customer_spend_batch(store: StoredTable, lines: DataFrame, catalog: DataFrame,
                               shoppers: DataFrame, seq_min: int, seq_max: int) -> bool:
    """Add one batch of order lines' valid spend to the stored totals."""
    totals = sales.customer_totals(lines, catalog, shoppers)
    return store.merge(totals, batch_id(seq_min, seq_max), (seq_min, seq_max))


def merge_product_revenue_batch(store: StoredTable, lines: DataFrame, catalog: DataFrame,
                                shoppers: DataFrame, seq_min: int, seq_max: int) -> bool:
    """Add one batch of order lines' valid revenue to the stored totals."""
    totals = sales.product_totals(lines, catalog, shoppers)
    return store.merge(totals, batch_id(seq_min, seq_max), (seq_min, seq_max))


def stored_customer_spend(store: StoredTable) -> DataFrame:
    return store.current().select("customer_id", F.col("total").cast("double").alias("total_spent"),
                                  "first_seq")


def stored_product_revenue(store: StoredTable) -> DataFrame:
    return store.current().select("product_id", F.col("total").cast("double").alias("total_revenue"),
                                  "first_seq")
