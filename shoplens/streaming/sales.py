"""Streaming forms of the sales jobs.

Order lines arrive as a stream; the catalogue and the customer list are static
tables read when the job starts. Totals per customer and product are worked out for each
micro-batch and added to a stored table. Rankings and the live report also read back
the new total of every key that a batch changed. Results
after the last batch equal the batch jobs whatever the batch sizes: totals
are exact decimal sums and first_seq is a minimum, both independent of order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import report, sales
from shoplens.operators.dimensions import current_customer_names, current_prices, current_product_names
from shoplens.operators.fulfilment import in_first_seen_order
from shoplens.functions.flags import DELAYED, ON_TIME, shipment_class
from shoplens.plans.merges import (customer_totals_store, product_totals_store, stored_customer_spend,
                                   stored_product_revenue)
from shoplens.sources import sinks
from shoplens.sources.store import StoredTable
from shoplens.streaming.topk import IncrementalTopK
from shoplens.streaming.common import read_changes, read_feed_stream, running_totals, start_append, start_each_batch, static


def priced_line_stream(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Valid streamed lines with their exact amount (static sides read once)."""
    return sales.priced_orders(purchases, catalog, shoppers, prepare=static)


def _start_totals(spark: SparkSession, store: StoredTable, totals: Callable[[DataFrame], DataFrame], purchases_path: str,
                  checkpoint: str, trigger: dict | None, files_per_batch: int | None) -> StreamingQuery:
    """Adds each micro-batch's own totals to ``store`` under the batch's number, so a replayed batch adds nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.merge(totals(batch), str(batch_id))
    return start_each_batch(read_feed_stream(spark, "purchases", purchases_path, files_per_batch), write, checkpoint, trigger)


def start_customer_spend(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                         shoppers: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = None
                         ) -> StreamingQuery:
    """Keep per-customer spend as a stored table in ``out_dir`` (read it with
    :func:`read_customer_spend`).

    A batch is summed per customer before anything is joined by customer, so a customer with
    most of its lines costs no task more than others.
    """
    catalog, shoppers = static(catalog.select("id", "price", "seq")), static(shoppers.select("id", "seq"))
    return _start_totals(spark, customer_totals_store(spark, out_dir), lambda lines: sales.customer_totals(lines, catalog, shoppers),
                         purchases_path, checkpoint, trigger, files_per_batch)


def read_customer_spend(spark: SparkSession, out_dir: str) -> DataFrame:
    return stored_customer_spend(customer_totals_store(spark, out_dir))


def start_product_revenue(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                          shoppers: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None
                          ) -> StreamingQuery:
    """Keep per-product revenue as a stored table in ``out_dir`` (read it with
    :func:`read_product_revenue`); the lines of one customer are spread over tasks."""
    catalog, shoppers = static(catalog.select("id", "price", "seq")), static(shoppers.select("id"))
    return _start_totals(spark, product_totals_store(spark, out_dir),
                         lambda lines: sales.revenue_of(sales.of_known_customers(lines, shoppers), catalog),
                         purchases_path, checkpoint, trigger, files_per_batch)


def read_product_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return stored_product_revenue(product_totals_store(spark, out_dir))


def _added_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up the totals of equal keys; of ``first_seq`` and ``unpriced`` the smallest stays."""
    return lambda parts: parts.groupBy(*keys).agg(*[(F.min if c in ("first_seq", "unpriced") else F.sum)(c).cast(parts.schema[c].dataType).alias(c)
                                                    for c in parts.columns if c not in keys])


def start_top_customers(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                        shoppers: DataFrame, out_dir: str, checkpoint: str, k: int = 5,
                        trigger: dict | None = None, files_per_batch: int | None = None
                        ) -> StreamingQuery:
    """Keep the top ``k`` customers published per batch under ``out_dir``
    (read with ``read_published``). Each batch's totals are stored with the checkpoint;
    each batch folds only the customers it changed into an exact incremental
    top-k (:mod:`shoplens.streaming.topk`), so a customer that drops out
    leaves the output. Customer ids are checked on the totals, so the lines of one
    customer are summed before they meet in a task."""
    lines = read_feed_stream(spark, "purchases", purchases_path, files_per_batch)
    prices, totals_dir = static(current_prices(catalog)), posixpath.join(checkpoint, "totals")
    listed = static(shoppers.select("id", "seq"))
    ranking = IncrementalTopK(spark, posixpath.join(out_dir, "_ranking"), "customer_id", k)
    names = static(current_customer_names(shoppers))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = running_totals(spark, sales.customer_sums(batch, prices), totals_dir, batch_id, ["customer_id"], _added_up("customer_id"))
        (ranking.update(sales.of_listed_customers(changed, listed), batch_id).join(names, "customer_id", "left")
         .select("position", "customer_id", "customer_name",
                 F.col("total").cast("double").alias("total_spent"))
         .write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch={batch_id}")))
    return start_each_batch(lines, write, checkpoint, trigger)


def start_top_products(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                       shoppers: DataFrame, out_dir: str, checkpoint: str, k: int = 5,
                       trigger: dict | None = None, files_per_batch: int | None = None
                       ) -> StreamingQuery:
    """Keep the top ``k`` products published per batch under ``out_dir``,
    maintained like :func:`start_top_customers`."""
    lines = priced_line_stream(read_feed_stream(spark, "purchases", purchases_path, files_per_batch),
                               catalog, shoppers)
    ranking = IncrementalTopK(spark, posixpath.join(out_dir, "_ranking"), "product_id", k)
    names = static(current_product_names(catalog))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("product_id").agg(F.sum("amount").alias("total"), F.min("seq").alias("first_seq"))
        changed = running_totals(spark, totals, posixpath.join(checkpoint, "totals"), batch_id, ["product_id"], _added_up("product_id"))
        (ranking.update(changed, batch_id).join(names, "product_id", "left")
         .select("position", F.col("product_id").cast("string").alias("product_id"),
                 "product_name", F.col("total").cast("double").alias("total_revenue"))
         .write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch={batch_id}")))
    return start_each_batch(lines, write, checkpoint, trigger)


def start_order_intake(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                       shoppers: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None, files_per_batch: int | None = None
                       ) -> StreamingQuery:
    """Append valid lines to ``out_dir/outcome=curated`` and the rest, with
    their problem, to ``out_dir/outcome=quarantine``, exactly once."""
    stream = read_feed_stream(spark, "purchases", purchases_path, files_per_batch)
    rows = sales.order_intake(stream, catalog, shoppers, prepare=static).withColumn(
        "outcome", F.when(F.col("problem").isNull(), "curated").otherwise("quarantine"))
    return start_append(rows, out_dir, checkpoint, trigger, partition_by="outcome")


def read_order_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    from shoplens import schemas
    return spark.read.parquet(out_dir).select(*schemas.PURCHASES.fieldNames(), "problem")


def start_orphan_orders(spark: SparkSession, purchases_path: str, catalog: DataFrame,
                        shoppers: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, files_per_batch: int | None = None
                        ) -> StreamingQuery:
    """Append every orphan (line, missing dimension) to ``out_dir``, exactly once."""
    stream = read_feed_stream(spark, "purchases", purchases_path, files_per_batch)
    rows = sales.orphan_orders(stream, catalog, shoppers, prepare=static)
    return start_append(rows, out_dir, checkpoint, trigger)


# Business report: one query over the three feeds. Each input row becomes a
# tagged contribution; one aggregation of each batch gives every section's groups.
_KINDS = ("customer", "product", "carrier", "reason")


def _contributions(purchases: DataFrame, fulfilments: DataFrame, refunds: DataFrame,
                   catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    lines = priced_line_stream(purchases, catalog, shoppers)
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    amount = F.col("amount").cast(sales.AMOUNT)
    by_line = lines.select(
        F.explode(F.array(
            F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("customer_id"),
                     none_l.alias("product_id")),
            F.struct(F.lit("product").alias("kind"), none_s.alias("customer_id"),
                     F.col("product_id").alias("product_id")))).alias("k"),
        amount.alias("amount"), "seq")
    sales_rows = by_line.select("k.kind", "k.customer_id", "k.product_id", none_s.alias("label"),
                                "amount", zero.alias("on_time"), zero.alias("delayed"), "seq")
    cls = shipment_class(F.col("status"), F.col("late"))
    ship_rows = fulfilments.select(
        F.lit("carrier").alias("kind"), none_s.alias("customer_id"), none_l.alias("product_id"),
        F.col("carrier").alias("label"), F.lit(None).cast(sales.AMOUNT).alias("amount"),
        F.when(cls == ON_TIME, 1).otherwise(0).cast("long").alias("on_time"),
        F.when(cls == DELAYED, 1).otherwise(0).cast("long").alias("delayed"), "seq")
    refund = F.when(F.col("refund").isNull(), F.raise_error(F.lit("a return has no refund amount"))
                    ).otherwise(F.col("refund")).cast(sales.AMOUNT)
    return_rows = refunds.select(
        F.lit("reason").alias("kind"), none_s.alias("customer_id"), none_l.alias("product_id"),
        F.col("reason").alias("label"), refund.alias("amount"), zero.alias("on_time"),
        zero.alias("delayed"), "seq")
    return sales_rows.unionByName(ship_rows).unionByName(return_rows)


def _label_sections(labels: DataFrame) -> dict[str, DataFrame]:
    carriers = in_first_seen_order(labels.where(F.col("kind") == "carrier").select(
        F.col("label").alias("carrier"), "count", "on_time", "delayed", "first_seq")).select(
        "position", F.col("count").alias("total_shipments"),
        F.col("on_time").alias("on_time_deliveries"), F.col("delayed").alias("delayed_shipments"),
        "carrier", (F.col("count") - F.col("on_time") - F.col("delayed")).alias("undelivered_shipments"))
    reasons = in_first_seen_order(labels.where(F.col("kind") == "reason").select(
        F.col("label").alias("reason"), "count", "total", "first_seq")).select(
        "position", "reason", F.col("count").alias("total_returns"),
        F.col("total").cast("double").alias("total_refund_amount"))
    return {"shipping_performance_by_carrier": carriers, "return_reason_analysis": reasons}


def start_business_report(spark: SparkSession, paths: dict[str, str], catalog: DataFrame,
                          shoppers: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None
                          ) -> StreamingQuery:
    """Keep the report document in ``out_dir/report`` current: purchases,
    fulfilments and refunds stream in (``paths``) and the document is
    rewritten after each micro-batch.

    Each batch's groups of all four sections are stored with the checkpoint and only those
    that it changed are read back: customer and product totals feed
    exact incremental top-5 lists (:mod:`shoplens.streaming.topk`), and
    carrier and reason groups a small change log of labels.
    """
    purchases = read_feed_stream(spark, "purchases", paths["purchases"], files_per_batch)
    fulfilments = read_feed_stream(spark, "fulfilments", paths["fulfilments"], files_per_batch)
    refunds = read_feed_stream(spark, "refunds", paths["refunds"], files_per_batch)
    rows = _contributions(purchases, fulfilments, refunds, catalog, shoppers)
    keys = ["kind", "customer_id", "product_id", "label"]
    customers = IncrementalTopK(spark, posixpath.join(out_dir, "_customers"), "customer_id")
    products = IncrementalTopK(spark, posixpath.join(out_dir, "_products"), "product_id")
    labels_dir = posixpath.join(out_dir, "_labels")
    doc_dir = posixpath.join(out_dir, "report")
    customer_names, product_names = static(current_customer_names(shoppers)), static(current_product_names(catalog))

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total"), F.sum("on_time").alias("on_time"),
            F.sum("delayed").alias("delayed"), F.min("seq").alias("first_seq"))
        changed = running_totals(spark, own, posixpath.join(checkpoint, "groups"), batch_id, keys, _added_up(*keys))
        top_c = customers.update(changed.where(F.col("kind") == "customer")
                                 .select("customer_id", "total", "first_seq"), batch_id)
        top_p = products.update(changed.where(F.col("kind") == "product")
                                .select("product_id", "total", "first_seq"), batch_id)
        (changed.where(F.col("kind").isin("carrier", "reason"))
         .select("kind", "label", "count", "total", "on_time", "delayed", "first_seq")
         .write.mode("overwrite").parquet(posixpath.join(labels_dir, f"batch={batch_id}")))
        labels = read_changes(spark, labels_dir, ["kind", "label"])
        sections = {
            "top_5_customers_by_total_spend": top_c.join(
                customer_names, "customer_id", "left").select(
                "position", "customer_id", "customer_name",
                F.col("total").cast("double").alias("total_spent")),
            "top_5_products_by_revenue": top_p.join(
                product_names, "product_id", "left").select(
                "position", F.col("product_id").cast("string").alias("product_id"), "product_name",
                F.col("total").cast("double").alias("total_revenue")),
            **_label_sections(labels),
        }
        sinks.write_document(report.report_document(report.assemble(sections)), doc_dir)
    return start_each_batch(rows, write, checkpoint, trigger)
