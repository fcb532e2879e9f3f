"""The batch report for every order date at once, each date judged on its own.

All dates share one plan. The order lines are checked and priced once and grouped three
ways in one aggregate: per date, per date and customer, per date and product. Shipments and returns
join the orders together and share a second aggregate. Ranks are taken within each date,
and the short lists that remain are folded into one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.flags import DELAYED, ON_TIME, shipment_class
from shoplens.operators.dimensions import (current_customer_names, current_prices, current_product_names,
                                           id_markers)
from shoplens.operators.report import SECTIONS
from shoplens.operators.sales import line_amount

CUSTOMER, PRODUCT, CARRIER, REASON = SECTIONS
#: What ``grouping_id`` gives for the groupings of (date, customer_id, product_id).
_RUN, _BY_CUSTOMER, _BY_PRODUCT = 0b011, 0b001, 0b010


def _sales_by_date(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per date, and per date with customer or product: exact total, first line, and the first faulty lines."""
    lines = (purchases.select("date", "customer_id", "product_id", "quantity", "seq")
             .join(current_prices(catalog), "product_id", "left")
             .join(id_markers(shoppers, "customer_id", "_customer"), "customer_id", "left"))
    keys = [F.col(name) for name in ("date", "customer_id", "product_id")]
    return lines.groupingSets([keys[:1], keys[:2], [keys[0], keys[2]]], *keys).agg(
        F.grouping_id().alias("grouping"),
        F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("total"),
        F.min("seq").alias("first_seq"),
        F.min(F.when(F.col("price").isNull(), F.col("seq"))).alias("no_price"),
        F.min(F.when(F.col("_customer").isNull(), F.col("seq"))).alias("no_customer"))


def _best_sellers(sales: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int) -> DataFrame:
    """One row per date with its faults, and the ``k`` best customers and products of each date with their names."""
    rank = Window.partitionBy("date", "grouping").orderBy(F.col("total").desc(), "first_seq")
    best = sales.withColumn("position", F.row_number().over(rank)).where(F.col("position") <= k)
    section = F.when(F.col("grouping") == _BY_CUSTOMER, CUSTOMER).when(F.col("grouping") == _BY_PRODUCT, PRODUCT)
    ids = F.coalesce("customer_id", F.col("product_id").cast("string"))
    names = (current_customer_names(shoppers).select(F.lit(CUSTOMER).alias("section"), F.col("customer_id").alias("label"),
                                                     F.col("customer_name").alias("name"))
             .unionByName(current_product_names(catalog).select(
                 F.lit(PRODUCT).alias("section"), F.col("product_id").cast("string").alias("label"),
                 F.col("product_name").alias("name"))))
    return (best.withColumns({"section": section, "label": ids}).join(names, ["section", "label"], "left")
            .select("date", "section", "position", "label", "name", F.col("total").cast("double").alias("amount"),
                    *[F.when(F.col("grouping") == _RUN, F.col(name)).alias(name) for name in ("no_price", "no_customer")]))


def _after_sales(purchases: DataFrame, fulfilments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Carriers and return reasons of each date in first-seen order, with their counts."""
    cls = shipment_class(F.col("status"), F.col("late"))
    events = (fulfilments.select("order_id", "seq", F.lit(CARRIER).alias("section"), F.col("carrier").alias("label"),
                                 cls.alias("cls"), F.lit(None).cast(refunds.schema["refund"].dataType).alias("refund"))
              .unionByName(refunds.select("order_id", "seq", F.lit(REASON).alias("section"), F.col("reason").alias("label"),
                                          F.lit(None).cast("string").alias("cls"), "refund")))
    orders = purchases.select(F.col("id").alias("order_id"), "date").distinct()
    groups = events.join(orders, "order_id").groupBy("date", "section", "label").agg(
        F.count("*").alias("count"), F.count_if(F.col("cls") == ON_TIME).alias("on_time"),
        F.count_if(F.col("cls") == DELAYED).alias("delayed"), F.sum("refund").cast("double").alias("amount"),
        F.min("seq").alias("first_seq"))
    seen = Window.partitionBy("date", "section").orderBy("first_seq")
    return groups.withColumn("position", F.row_number().over(seen)).drop("first_seq")


def _entries() -> dict[str, Column]:
    """One section entry each, with the field names of the report."""
    c = F.col
    return {
        CUSTOMER: F.struct(c("label").alias("customer_id"), c("name").alias("customer_name"), c("amount").alias("total_spent")),
        PRODUCT: F.struct(c("label").alias("product_id"), c("name").alias("product_name"), c("amount").alias("total_revenue")),
        CARRIER: F.struct(c("count").alias("total_shipments"), c("on_time").alias("on_time_deliveries"),
                          c("delayed").alias("delayed_shipments"), c("label").alias("carrier"),
                          (c("count") - c("on_time") - c("delayed")).alias("undelivered_shipments")),
        REASON: F.struct(c("label").alias("reason"), c("count").alias("total_returns"), c("amount").alias("total_refund_amount")),
    }


def daily_reports(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, fulfilments: DataFrame,
                  refunds: DataFrame, k: int = 5) -> DataFrame:
    """One strict report per order date, the null date included.

    A date's report covers its order lines and the shipments and returns of those orders. It
    stops at the first line whose product is unknown or has no current price or, without
    such a line, at the first whose customer is unknown: ``stopped_at`` is that line's seq,
    ``status`` says why, and the four lists are null. Other dates go on.
    """
    rows = _best_sellers(_sales_by_date(purchases, catalog, shoppers), catalog, shoppers, k).unionByName(
        _after_sales(purchases, fulfilments, refunds), allowMissingColumns=True)
    lists = [F.transform(F.array_sort(F.collect_list(F.when(F.col("section") == name, F.struct("position", entry.alias("row"))))),
                         lambda x: x["row"]).alias(name) for name, entry in _entries().items()]
    runs = rows.groupBy("date").agg(F.min("no_price").alias("no_price"), F.min("no_customer").alias("no_customer"), *lists)
    stopped = F.coalesce("no_price", "no_customer")
    what = F.when(F.col("no_price").isNotNull(), "a product without a current price").otherwise("an unknown customer")
    status = F.when(stopped.isNull(), "success").otherwise(
        F.concat(F.lit("failed: order line "), stopped.cast("string"), F.lit(" names "), what))
    return runs.select("date", status.alias("status"), stopped.alias("stopped_at"),
                       *[F.when(stopped.isNull(), F.col(name)).alias(name) for name in SECTIONS])
