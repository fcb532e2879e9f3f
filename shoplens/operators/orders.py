"""What became of each order: its shipments, returns and refunds, and whether the refunds are plausible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.flags import shipment_class
from shoplens.operators.dimensions import current_prices, latest_by_key
from shoplens.operators.sales import AMOUNT, line_amount


def shipments_by_order(fulfilments: DataFrame) -> DataFrame:
    """Per order: number of shipments, earliest dispatch, and carrier and class of the latest shipment.

    The latest has the largest seq, of equals the largest id. Only its class is worked out.
    """
    last = F.max_by(F.struct("carrier", "status", "late"), F.struct("seq", "id"))
    return (fulfilments.groupBy("order_id")
            .agg(F.count("*").alias("shipments"), F.min("shipped_at").alias("first_shipped_at"), last.alias("last"))
            .select("order_id", "shipments", "first_shipped_at", F.col("last.carrier").alias("last_carrier"),
                    shipment_class(F.col("last.status"), F.col("last.late")).alias("last_class")))


def returns_by_order(refunds: DataFrame) -> DataFrame:
    """Per order: number of returns and their exact refund."""
    return refunds.groupBy("order_id").agg(F.count("*").alias("returns"), F.sum("refund").cast(AMOUNT).alias("total_refund_amount"))


def order_tracking(purchases: DataFrame, fulfilments: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order id: its newest line, what was shipped and what came back.

    Each feed is reduced to one row per order before the joins, so shipments and returns
    never multiply each other, and all three sides are partitioned by order id once.
    Shipments and returns of unknown orders are left out.
    """
    orders = latest_by_key(purchases.select("id", "customer_id", "product_id", "quantity", "date", "seq"), "id").select(
        F.col("id").alias("order_id"), "customer_id", "product_id", "quantity", "date")
    return (orders.join(shipments_by_order(fulfilments), "order_id", "left")
            .join(returns_by_order(refunds), "order_id", "left")
            .select("order_id", "customer_id", "product_id", "quantity", "date",
                    F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"), "first_shipped_at", "last_carrier",
                    "last_class", F.coalesce("returns", F.lit(0)).cast("long").alias("returns"),
                    F.coalesce("total_refund_amount", F.lit(0).cast(AMOUNT)).alias("total_refund_amount")))


def refund_audit(purchases: DataFrame, catalog: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every return beside the order it names.

    ``refunded_to_date`` adds up the order's refunds so far, by seq, and ``over_refunded`` says whether
    they exceed what the order costs at the current price. Without the order, or without
    a price, what can't be known is null. Orders and products are one row each before they
    are joined, so every return stays one row.
    """
    orders = latest_by_key(purchases.select("id", "product_id", "quantity", "seq"), "id").select(
        F.col("id").alias("order_id"), F.col("product_id").alias("ordered"), "quantity", F.lit(True).alias("known"))
    prices = current_prices(catalog).withColumnRenamed("product_id", "ordered")
    so_far = F.sum("refund").over(Window.partitionBy("order_id").orderBy("seq"))
    amount, refunded = line_amount(F.col("quantity"), F.col("price")).cast(AMOUNT), F.col("refunded_to_date")
    return (refunds.select("id", "order_id", "product_id", "refund", so_far.cast(AMOUNT).alias("refunded_to_date"))
            .join(orders, "order_id", "left").join(prices, "ordered", "left")
            .select("id", "order_id", "product_id", "refund", F.coalesce("known", F.lit(False)).alias("order_known"),
                    F.when(F.col("known"), F.col("ordered").eqNullSafe(F.col("product_id"))).alias("same_product"),
                    amount.alias("order_amount"), refunded, (refunded > amount).alias("over_refunded")))
