"""What the feeds know about each customer: a profile over all five, and how many return after their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.flags import DELAYED, shipment_class
from shoplens.operators.dimensions import current_customer_names, latest_by_key
from shoplens.operators.sales import AMOUNT, line_amount, of_listed_customers


def _sales_by_customer(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Lines, dates, spend and best category per customer, summed per category first."""
    current = latest_by_key(catalog.select("id", "category", "price", "seq"), "id").select(
        F.col("id").alias("product_id"), "category", "price")
    by_category = (purchases.join(current, "product_id").groupBy("customer_id", "category")
                   .agg(F.count("*").alias("lines"), F.min("date").alias("first_order"), F.max("date").alias("last_order"),
                        F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("total"), F.min("seq").alias("first_seq"),
                        F.min(F.when(F.col("price").isNull(), F.col("product_id"))).alias("unpriced")))
    best = F.max_by(F.struct("category"), F.struct("total", -F.col("first_seq")))
    totals = by_category.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.sum("total").alias("total"), best["category"].alias("top_category"), F.min("unpriced").alias("unpriced"))
    return of_listed_customers(totals, shoppers)


def _after_sales_by_customer(purchases: DataFrame, catalog: DataFrame, fulfilments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Shipments and refunds per customer; each row counts once, however often its order line was delivered."""
    delayed = shipment_class(F.col("status"), F.col("late")) == DELAYED
    shipped = fulfilments.groupBy("order_id").agg(F.count("*").alias("shipments"), F.count_if(delayed).alias("delayed_shipments"))
    returned = refunds.groupBy("order_id").agg(F.sum("refund").alias("refund"))
    orders = (purchases.join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_semi")
              .select(F.col("id").alias("order_id"), "customer_id").distinct())
    return (orders.join(shipped.unionByName(returned, allowMissingColumns=True), "order_id").groupBy("customer_id")
            .agg(*[F.sum(name).alias(name) for name in ("shipments", "delayed_shipments", "refund")]))


def customer_profile(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, fulfilments: DataFrame,
                     refunds: DataFrame) -> DataFrame:
    """One row per customer id, with or without orders.

    Orders are valid lines at current prices. ``top_category`` has the largest spend, of equals the
    earliest line. A shipment or return belongs to the customers of the order it names.
    """
    none = F.lit(0).cast(AMOUNT)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (current_customer_names(shoppers)
            .join(_sales_by_customer(purchases, catalog, shoppers), "customer_id", "left")
            .join(_after_sales_by_customer(purchases, catalog, fulfilments, refunds), "customer_id", "left")
            .select("customer_id", "customer_name", count("lines"), "first_order", "last_order",
                    F.coalesce("total", none).cast("double").alias("total_spent"), "top_category",
                    count("shipments"), count("delayed_shipments"),
                    F.coalesce("refund", none).cast("double").alias("total_refund_amount")))


def customer_retention(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per cohort, the customers of one first month, and later month: how many of them ordered.

    Lines shrink to one row per customer and month before anything else, and customers are checked
    there. Lines of unknown products or without a date don't count.
    """
    active = (purchases.where(F.col("date").isNotNull())
              .join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_semi")
              .select("customer_id", F.trunc("date", "month").alias("month")).distinct()
              .join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    months = active.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    cohorts = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
               .groupBy("cohort", "month").agg(F.count("*").alias("customers")))
    sizes = cohorts.where(F.col("cohort") == F.col("month")).select("cohort", F.col("customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort").select("cohort", "month", "cohort_size", "customers",
                                                (F.col("customers") / F.col("cohort_size")).alias("retention"))
