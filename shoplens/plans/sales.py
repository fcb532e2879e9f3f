"""Sales jobs over a folder of feeds: current dimensions, order validation,
spend and revenue totals, top-k lists and their reconciliation.

Each job takes a SparkSession and the folder holding the Parquet feeds and
returns a lazy DataFrame.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import customers, dimensions, identities, products, sales
from shoplens.session import output_folder
from shoplens.sources import sinks
from shoplens.sources.tables import Feeds
from shoplens.sources.versions import new_run, newest_run


def _orders(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    return feeds.purchases, feeds.product_catalog, feeds.shoppers


def latest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id, the catalogue row that arrived last, taken whole."""
    return dimensions.latest_catalog(Feeds(spark, folder).product_catalog)


def latest_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id, the customer row that arrived last, taken whole."""
    return dimensions.latest_shoppers(Feeds(spark, folder).shoppers)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines naming an unknown product or customer, one row per miss."""
    f = Feeds(spark, folder)
    return sales.orphan_orders(f.purchases, f.product_catalog, f.shoppers)


def priced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines with current price and exact amount."""
    f = Feeds(spark, folder)
    return sales.priced_orders(f.purchases, f.product_catalog, f.shoppers)


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total spend and first valid line per customer."""
    return sales.customer_spend(*_orders(Feeds(spark, folder)))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total revenue and first valid line per product."""
    return sales.product_revenue(*_orders(Feeds(spark, folder)))


def named_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.named_customer_spend(*_orders(Feeds(spark, folder)))


def named_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.named_product_revenue(*_orders(Feeds(spark, folder)))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five biggest spenders, ties to the earlier first valid line."""
    return sales.top_customers(*_orders(Feeds(spark, folder)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the most revenue, ties to the earlier first line."""
    return sales.top_products(*_orders(Feeds(spark, folder)))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and orphan line counts; spend and revenue grand totals."""
    return sales.sales_reconciliation(*_orders(Feeds(spark, folder)))


def run_order_intake(spark: SparkSession, purchases: DataFrame, catalog: DataFrame,
                     shoppers: DataFrame, out_dir: str) -> DataFrame:
    """Validate the order feed in one pass: valid lines land in
    ``out_dir/orders/outcome=curated`` and the rest, with their problem, in
    ``out_dir/orders/outcome=quarantine``. A rerun replaces both (the job
    owns ``out_dir/orders``). Returns every line with its problem, read back
    from the two outputs."""
    outcome = F.when(F.col("problem").isNull(), "curated").otherwise("quarantine")
    intake = sales.order_intake(purchases, catalog, shoppers).withColumn("outcome", outcome)
    target = posixpath.join(out_dir, "orders")
    sinks.replace_parquet(intake, target, partition_by="outcome")
    return spark.read.schema(intake.schema).parquet(target).select(*purchases.columns, "problem")


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Order intake over the feeds in ``folder``, written as a new run of its lasting output."""
    f = Feeds(spark, folder)
    return run_order_intake(spark, f.purchases, f.product_catalog, f.shoppers,
                            new_run(output_folder(spark, "order_intake", folder)))


def stored_orders(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    """The 'curated' or 'quarantine' output of the newest order intake over ``folder``; no rows if it is empty."""
    run = newest_run(spark, output_folder(spark, "order_intake", folder), "orders")
    kinds = T.StructType([*schemas.PURCHASES, *(T.StructField(name, T.StringType()) for name in ("problem", "outcome"))])
    return (spark.read.schema(kinds).parquet(posixpath.join(run, "orders"))
            .where(F.col("outcome") == outcome).drop("outcome"))


def order_intake_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs order intake and reads both outputs back, each line with the ``output`` that holds it."""
    order_intake(spark, folder)
    curated, quarantine = (stored_orders(spark, folder, name).select(F.lit(name).alias("output"), "*")
                           for name in ("curated", "quarantine"))
    return curated.unionByName(quarantine)


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month and category, with the change from the month before."""
    return products.monthly_category_sales(*_orders(Feeds(spark, folder)))


def net_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue less refunds per product."""
    f = Feeds(spark, folder)
    return products.net_product_revenue(*_orders(f), f.refunds)


def stock_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """How many days the stock of each product lasts at its recent rate of sale."""
    return products.stock_outlook(*_orders(Feeds(spark, folder)))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend, favourite category, delayed shipments and refunds per customer."""
    f = Feeds(spark, folder)
    return customers.customer_profile(*_orders(f), f.fulfilments, f.refunds)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new customers ordered in every later month."""
    return customers.customer_retention(*_orders(Feeds(spark, folder)))


def shopper_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The people behind the customer accounts."""
    return identities.shopper_identities(Feeds(spark, folder).shoppers)


def approx_ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct customers with valid order lines."""
    f = Feeds(spark, folder)
    return sales.approx_ordering_customers(f.purchases, f.product_catalog, f.shoppers)


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a large share of all spend, found in fixed memory per task."""
    from shoplens.operators.heavy_hitters import top_customers_approx
    f = Feeds(spark, folder)
    return top_customers_approx(sales.priced_orders(f.purchases, f.product_catalog, f.shoppers))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with a large share of all revenue, found in fixed memory per task."""
    from shoplens.operators.heavy_hitters import top_products_approx
    f = Feeds(spark, folder)
    return top_products_approx(sales.priced_orders(f.purchases, f.product_catalog, f.shoppers))
