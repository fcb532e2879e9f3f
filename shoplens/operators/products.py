"""How products and categories sell: monthly category sales, revenue less refunds, and how long stock lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.dimensions import current_product_names, latest_by_key
from shoplens.operators.sales import AMOUNT, line_amount, of_known_customers, of_listed_customers, product_totals


def monthly_category_sales(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per calendar month and current category: valid lines, distinct customers, revenue and its change.

    ``revenue_change`` compares with the calendar month just before. It is null if the
    category sold nothing then, and for lines without a date, which form a month null.
    Lines are summed per month, category and customer first: this makes the distinct count a
    plain one, and lets customers be checked on the sums instead of on every line.
    """
    current = latest_by_key(catalog.select("id", "category", "price", "seq"), "id").select(
        F.col("id").alias("product_id"), "category", "price")
    by_customer = (purchases.join(current, "product_id")
                   .groupBy(F.trunc("date", "month").alias("month"), "category", "customer_id")
                   .agg(F.count("*").alias("lines"), F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("total"),
                        F.min(F.when(F.col("price").isNull(), F.col("product_id"))).alias("unpriced")))
    months = of_listed_customers(by_customer, shoppers).groupBy("month", "category").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("customers"), F.sum("total").alias("total"))
    before = Window.partitionBy("category").orderBy("month")
    change = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.col("total") - F.lag("total").over(before))
    return months.select("month", "category", "lines", "customers", F.col("total").cast("double").alias("total_revenue"),
                         change.cast("double").alias("revenue_change"))


def net_product_revenue(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product that was sold or returned: revenue, returns, refunds and what remains.

    Both sides are one row per product before they meet in a full outer join. A return
    counts for the product it names, whatever its order held.
    """
    returned = refunds.groupBy("product_id").agg(F.count("*").alias("returns"), F.sum("refund").alias("refunded"))
    both = product_totals(purchases, catalog, shoppers).select("product_id", "total").join(returned, "product_id", "full")
    none = F.lit(0).cast(AMOUNT)
    revenue, refunded = F.coalesce("total", none), F.coalesce("refunded", none)
    return (both.join(current_product_names(catalog), "product_id", "left")
            .select("product_id", "product_name", revenue.cast("double").alias("total_revenue"),
                    F.coalesce("returns", F.lit(0)).cast("long").alias("total_returns"),
                    refunded.cast("double").alias("total_refund_amount"), (revenue - refunded).cast("double").alias("net_revenue")))


#: Days whose sales stand for the present rate of sale.
RECENT_DAYS = 28


def stock_outlook(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Per product: current stock, units sold in the last ``days`` days, and how many days the stock will last.

    The period ends with the latest date of any valid line. Units are summed per product and day
    first, so the latest date is found on these sums. ``days_left`` is null without stock data or sales.
    """
    products = latest_by_key(catalog.select("id", "name", "stock", "seq"), "id").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "stock")
    lines = purchases.where(F.col("date").isNotNull()).select("customer_id", "product_id", "quantity", "date", "seq")
    daily = (of_known_customers(lines, shoppers).groupBy("product_id", "date").agg(F.sum("quantity").alias("units"))
             .join(products.select("product_id"), "product_id", "left_semi"))
    latest = daily.agg(F.max("date").alias("latest"))
    sold = (daily.join(F.broadcast(latest), F.col("date") > F.date_sub("latest", days))  # one row
            .groupBy("product_id").agg(F.sum("units").alias("units_sold")))
    units = F.coalesce("units_sold", F.lit(0)).cast("long")
    return products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock", units.alias("units_sold"),
        F.when(units > 0, F.col("stock") * days / units).alias("days_left"))
