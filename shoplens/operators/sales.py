"""Order validation, pricing, spend and revenue totals, and the top-k lists.

A *valid* order line names a product id present in the catalogue feed (any row
of the id) and a customer id equal to a shopper id exactly (case and blanks
count). Other lines are left out of every total and listed as orphans.

Totals are exact: amounts are quantity times the current catalogue price in
decimal, summed in decimal and cast to double only on output, so results do not
depend on partitioning or arrival order.

Plan shape. Each total checks on its result what it can. Spend prices the lines,
sums them per customer with a map-side partial aggregate, and checks customer ids
on the totals. Revenue checks customers on the lines, sums quantities per product,
and prices the sums, which is exact because a product has one price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dimensions import (current_customer_names, current_prices,
                                           current_product_names, id_markers, known)

AMOUNT = T.DecimalType(38, 2)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity * price in exact decimal: to the cent for whole quantities and prices in cents,
    with all decimals of both where a source declares more."""
    return quantity * price


def has_price(product_id: Column, orderer: Column) -> Column:
    """Filter condition that fails the job on a null ``price``, whatever columns are read.

    The message names the ``orderer``, a column of the order side, which ties the check to the joined order line: it
    cannot run on catalogue rows that no valid line orders.
    """
    return F.when(F.col("price").isNull(), F.raise_error(F.concat(
        F.lit("no current price for product "), product_id.cast("string"), F.lit(" ordered by "), orderer)
    ).cast("boolean")).otherwise(F.lit(True))


def _as_is(df: DataFrame) -> DataFrame:
    return df


def flag_lines(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
               prepare=_as_is, spread: int = 8) -> DataFrame:
    """Every order line with ``product_known`` and ``customer_known`` flags.

    Two left joins against the distinct id sets; neither can multiply lines. The lines of
    one product or customer are dealt over ``spread`` tasks, each with its own copy of the ids, except in a stream,
    whose batches are small. These copies are never broadcast: Spark would judge them by the size of one, and every task would
    hold all of them. ``prepare`` is applied to each dimension side (a stream materialises its
    static sides once with it).
    """
    spread = 1 if purchases.isStreaming else spread
    part = F.explode(F.array(*[F.lit(k).cast("long") for k in range(spread)])).alias("_part")
    def ids(df: DataFrame, key: str, marker: str) -> DataFrame:
        copies = prepare(id_markers(df, key, marker).select("*", part))
        return copies.hint("merge") if spread > 1 else copies
    return (purchases.withColumn("_part", F.pmod(F.xxhash64(*purchases.columns), F.lit(spread)))
            .join(ids(catalog, "product_id", "_product_known"), ["product_id", "_part"], "left")
            .join(ids(shoppers, "customer_id", "_customer_known"), ["customer_id", "_part"], "left")
            .withColumn("product_known", known("_product_known"))
            .withColumn("customer_known", known("_customer_known"))
            .drop("_product_known", "_customer_known", "_part"))


def order_intake(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
                 prepare=_as_is) -> DataFrame:
    """Every order line with ``problem``: null for a valid line, else
    'unknown_product' (checked first) or 'unknown_customer'."""
    flagged = flag_lines(purchases, catalog, shoppers, prepare)
    problem = (F.when(~F.col("product_known"), F.lit("unknown_product"))
                .when(~F.col("customer_known"), F.lit("unknown_customer")))
    return flagged.select(*purchases.columns, problem.alias("problem"))


def orphan_lines(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
                 prepare=_as_is) -> DataFrame:
    """Whole order lines with ``missing``, one row per line and missing dimension ('product', 'customer')."""
    flagged = flag_lines(purchases, catalog, shoppers, prepare)
    missing = F.array_compact(F.array(
        F.when(~F.col("product_known"), F.lit("product")),
        F.when(~F.col("customer_known"), F.lit("customer"))))
    return (flagged.where(~F.col("product_known") | ~F.col("customer_known"))
                   .select(*purchases.columns, F.explode(missing).alias("missing")))


def orphan_orders(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
                  prepare=_as_is) -> DataFrame:
    """The ids of :func:`orphan_lines`."""
    return orphan_lines(purchases.select("seq", "id", "customer_id", "product_id"), catalog, shoppers, prepare)


def priced_orders(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame,
                  prepare=_as_is) -> DataFrame:
    """Every valid order line with its current price and exact amount."""
    customers = prepare(shoppers.select(F.col("id").alias("customer_id")))
    return (purchases.select("seq", "id", "customer_id", "product_id", "quantity")
            .join(customers, "customer_id", "left_semi")
            .join(prepare(current_prices(catalog)), "product_id", "inner")
            .where(has_price(F.col("product_id"), F.col("customer_id")))
            .select("seq", "id", "customer_id", "product_id", "quantity", "price",
                    line_amount(F.col("quantity"), F.col("price")).alias("amount")))


def strict_orders(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The order lines unchanged; a line for an unknown product or customer fails the
    job, whatever columns are read."""
    def unknown(what: str) -> Column:
        return F.raise_error(F.concat_ws(" ", F.lit(f"unknown {what} in order"), F.col("id"))).cast("boolean")
    accepted = (F.when(~F.col("product_known"), unknown("product"))
                 .when(~F.col("customer_known"), unknown("customer")).otherwise(F.lit(True)))
    return flag_lines(purchases, catalog, shoppers).where(accepted).select(*purchases.columns)


def customer_sums(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines of known products summed per customer id, known or not; ``unpriced`` is a product without a price, if any."""
    return (purchases.join(prices, "product_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("total"),
                 F.min("seq").alias("first_seq"),
                 F.min(F.when(F.col("price").isNull(), F.col("product_id"))).alias("unpriced")))


def customer_totals(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(customer_id, lines, total, first_seq) over valid lines, ``total`` exact in decimal.

    Customer ids are checked on the totals, so the lines are not shuffled for it.
    """
    return of_listed_customers(customer_sums(purchases, current_prices(catalog)), shoppers).select(
        "customer_id", "lines", "total", "first_seq")


def of_listed_customers(totals: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The totals of known customers.

    One with an ``unpriced`` product fails the job; unknown customers need no price.
    """
    listed = shoppers.groupBy(F.col("id").alias("customer_id")).agg(F.max("seq").alias("listed"))
    # Naming the listing keeps the check after the join.
    priced = F.when(F.col("unpriced").isNotNull(), F.raise_error(F.concat_ws(
        " ", F.lit("no current price for product"), F.col("unpriced").cast("string"), F.lit("ordered by"),
        F.col("customer_id"), F.lit("listed at"), F.col("listed").cast("string"))).cast("boolean")
    ).otherwise(F.lit(True))
    return totals.join(listed, "customer_id").where(priced).drop("listed", "unpriced")


def quantity_sum(purchases: DataFrame, catalog: DataFrame) -> Column:
    """Summed quantity, narrow enough to be multiplied by a price without rounding.

    A product of decimals has at most 38 digits and loses decimals beyond that. Fractional
    quantities get the digits that the price leaves free; a larger sum fails the job.
    """
    total, kind = F.sum("quantity"), purchases.schema["quantity"].dataType
    if isinstance(kind, T.DecimalType):
        return total.cast(T.DecimalType(37 - catalog.schema["price"].dataType.precision, kind.scale))
    return total


def product_totals(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(product_id, lines, total, first_seq) over valid lines, ``total`` exact in decimal."""
    return revenue_of(purchases.join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"), catalog)


def revenue_of(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`product_totals` of lines whose customers are known.

    Prices join the summed quantities: a product has one price.
    """
    ordered = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), quantity_sum(lines, catalog).alias("quantity"), F.min("seq").alias("first_seq"))
    return (ordered.join(current_prices(catalog), "product_id")
            .where(has_price(F.col("product_id"), F.concat(F.lit("line "), F.col("first_seq").cast("string"))))
            .select("product_id", "lines",
                    line_amount(F.col("quantity"), F.col("price")).alias("total"), "first_seq"))


#: Tasks over which the lines of one customer are spread.
SPREAD = 16


def of_known_customers(lines: DataFrame, shoppers: DataFrame, spread: int = SPREAD) -> DataFrame:
    """The lines of known customers, however many lines one customer has.

    The customers that occur are checked once each. The known ones, no more than there are lines, are
    then repeated for each of ``spread`` parts, among which every customer's lines are dealt.
    """
    part = F.explode(F.array(*[F.lit(k).cast("long") for k in range(spread)])).alias("_part")
    known = (lines.select("customer_id").distinct()
             .join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select("customer_id", part))
    return lines.withColumn("_part", F.pmod("seq", F.lit(spread))).join(known, ["customer_id", "_part"]).drop("_part")


def customer_spend(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    return customer_totals(purchases, catalog, shoppers).select(
        "customer_id", F.col("total").cast("double").alias("total_spent"), "first_seq")


def product_revenue(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    return product_totals(purchases, catalog, shoppers).select(
        "product_id", F.col("total").cast("double").alias("total_revenue"), "first_seq")


def named_customer_spend(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    return (customer_spend(purchases, catalog, shoppers)
            .join(current_customer_names(shoppers), "customer_id", "left")
            .select("customer_id", "customer_name", "total_spent", "first_seq"))


def named_product_revenue(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    return (product_revenue(purchases, catalog, shoppers)
            .join(current_product_names(catalog), "product_id", "left")
            .select("product_id", "product_name", "total_revenue", "first_seq"))


def top_by_total(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest exact total; ties go to the smaller
    first_seq. Adds ``position`` 1..k. Planned as a top-k (TakeOrderedAndProject),
    so no task ever holds more than k rows per partition."""
    order = [F.col("total").desc(), F.col("first_seq").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_customers(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` customers by spend with their current names."""
    top = top_by_total(customer_totals(purchases, catalog, shoppers), k)
    # Only the k winners need a name: filter the customer feed to their ids
    # (a k-row broadcast) before taking current rows, so the name lookup does
    # not aggregate the whole customer feed.
    wanted = shoppers.join(top.select(F.col("customer_id").alias("id")), "id", "left_semi")
    return (top.join(current_customer_names(wanted), "customer_id", "left")
               .select("position", "customer_id", "customer_name",
                       F.col("total").cast("double").alias("total_spent"))
               .orderBy("position"))


def top_products(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue; the id is returned as its decimal text."""
    top = top_by_total(product_totals(purchases, catalog, shoppers), k)
    wanted = catalog.join(top.select(F.col("product_id").alias("id")), "id", "left_semi")
    return (top.join(current_product_names(wanted), "product_id", "left")
               .select("position", F.col("product_id").cast("string").alias("product_id"),
                       "product_name", F.col("total").cast("double").alias("total_revenue"))
               .orderBy("position"))


def sales_reconciliation(purchases: DataFrame, catalog: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row: valid and orphan line counts, and spend and revenue grand totals
    summed independently from the per-customer and per-product totals.

    Both sides also count valid lines and the job fails if the counts differ.
    """
    dec = AMOUNT
    none_dec, none_long = F.lit(None).cast(dec), F.lit(None).cast("long")
    by_customer = customer_totals(purchases, catalog, shoppers)
    by_product = product_totals(purchases, catalog, shoppers)

    def part(spent, revenue, valid, valid_check, lines_all):
        return [spent.alias("spent"), revenue.alias("revenue"), valid.alias("valid"),
                valid_check.alias("valid_check"), lines_all.alias("all")]
    parts = (by_customer.select(*part(F.col("total"), none_dec, F.col("lines"), none_long, none_long))
             .unionByName(by_product.select(*part(none_dec, F.col("total"), none_long, F.col("lines"),
                                                  none_long)))
             .unionByName(purchases.select(*part(none_dec, none_dec, none_long, none_long,
                                                 F.lit(1).cast("long")))))
    zero = F.lit(0).cast("long")
    agg = parts.agg(F.coalesce(F.sum("valid"), zero).alias("valid_lines"),
                    F.coalesce(F.sum("valid_check"), zero).alias("valid_check"),
                    F.coalesce(F.sum("all"), zero).alias("all_lines"),
                    F.coalesce(F.sum("spent"), F.lit(0).cast(dec)).alias("spent"),
                    F.coalesce(F.sum("revenue"), F.lit(0).cast(dec)).alias("revenue"))
    valid = F.when(F.col("valid_lines") != F.col("valid_check"),
                   F.raise_error(F.lit("customer and product totals count different lines"))
                   ).otherwise(F.col("valid_lines"))
    return agg.select(valid.cast("long").alias("valid_lines"),
                      (F.col("all_lines") - F.col("valid_lines")).cast("long").alias("orphan_lines"),
                      F.col("spent").cast("double").alias("total_spent"),
                      F.col("revenue").cast("double").alias("total_revenue"))


# Relative standard error of the distinct-customer sketch (HyperLogLog++ with
# 2^14 registers at this setting, about 0.8 % standard error).
DISTINCT_RSD = 0.01


def approx_ordering_customers(purchases: DataFrame, catalog: DataFrame,
                              shoppers: DataFrame) -> DataFrame:
    """One row: an estimate of how many distinct customers placed valid lines.

    Valid lines are filtered with semi-joins against the id sets, then a
    HyperLogLog++ sketch is built per partition and merged: fixed memory per
    task, no shuffle of the lines for the count, insensitive to repeated
    lines, hot customers and input order.
    """
    valid = (purchases.select("customer_id", "product_id")
             .join(shoppers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
             .join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    return valid.agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                     .alias("customers"))
