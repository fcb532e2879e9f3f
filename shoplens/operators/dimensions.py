"""Current rows of the repeating dimension feeds, and their id sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """One row per ``key``: the whole row with the largest ``order``.

    The row is carried as one struct through ``max_by``, so a null in the newest
    row wins over older non-null values (``dropDuplicates`` would keep an
    arbitrary row instead). Select the needed columns before calling: the
    struct keeps every column it holds alive through the aggregate.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
              .select(*[F.col(key) if c == key else F.col("_row")[c].alias(c)
                        for c in df.columns]))


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """Current catalogue: per product id, the row that arrived last."""
    return latest_by_key(catalog, "id")


def latest_shoppers(shoppers: DataFrame) -> DataFrame:
    """Current customer list: per customer id, the row that arrived last."""
    return latest_by_key(shoppers, "id")


def latest_value(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """(key, value) from each key's newest row; a null there stays null.

    A single column needs no struct, so fixed-width values (prices) aggregate
    in a hash aggregate instead of a sort aggregate.
    """
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def current_prices(catalog: DataFrame) -> DataFrame:
    """(product_id, price) from each product's current catalogue row."""
    return (latest_value(catalog, "id", "price")
            .select(F.col("id").alias("product_id"), "price"))


def current_product_names(catalog: DataFrame) -> DataFrame:
    """(product_id, product_name) from each product's current catalogue row."""
    return (latest_value(catalog, "id", "name")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))


def current_customer_names(shoppers: DataFrame) -> DataFrame:
    """(customer_id, customer_name) from each customer's current row, unchanged."""
    return (latest_value(shoppers, "id", "name")
            .select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")))


def id_markers(df: DataFrame, key_name: str, marker: str) -> DataFrame:
    """Distinct ids of a dimension as (key_name, marker=true), a join side that
    never multiplies the fact rows."""
    return (df.select(F.col("id").alias(key_name)).distinct()
              .withColumn(marker, F.lit(True)))


def known(marker: str) -> Column:
    """True when a left join against :func:`id_markers` found the id."""
    return F.coalesce(F.col(marker), F.lit(False))
