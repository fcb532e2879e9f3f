"""People behind customer accounts: accounts that share contact details, over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots, the smallest nodes of their components.

    Each round hangs the neighbours of a node on the smallest of them, first the larger
    ones, then the smaller ones, until nothing moves; the number of rounds grows with the logarithm of the longest
    chain. Every round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = (larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def shopper_identities(shoppers: DataFrame) -> DataFrame:
    """Per customer id: the person, named by the smallest id of their accounts, and how many accounts they have.

    Two ids are linked if any of their rows, outdated ones included, share an email address (without outer spaces, in lower case) or
    a phone number (without outer spaces). Empty details link nobody. All ids that share a detail
    are linked with the smallest of them, so a detail that very many share costs one link each.
    """
    detail = F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
                               F.struct(F.lit("phone").alias("kind"), F.trim("phone").alias("value"))))
    held = (shoppers.select("id", detail.alias("detail")).where("detail.value <> ''").distinct())
    first = held.groupBy("detail").agg(F.min("id").alias("b"))
    roots = components(held.join(first, "detail").select(F.col("id").alias("a"), "b"))
    people = (shoppers.select(F.col("id").alias("customer_id")).distinct()
              .join(roots, F.col("customer_id") == F.col("node"), "left")
              .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
