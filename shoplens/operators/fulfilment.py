"""Shipment classes, carrier performance and return reasons.

Labels (carrier, reason) are grouped exactly as they arrive: case and blanks
count and null is one group of its own. Groups are listed in first-seen order,
the order of their smallest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.flags import DELAYED, ON_TIME, json_truthy, shipment_class


def late_flags(fulfilments: DataFrame) -> DataFrame:
    """Per shipment: id, the raw late text and whether it is set."""
    return fulfilments.select("id", "late", json_truthy(F.col("late")).alias("is_late"))


def shipment_classes(fulfilments: DataFrame) -> DataFrame:
    """Per shipment: id, carrier, status and its class."""
    return fulfilments.select("id", "carrier", "status",
                              shipment_class(F.col("status"), F.col("late")).alias("shipment_class"))


def in_first_seen_order(grouped: DataFrame) -> DataFrame:
    """Add ``position`` 1, 2, ... by ``first_seq``.

    The window has no partition key, so it runs in one task over the grouped
    rows: one row per distinct label, a handful of carriers or reasons.
    """
    return grouped.withColumn("position", F.row_number().over(Window.orderBy("first_seq")))


def carrier_counts(fulfilments: DataFrame) -> DataFrame:
    """Per carrier: total, on-time and delayed counts and first_seq, in one
    aggregate with map-side partial counts."""
    cls = shipment_class(F.col("status"), F.col("late"))
    return (fulfilments.select("carrier", "seq", cls.alias("cls"))
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("total_shipments"),
                 F.count_if(F.col("cls") == ON_TIME).alias("on_time_deliveries"),
                 F.count_if(F.col("cls") == DELAYED).alias("delayed_shipments"),
                 F.min("seq").alias("first_seq")))


def carrier_performance(fulfilments: DataFrame) -> DataFrame:
    counts = in_first_seen_order(carrier_counts(fulfilments))
    return (counts.select(
        F.col("position"), "total_shipments", "on_time_deliveries", "delayed_shipments", "carrier",
        (F.col("total_shipments") - F.col("on_time_deliveries") - F.col("delayed_shipments"))
        .alias("undelivered_shipments"))
        .orderBy("position"))


def first_seen(df: DataFrame, label: str) -> DataFrame:
    """Distinct values of ``label`` with first_seq and position."""
    grouped = df.groupBy(label).agg(F.min("seq").alias("first_seq"))
    return in_first_seen_order(grouped).select("position", label, "first_seq").orderBy("position")


def first_seen_carriers(fulfilments: DataFrame) -> DataFrame:
    return first_seen(fulfilments, "carrier")


def first_seen_reasons(refunds: DataFrame) -> DataFrame:
    return first_seen(refunds, "reason")


def reason_totals(refunds: DataFrame) -> DataFrame:
    """Per reason: count, exact refund total (decimal) and first_seq. A null
    refund fails the job."""
    refunded = F.when(F.col("refund").isNull(), F.raise_error(
        F.lit("a return has no refund amount")).cast("boolean")).otherwise(F.lit(True))
    return (refunds.where(refunded).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("total_returns"),
                 F.sum("refund").alias("refund_total"),
                 F.min("seq").alias("first_seq")))


def return_reasons(refunds: DataFrame) -> DataFrame:
    totals = in_first_seen_order(reason_totals(refunds))
    return (totals.select("position", "reason", "total_returns",
                          F.col("refund_total").cast("double").alias("total_refund_amount"))
            .orderBy("position"))


# Shipments per carrier whose class is looked at when estimating class shares.
SHARE_SAMPLE_ROWS = 20_000
SAMPLE_SEED = 17


def approx_carrier_performance(fulfilments: DataFrame, sample_rows: int = SHARE_SAMPLE_ROWS,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """Carrier volumes and class shares, classifying only a sample.

    Volumes are counted exactly: a partial count per carrier that never parses
    the late flag. Class shares come from a random sample of each carrier's
    shipments of about ``sample_rows`` rows (every row of smaller carriers):
    the per-carrier counts (one row per label; the planner broadcasts them
    when measured small) are joined back as the sampling fraction, so the
    cost of classification stays bounded per carrier however large the feed.
    The shares of a carrier add up to 1.
    """
    counts = fulfilments.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"))
    fraction = F.least(F.lit(1.0), F.lit(float(sample_rows)) / F.col("n"))
    sampled = (fulfilments.select("carrier", "status", "late")
               .join(counts, fulfilments["carrier"].eqNullSafe(counts["carrier"]))
               .drop(counts["carrier"])
               .where(F.rand(seed) < fraction))
    cls = shipment_class(F.col("status"), F.col("late"))
    shares = (sampled.select("carrier", "n", cls.alias("cls")).groupBy("carrier", "n")
              .agg(F.count(F.lit(1)).alias("m"),
                   F.count_if(F.col("cls") == ON_TIME).alias("on_time"),
                   F.count_if(F.col("cls") == DELAYED).alias("delayed")))
    return shares.select(
        "carrier", F.col("n").cast("double").alias("est_total_shipments"),
        (F.col("on_time") / F.col("m")).alias("on_time_share"),
        (F.col("delayed") / F.col("m")).alias("delayed_share"),
        ((F.col("m") - F.col("on_time") - F.col("delayed")) / F.col("m")).alias("undelivered_share"))
