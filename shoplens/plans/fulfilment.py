"""Shipping and returns jobs over a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import fulfilment, orders
from shoplens.sources.tables import Feeds


def late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each shipment's optional late flag is set."""
    return fulfilment.late_flags(Feeds(spark, folder).fulfilments)


def shipment_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment classed as on time, delayed or undelivered."""
    return fulfilment.shipment_classes(Feeds(spark, folder).fulfilments)


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment counts by class per carrier, in first-seen order."""
    return fulfilment.carrier_performance(Feeds(spark, folder).fulfilments)


def first_seen_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.first_seen_carriers(Feeds(spark, folder).fulfilments)


def return_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and exact refund totals per reason, in first-seen order."""
    return fulfilment.return_reasons(Feeds(spark, folder).refunds)


def first_seen_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.first_seen_reasons(Feeds(spark, folder).refunds)


def approx_carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier volumes and class shares with classification on a sample."""
    return fulfilment.approx_carrier_performance(Feeds(spark, folder).fulfilments)


def order_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """What was shipped, returned and refunded for every order."""
    f = Feeds(spark, folder)
    return orders.order_tracking(f.purchases, f.fulfilments, f.refunds)


def refund_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every return checked against the order it names."""
    f = Feeds(spark, folder)
    return orders.refund_audit(f.purchases, f.product_catalog, f.refunds)
