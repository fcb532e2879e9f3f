"""Streaming forms of the carrier and return-reason reports: per-label counts
and exact totals kept in the state store, published in first-seen order after
every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import fulfilment
from shoplens.streaming.common import publish_each_batch, read_feed_stream, start_complete


def _carrier_rows(counts: DataFrame) -> DataFrame:
    return (fulfilment.in_first_seen_order(counts)
            .select("position", "total_shipments", "on_time_deliveries", "delayed_shipments",
                    "carrier", (F.col("total_shipments") - F.col("on_time_deliveries")
                                - F.col("delayed_shipments")).alias("undelivered_shipments")))


def start_carrier_performance(spark: SparkSession, fulfilments_path: str, out_dir: str,
                              checkpoint: str, trigger: dict | None = None,
                              files_per_batch: int | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, "fulfilments", fulfilments_path, files_per_batch)
    return start_complete(fulfilment.carrier_counts(stream),
                          publish_each_batch(out_dir, _carrier_rows), checkpoint, trigger)


def _reason_rows(totals: DataFrame) -> DataFrame:
    return (fulfilment.in_first_seen_order(totals)
            .select("position", "reason", "total_returns",
                    F.col("refund_total").cast("double").alias("total_refund_amount")))


def start_return_reasons(spark: SparkSession, refunds_path: str, out_dir: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = None
                         ) -> StreamingQuery:
    stream = read_feed_stream(spark, "refunds", refunds_path, files_per_batch)
    return start_complete(fulfilment.reason_totals(stream),
                          publish_each_batch(out_dir, _reason_rows), checkpoint, trigger)
