"""Declared schemas of the shop's feeds and of the records the jobs emit.

Every reader passes one of these, so no job pays for schema inference and a
type change in a feed fails loudly instead of silently reshaping results.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Catalogue feed: a product id repeats when it is repriced or relisted.
PRODUCT_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("stock", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Customer feed: a customer id repeats when the customer's details change.
SHOPPERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("seq", T.LongType()),
])

# Order lines: one product and a quantity per line.
PURCHASES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("seq", T.LongType()),
])

# Shipments; ``late`` holds the optional flag as raw JSON text.
FULFILMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("tracking", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("late", T.StringType()),
    T.StructField("shipped_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

# Returns.
REFUNDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("refund", MONEY),
    T.StructField("seq", T.LongType()),
])

# Run log of batch jobs; ``ended_at`` is local wall-clock time without a zone.
JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("function", T.StringType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("elapsed_us", T.LongType()),
    T.StructField("error", T.StringType()),
])

# CPU and memory samples taken while runs were going.
RESOURCE_SAMPLES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("elapsed_us", T.LongType()),
    T.StructField("cpu_pct", T.DoubleType()),
    T.StructField("mem_mib", T.DoubleType()),
])

TABLES = {
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "fulfilments": FULFILMENTS,
    "refunds": REFUNDS,
    "job_runs": JOB_RUNS,
    "resource_samples": RESOURCE_SAMPLES,
}

# The five shop entities as the report's JSON files carry them: the feed's
# columns without ``seq`` (row order is the element's position instead).
ENTITIES = {
    "purchases": PURCHASES,
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "fulfilments": FULFILMENTS,
    "refunds": REFUNDS,
}


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema with the named fields removed."""
    return T.StructType([f for f in schema.fields if f.name not in names])


# One logged run record, as the run monitor writes it to its JSON Lines log.
RUN_RECORD = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("function", T.StringType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("cpu_avg", T.DoubleType()),
    T.StructField("cpu_max", T.DoubleType()),
    T.StructField("memory_avg", T.DoubleType()),
    T.StructField("memory_max", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
    T.StructField("status", T.StringType()),
])
