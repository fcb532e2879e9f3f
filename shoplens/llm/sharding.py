"""Reproducible shuffle of a corpus into shards of equal row counts.

Every document gets a global row number, and a Feistel permutation of the row
numbers gives its place in the shuffled order. The permutation works on a power
of four; places outside the table are permuted again until they fall inside
(cycle walking). Shard and slot are the place modulo and divided by the shard
count, so either can be computed from a row number without a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.text import mix

ROUNDS, BUCKETS = 4, 4096


def permuted(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The place of each row number of 0 .. total - 1 in the shuffled order; one to one."""
    half = max(1, (max(int(total) - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = rows.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in range(ROUNDS):
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + k + 1) % 2**64)
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = out >= np.uint64(total)
    return out.astype(np.int64)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps) to the documents.

    Shard sizes differ by at most one row. The same rows give the same result however
    they are stored or partitioned: row numbers follow hash buckets of doc_id and
    ``order_key``, a column that tells rows of one doc_id apart; equal rows are
    interchangeable. A null doc_id is a value like any other. An empty table gives an
    empty result.
    """
    placed = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "order_key"), F.lit(BUCKETS)))
    sizes = placed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"),
                          F.sum("_n").over(Window.partitionBy()).alias("_total"))

    @F.pandas_udf("long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for row, total in parts:
            yield pd.Series(permuted(row.to_numpy(), total.iloc[0], seed) if len(row) else [], dtype="int64")

    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("doc_id", "order_key"))
    numbered = placed.withColumn("_row", within).join(F.broadcast(starts), "_bucket")
    at = numbered.withColumn("_place", place(F.col("_start") + F.col("_row") - 1, "_total"))
    return (at.withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_bucket", "_row", "_start", "_total", "_place", "order_key"))
