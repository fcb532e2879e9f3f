"""Heavy hitters of signed amounts in fixed memory per task.

Goal: every key whose net total is at least ``share`` of S (the sum of the
absolute net totals of all keys), with its total, without aggregating every
key.

1. Each partition keeps a weighted Misra-Gries summary of at most ``k`` keys
   over the gross weight |amount|, updated Arrow batch by Arrow batch: add the
   batch's per-key weights, and when more than ``k`` keys are held, subtract
   the (k+1)-th largest weight and drop what falls to zero. A key's weight is
   then underestimated by at most G_p / (k + 1), G_p the partition's gross.
2. The summaries are added up per key (one small distributed aggregate) and
   pruned once more at the (k+1)-th largest sum, so every key with gross
   weight above 2 G / (k + 1) survives. These are the candidates, at most k.
3. Net and gross totals of the candidates are computed exactly from the
   lines, with the candidate keys as a broadcast filter (at most k rows).
4. S is bounded above by the candidates' absolute net totals plus the gross
   weight of all other keys; keys with |net| >= (share * 0.75) * that bound
   are returned, with their exact totals.

A key with |net| >= share * S has gross >= share * S, far above the candidate
cut for k = 4096, so it is returned unless other keys' refunds and corrections
cancel a quarter of S. A returned key always has |net| >= 0.75 * share * S.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SIZE = 4096


def _prune(weights: pd.Series, k: int) -> pd.Series:
    if len(weights) <= k:
        return weights
    cut = weights.nlargest(k + 1).iloc[-1]
    kept = weights - cut
    return kept[kept > 0]


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = pd.Series(dtype="float64")
        gross = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf["weight"].abs()
            gross += float(w.sum())
            batch = w.groupby(pdf["key"]).sum()
            weights = _prune(weights.add(batch, fill_value=0.0), k)
        rows = pd.DataFrame({"key": weights.index.astype(str), "weight": weights.to_numpy(),
                             "gross": 0.0})
        yield pd.concat([rows, pd.DataFrame({"key": [None], "weight": [0.0], "gross": [gross]})])
    return summarise


def heavy_hitters(lines: DataFrame, key: str, amount: str, share: float = 0.01,
                  k: int = SUMMARY_SIZE) -> DataFrame:
    """(key, total) for the keys whose |total| is a large share of S.

    The two single numbers the selection needs (the prune cut and the bound
    on S) are scalar subqueries, evaluated once by Spark.
    """
    key_type = lines.schema[key].dataType
    weighted = lines.select(F.col(key).cast("string").alias("key"),
                            F.col(amount).cast("double").alias("weight"))
    summaries = weighted.mapInPandas(_summaries(k), "key string, weight double, gross double")
    merged = (summaries.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.sum("weight").alias("weight")))
    top = merged.orderBy(F.col("weight").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("weight")).otherwise(F.lit(0.0))).scalar()
    candidates = merged.where(F.col("weight") > cut).select(F.col("key").cast(key_type).alias(key))
    exact = (lines.join(F.broadcast(candidates), key, "left_semi")
             .groupBy(key).agg(F.sum(amount).alias("total"),
                               F.sum(F.abs(F.col(amount))).alias("gross")))
    gross_all = summaries.agg(F.sum("gross")).scalar()
    bound = exact.agg(F.sum(F.abs("total")).cast("double") - F.sum("gross").cast("double")).scalar()
    s_bound = bound + gross_all
    return (exact.where(F.abs(F.col("total")).cast("double") >= F.lit(0.75 * share) * s_bound)
            .select(key, "total"))


def top_customers_approx(priced_lines: DataFrame, share: float = 0.01) -> DataFrame:
    hh = heavy_hitters(priced_lines, "customer_id", "amount", share)
    return hh.select("customer_id", F.col("total").cast("double").alias("est_total_spent"))


def top_products_approx(priced_lines: DataFrame, share: float = 0.01) -> DataFrame:
    hh = heavy_hitters(priced_lines, "product_id", "amount", share)
    return hh.select("product_id", F.col("total").cast("double").alias("est_total_revenue"))
