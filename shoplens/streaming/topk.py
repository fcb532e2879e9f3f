"""An exact top-k over streamed per-key totals, touching only what changed.

The totals come from an update-mode aggregation: each micro-batch brings the
keys whose total changed, with their new absolute values. The job keeps

- a change log of those rows (``changes/batch=<id>``), whose newest row per
  key is the current total of every key;
- a buffer of the best ``buffer`` keys and ``bound``, the largest total ever
  pushed out of the buffer (``state/batch=<id>``).

Every key outside the buffer was pushed out at some point and has not changed
since (a changed key comes back as a candidate), so its total is at most
``bound``. Each batch ranks the buffer together with the changed keys. When
the k-th total of the new buffer is above ``bound``, no key outside can reach
the top k and the result is exact; otherwise (totals fell a lot) the batch
ranks the whole change log instead. Either way the published top k is exact,
and a batch costs the size of its changes plus the buffer, not the number of
keys. Ties are ordered by the smaller ``first_seq``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.streaming.common import read_changes

BUFFER = 1000


def _ranked() -> list:
    return [F.col("total").desc(), F.col("first_seq").asc()]


def _best(df: DataFrame, n: int) -> DataFrame:
    """The best ``n`` rows numbered ``_n`` 1..n: a distributed top-n, then a
    numbering window over at most n rows."""
    top = df.orderBy(*_ranked()).limit(n)
    return top.withColumn("_n", F.row_number().over(Window.orderBy(*_ranked())))


class IncrementalTopK:
    """Top ``k`` keys by (total desc, first_seq asc) kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str, k: int = 5, buffer: int = BUFFER):
        if buffer < k:
            raise ValueError("the buffer must hold at least k keys")
        self.spark, self.root, self.key, self.k, self.buffer = spark, root, key, k, buffer

    def _path(self, part: str, batch_id: int | None = None) -> str:
        base = posixpath.join(self.root, part)
        return base if batch_id is None else posixpath.join(base, f"batch={batch_id}")

    def _previous_state(self, batch_id: int) -> DataFrame | None:
        try:
            states = self.spark.read.parquet(self._path("state"))
        except AnalysisException:
            return None
        earlier = states.where(F.col("batch") < batch_id)
        newest = earlier.agg(F.max("batch")).first()[0]
        if newest is None:
            return None
        return earlier.where(F.col("batch") == newest).drop("batch")

    def update(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Fold one batch of changed totals in; returns the exact top k with
        ``position``."""
        cols = [self.key, "total", "first_seq"]
        changed = changed.select(*cols)
        changed.write.mode("overwrite").parquet(self._path("changes", batch_id))
        changed = self.spark.read.parquet(self._path("changes", batch_id))
        prev = self._previous_state(batch_id)
        if prev is None:
            candidates, bound = changed, None
        else:
            bound = prev.select("bound").limit(1).first()
            bound = bound[0] if bound else None
            kept = prev.select(*cols).join(changed.select(self.key), self.key, "left_anti")
            candidates = kept.unionByName(changed)
        numbered = _best(candidates, self.buffer + 1).cache()
        kth, evicted = numbered.agg(
            F.max(F.when(F.col("_n") == self.k, F.col("total"))),
            F.max(F.when(F.col("_n") > self.buffer, F.col("total")))).first()
        bounds = [b for b in (bound, evicted) if b is not None]
        outside = max(bounds) if bounds else None
        if outside is not None and (kth is None or kth <= outside):
            numbered.unpersist()
            current = read_changes(self.spark, self._path("changes"), self.key).select(*cols)
            numbered = _best(current, self.buffer + 1).cache()
            outside = numbered.agg(F.max(F.when(F.col("_n") > self.buffer, F.col("total")))).first()[0]
        state = numbered.where(F.col("_n") <= self.buffer).select(
            *cols, F.lit(outside).cast(numbered.schema["total"].dataType).alias("bound"))
        state.write.mode("overwrite").parquet(self._path("state", batch_id))
        numbered.unpersist()
        saved = self.spark.read.parquet(self._path("state", batch_id))
        return (_best(saved.drop("bound"), self.k).withColumnRenamed("_n", "position"))
