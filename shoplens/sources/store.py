"""Tables that are merged one batch at a time.

A stored table is a Parquet folder with one partition for each merged batch, which
holds the batch's rows already combined per key. Reading groups all partitions by the
same rule: the newest row of a key wins, or totals add up exactly. Both rules give the same
result in any order and grouping.

A merge costs the size of its batch. Spark commits a partition whole, so readers never
see half a batch, and a merge that stopped is simply done again. A batch already
there is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplens.operators.dimensions import latest_by_key

#: What names a partition: the batch's id and the seq range that it covers.
BATCH = ["batch_id", "seq_min", "seq_max"]
_BATCH_FIELDS = [T.StructField(name, kind()) for name, kind in zip(BATCH, (T.StringType, T.LongType, T.LongType))]

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A merged table at ``root`` with the given schema and combine rule.

    An ``additive`` table would count rows merged under two batch ids twice, so it
    refuses a batch whose seq range overlaps a merged one.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    combine: Combine
    additive: bool = False

    def _rows(self) -> DataFrame:
        schema = T.StructType([*self.schema, *_BATCH_FIELDS])
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException:  # nothing merged yet
            return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """The merged batches, one row each."""
        return self._rows().select(*BATCH).distinct()

    def current(self) -> DataFrame:
        """The table after all merged batches (empty before the first)."""
        return self.combine(self._rows()).select(*self.schema.fieldNames())

    def merge(self, batch: DataFrame, batch_id: str,
              seq_range: tuple[int | None, int | None] = (None, None)) -> bool:
        """Merge one batch; returns False when it was merged before."""
        lo, hi = seq_range
        same, overlaps = F.col("batch_id") == batch_id, (F.col("seq_min") <= hi) & (F.col("seq_max") >= lo)
        found = self.log().where(same | overlaps if self.additive and lo is not None else same).collect()
        if any(row.batch_id == batch_id for row in found):
            return False
        if found:
            raise ValueError(f"batch {batch_id} overlaps the merged batch {found[0].batch_id}")
        values = [F.lit(value).cast(field.dataType).alias(field.name)
                  for value, field in zip((batch_id, lo, hi), _BATCH_FIELDS)]
        (self.combine(batch).select(*self.schema.fieldNames(), *values).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*BATCH).parquet(self.root))
        return True


def keep_latest(key: str, order: str = "seq") -> Combine:
    """Combine rule of an upserted table: per key, the row with the largest
    ``order`` wins whole, so an older row never replaces a newer one."""
    return lambda rows: latest_by_key(rows.drop(*BATCH), key, order)


def add_totals(key: str) -> Combine:
    """Combine rule of a totals table (key, total, first_seq): totals add up
    exactly in decimal and first_seq keeps the smaller value."""
    return lambda rows: rows.groupBy(key).agg(F.sum("total").cast(rows.schema["total"].dataType).alias("total"),
                                              F.min("first_seq").alias("first_seq"))
