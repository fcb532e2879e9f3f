"""Building blocks shared by the streaming jobs.

Every job reads a feed folder as a file stream in micro-batches, keeps its
progress and state in a checkpoint folder, and publishes through one of two
kinds of output:

- *appended* outputs use Spark's file sink, which records committed files in
  its own log, so a restarted query neither loses nor repeats rows;
- *kept-current* outputs of small results (rankings, per-label counts, run
  records) come from a stateful aggregation whose full result is published
  after every micro-batch into that batch's own ``batch=<id>`` folder; readers
  take the newest batch, so they never see a half-replaced result, and a
  batch replayed after a restart rewrites only its own folder;
- *change logs* of large keyed results (per-customer totals): each
  micro-batch writes only the keys it changed, with their new absolute
  values, to its own ``batch=<id>`` folder; the current table is the newest
  row per key. Writes cost what changed, and a replayed batch replaces its
  own folder.

Running totals that need no timer are kept as Parquet, one ``batch=<id>`` folder
with each micro-batch's own totals (:func:`running_totals`), in the checkpoint folder. A
state store would write several small files per partition and batch, whatever the batch holds.

Static dimension tables are read once, when the job starts, and materialised
with ``checkpoint()`` into the shared checkpoint folder, so micro-batches do
not recompute them.
"""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas

AVAILABLE_NOW = {"availableNow": True}


def read_feed_stream(spark: SparkSession, name: str, path: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Read feed ``name`` as a stream of Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_stream(spark: SparkSession, schema, path: str,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def static(df: DataFrame) -> DataFrame:
    """A static side read now and materialised once for all micro-batches."""
    return df.checkpoint(eager=True)


def publish_each_batch(out_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None
                       ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function publishing ``finish(batch)`` as ``out_dir/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the newest batch published by :func:`publish_each_batch`."""
    published = spark.read.parquet(out_dir)
    newest = published.agg(F.max("batch")).scalar()
    return published.where(F.col("batch") == newest).drop("batch")


def write_changes(out_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's changed rows, or ``finish`` of them, to its own folder."""
    return publish_each_batch(out_dir, finish)


def read_changes(spark: SparkSession, out_dir: str, key) -> DataFrame:
    """The current table of a change log: per key (a column or a list of
    columns), the row of the newest batch. A batch has one row per key."""
    keys = [key] if isinstance(key, str) else list(key)
    log = spark.read.parquet(out_dir)
    cols = [c for c in log.columns if c != "batch"]
    # Column by column, numbers are aggregated by hash; whole rows would be sorted.
    return (log.groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in cols if c not in keys])
            .select(*cols))


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` under which null equals null."""
    return reduce(and_, [left[key].eqNullSafe(right[key]) for key in keys])


def running_totals(spark: SparkSession, part: DataFrame, folder: str, batch_id: int, keys: list[str],
                   combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stores a micro-batch's own totals (``part``, a row per key) in ``folder`` and returns the totals of
    the keys in it over all batches so far. ``combine`` adds rows of equal keys up.

    A replayed batch replaces its own folder and never counts twice.
    """
    part.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    stored = spark.read.schema(part.schema).option("basePath", folder)
    own = stored.parquet(f"{folder}/batch={batch_id}").select(*keys)
    so_far = stored.parquet(folder).where(F.col("batch") <= batch_id)
    return combine(so_far.join(own, same_keys(so_far, own, keys), "left_semi").drop("batch"))


def without_seen(spark: SparkSession, rows: DataFrame, folder: str, batch_id: int, keys: list[str], order: str) -> DataFrame:
    """A micro-batch's ``rows`` without copies of each other or of earlier batches' rows (equal in ``keys``).

    The keys of every batch are stored in ``folder``. Only those within the batch's own range of ``order``, one of
    the keys, can be copies: few as long as rows arrive in order, and Parquet skips the rest.
    """
    rows.select(*keys).distinct().write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    seen = spark.read.parquet(folder)
    low, high = seen.where(F.col("batch") == batch_id).agg(F.min(order), F.max(order)).first()
    earlier = seen.where((F.col("batch") < batch_id) & (F.col(order).between(low, high) | F.col(order).isNull())).select(*keys)
    rows = rows.dropDuplicates(keys)
    return rows.join(earlier, same_keys(rows, earlier, keys), "left_anti")


def start_update(aggregated: DataFrame, write: Callable[[DataFrame, int], None],
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start an update-mode aggregation handing each batch's changed groups to ``write``."""
    return (aggregated.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def start_complete(aggregated: DataFrame, write: Callable[[DataFrame, int], None],
                   checkpoint: str, trigger: dict | None = None, name: str | None = None
                   ) -> StreamingQuery:
    """Start a complete-mode aggregation handing each result to ``write``."""
    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_append(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start an append-mode query into the exactly-once file sink."""
    writer = (rows.writeStream.outputMode("append").format(fmt)
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start()


def start_each_batch(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                     trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    return (rows.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
