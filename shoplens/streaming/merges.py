"""Stored current-catalogue and current-customer tables kept up to date from
their feeds read as streams. Each micro-batch is upserted into the stored
table (see :mod:`shoplens.sources.store`) under the seq range it covers; a
batch replayed after a restart has the same range, is found in the table and
skipped. Re-merging rows already merged (a new checkpoint over old input)
changes nothing either, since the newest row per key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.store import StoredTable
from shoplens.streaming.common import read_feed_stream, start_each_batch


def _upsert_into(store: StoredTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        lo, hi = batch.agg(F.min("seq"), F.max("seq")).first()
        if lo is None:
            return
        store.merge(batch, f"seq:{lo}-{hi}", (lo, hi))
    return write


def start_upsert(spark: SparkSession, feed: str, feed_path: str, store: StoredTable,
                 checkpoint: str, trigger: dict | None = None,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of ``feed`` into ``store`` (keyed by its
    combine rule)."""
    stream = read_feed_stream(spark, feed, feed_path, files_per_batch)
    return start_each_batch(stream, _upsert_into(store), checkpoint, trigger)
