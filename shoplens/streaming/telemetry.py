"""Streaming forms of the telemetry jobs.

- ``adaptive_downsample``: samples are decided per run as they arrive, in seq
  order, holding only the last seen seq and the last kept sample per run in
  the state store (``applyInPandasWithState``). Kept samples go to the
  exactly-once file sink.
- ``resource_summary``: copies are removed by seq, exact sums, counts and peaks
  per run are stored for each batch, which writes the rounded figures of the runs it changed.
- ``downsampled_summary``: the same figures over the downsampler's output,
  read as a stream from its sink.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.functions.exact import exact, round_half_even, round_half_even_ratio
from shoplens.functions.telemetry import relative_change
from shoplens.operators.downsample import SAMPLE_COLUMNS, SAMPLE_SCHEMA, RunState
from shoplens.operators.telemetry import CHUNK_US
from shoplens.schemas import JOB_RUNS, RESOURCE_SAMPLES, RUN_RECORD
from shoplens.streaming.common import (read_changes, read_feed_stream, read_stream, running_totals, start_append,
                                       start_each_batch, without_seen, write_changes)

STATE_SCHEMA = "last_seq long, kept_elapsed long, kept_mem double"


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, idle_ms: int | None = None
            ) -> Iterator[pd.DataFrame]:
    run_id = key[0]
    if state.hasTimedOut:
        state.remove()
        return
    run = RunState(run_id, seq_ordered=True)
    if state.exists:
        run.last_seq, run.kept_elapsed, run.kept_mem = state.get
    frames = [b for b in batches]
    pdf = pd.concat(frames) if len(frames) > 1 else frames[0]
    pdf = pdf.sort_values("seq", kind="stable")
    keep = [run.offer(s, e, m) for s, e, m in
            zip(pdf["seq"].tolist(), pdf["elapsed_us"].tolist(), pdf["mem_mib"].tolist())]
    state.update((run.last_seq, run.kept_elapsed, run.kept_mem))
    if idle_ms:
        newest = int(pdf["ts"].max().timestamp() * 1000)
        state.setTimeoutTimestamp(max(newest, state.getCurrentWatermarkMs()) + idle_ms)
    yield pdf[keep][SAMPLE_COLUMNS]


def downsample_stream(samples: DataFrame, idle_s: int | None = None) -> DataFrame:
    """Kept samples of a sample stream, decided in arrival (seq) order per run.

    A group holds one run's rows of one micro-batch; its state is three numbers. By default
    a run's state stays, since a sample may come at any time. A caller that knows how far samples can
    trail gives ``idle_s``: a run ends once the stream's event time is that many
    seconds past its last sample, its state goes, and later samples that trail by more are ignored.
    """
    if idle_s is None:
        decide, timeout = _decide, GroupStateTimeout.NoTimeout
    else:
        decide, timeout = partial(_decide, idle_ms=1000 * idle_s), GroupStateTimeout.EventTimeTimeout
        samples = samples.withWatermark("ts", f"{idle_s} seconds")
    return (samples.select(*SAMPLE_COLUMNS).groupBy("run_id")
            .applyInPandasWithState(decide, SAMPLE_SCHEMA, STATE_SCHEMA, "append", timeout))


def start_adaptive_downsample(spark: SparkSession, samples_path: str, out_dir: str,
                              checkpoint: str, trigger: dict | None = None,
                              files_per_batch: int | None = None, idle_s: int | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, "resource_samples", samples_path, files_per_batch)
    return start_append(downsample_stream(stream, idle_s), out_dir, checkpoint, trigger)


def running_figures(distinct: DataFrame) -> DataFrame:
    """Exact per-run sums, counts and peaks; :func:`combined` adds those of several batches up."""
    return (distinct.groupBy("run_id")
            .agg(F.sum(exact(F.col("cpu_pct"))).alias("cpu_sum"), F.count("cpu_pct").alias("cpu_n"),
                 F.max("cpu_pct").alias("cpu_top"),
                 F.sum(exact(F.col("mem_mib"))).alias("mem_sum"), F.count("mem_mib").alias("mem_n"),
                 F.max("mem_mib").alias("mem_top"), F.count(F.lit(1)).alias("sample_count")))


_ADDED = {"cpu_sum", "cpu_n", "mem_sum", "mem_n", "sample_count"}


def combined(parts: DataFrame) -> DataFrame:
    """Figures of several batches as one row per run: sums and counts added up, of all else the largest."""
    return parts.groupBy("run_id").agg(*[(F.sum if c in _ADDED else F.max)(c).cast(parts.schema[c].dataType).alias(c)
                                         for c in parts.columns if c != "run_id"])


def figures(running: DataFrame, *others: str) -> DataFrame:
    """Rounded resource figures from :func:`running_figures`, and the ``others`` among its columns."""
    return running.select(
        "run_id", *others,
        round_half_even_ratio(F.col("cpu_sum"), F.col("cpu_n")).alias("cpu_avg"),
        round_half_even(exact(F.col("cpu_top")), 2).alias("cpu_max"),
        round_half_even_ratio(F.col("mem_sum"), F.col("mem_n")).alias("memory_avg"),
        round_half_even(exact(F.col("mem_top")), 2).alias("memory_max"),
        "sample_count")


def _start_figures(spark: SparkSession, rows: DataFrame, figures_of: Callable[[DataFrame, int], DataFrame],
                   write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Hands ``write`` the whole running figures of the runs that each micro-batch changed.

    ``figures_of`` gives those of the batch alone.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        write(running_totals(spark, figures_of(batch, batch_id), posixpath.join(checkpoint, "figures"), batch_id, ["run_id"], combined), batch_id)
    return start_each_batch(rows, add, checkpoint, trigger)


def _new_samples(spark: SparkSession, samples: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """A micro-batch's samples with copies removed, however late they arrive."""
    return without_seen(spark, samples, posixpath.join(checkpoint, "seen"), batch_id, ["run_id", "seq"], "seq")


def start_resource_summary(spark: SparkSession, samples_path: str, out_dir: str, checkpoint: str,
                           trigger: dict | None = None, files_per_batch: int | None = None
                           ) -> StreamingQuery:
    stream = read_feed_stream(spark, "resource_samples", samples_path, files_per_batch)
    return _start_figures(spark, stream, lambda batch, nr: running_figures(_new_samples(spark, batch, checkpoint, nr)),
                          write_changes(out_dir, figures), checkpoint, trigger)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current figures of every run, from a summary stream's change log."""
    return read_changes(spark, out_dir, "run_id")


def start_downsampled_summary(spark: SparkSession, kept_path: str, out_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Figures over the downsampler's kept samples, read as a stream from its
    output folder (the sink's log lists only committed files)."""
    kept = read_stream(spark, RESOURCE_SAMPLES, kept_path)
    return _start_figures(spark, kept, lambda batch, nr: running_figures(batch), write_changes(out_dir, figures), checkpoint, trigger)


# Run records: the run log and the samples stream into one per-run aggregate.

def _run_and_sample_rows(job_runs: DataFrame, samples: DataFrame) -> DataFrame:
    none_d, none_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    runs = job_runs.select(
        "run_id", "function", "ended_at", F.col("elapsed_us").alias("run_elapsed_us"), "error",
        F.lit(1).alias("is_run"), none_l.alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
        none_d.alias("cpu_pct"), none_d.alias("mem_mib"))
    measured = samples.select(
        "run_id", F.lit(None).cast("string").alias("function"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"), none_l.alias("run_elapsed_us"),
        F.lit(None).cast("string").alias("error"), F.lit(0).alias("is_run"), "seq", "ts",
        "cpu_pct", "mem_mib")
    return runs.unionByName(measured)


def run_state(rows: DataFrame) -> DataFrame:
    """Per run: whether its record arrived, its fields (copies of a record are
    identical, so max picks the value) and exact running figures."""
    return (rows.groupBy("run_id")
            .agg(F.max("is_run").alias("has_run"), F.max("function").alias("function"),
                 F.max("ended_at").alias("ended_at"), F.max("run_elapsed_us").alias("elapsed_us"),
                 F.max("error").alias("error"),
                 F.sum(exact(F.col("cpu_pct"))).alias("cpu_sum"), F.count("cpu_pct").alias("cpu_n"),
                 F.max("cpu_pct").alias("cpu_top"),
                 F.sum(exact(F.col("mem_mib"))).alias("mem_sum"), F.count("mem_mib").alias("mem_n"),
                 F.max("mem_mib").alias("mem_top"), F.count("seq").alias("sample_count"),
                 F.max("ts").alias("last_sample_ts")))


def _start_run_state(spark: SparkSession, runs_path: str, samples_path: str, write: Callable[[DataFrame, int], None],
                     checkpoint: str, trigger: dict | None, files_per_batch: int | None) -> StreamingQuery:
    """Hands ``write`` the :func:`run_state` of the runs that each micro-batch of both feeds changed."""
    runs = read_stream(spark, JOB_RUNS, runs_path, files_per_batch)
    samples = read_feed_stream(spark, "resource_samples", samples_path, files_per_batch)

    def state_of(batch: DataFrame, batch_id: int) -> DataFrame:
        measured = _new_samples(spark, batch.where(F.col("is_run") == 0), checkpoint, batch_id)
        return run_state(batch.where(F.col("is_run") == 1).unionByName(measured))
    return _start_figures(spark, _run_and_sample_rows(runs, samples), state_of, write, checkpoint, trigger)


def records_from_state(state: DataFrame) -> DataFrame:
    from shoplens.operators.telemetry import record_columns
    logged = state.where(F.col("has_run") == 1)
    measured = figures(logged, "function", "ended_at", "elapsed_us", "error")
    return record_columns(measured.withColumns({
        name: F.when(F.col("sample_count") > 0, F.col(name)) for name in ("cpu_avg", "cpu_max", "memory_avg", "memory_max")}))


def start_run_records(spark: SparkSession, runs_path: str, samples_path: str, out_dir: str,
                      checkpoint: str, trigger: dict | None = None,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Keep one run record per logged run in the change log ``out_dir`` (read it with
    :func:`read_records`): each batch writes the runs it changed. Figures include every sample
    of the run, whenever it arrives."""
    return _start_run_state(spark, runs_path, samples_path, write_changes(out_dir, records_from_state), checkpoint, trigger, files_per_batch)


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changes(spark, out_dir, "run_id")


# Run log: each run's record appended exactly once, once its figures are final.

def _logged_ids(spark: SparkSession, log_dir: str, skip_batch: str | None = None) -> DataFrame:
    from pyspark.sql.utils import AnalysisException
    try:
        log = spark.read.schema(RUN_RECORD).json(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], "run_id long")
    if skip_batch is not None and "batch" in log.columns:
        log = log.where(F.col("batch").cast("string") != F.lit(skip_batch))
    return log.select("run_id").distinct()


def _append_unlogged(spark: SparkSession, records: DataFrame, log_dir: str, batch: str) -> None:
    """Append the records whose run is not in the log yet, as JSON Lines with
    explicit nulls, under ``batch=<batch>`` (a replayed batch writes only
    its own folder again, never earlier records)."""
    new = records.join(_logged_ids(spark, log_dir, skip_batch=batch), "run_id", "left_anti")
    (new.select(*RUN_RECORD.fieldNames()).write.mode("overwrite")
     .option("ignoreNullFields", False).json(posixpath.join(log_dir, f"batch={batch}")))


def start_run_log(spark: SparkSession, runs_path: str, samples_path: str, work_dir: str,
                  checkpoint: str, lateness_s: int | None = None, trigger: dict | None = None,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Keep each run's figures current in the change log ``work_dir/state`` and append its
    record to the JSON Lines log ``work_dir/log`` exactly once, when final.

    The feeds carry no end-of-run signal: a run's samples may trail its
    record, and other runs' samples, by any amount. So by default a record is
    final only when the input has ended, and :func:`flush_run_log` appends
    it then. Where a bound on sample lateness is known, ``lateness_s`` makes
    a record final as soon as the sample stream has moved that many seconds
    of event time past the run's last sample, and it is appended from the
    stream. Either way a run already in the log is never appended again, so
    repeated log lines, restarts and replayed batches add nothing.
    """
    state_dir, log_dir = posixpath.join(work_dir, "state"), posixpath.join(work_dir, "log")
    keep = write_changes(state_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        if lateness_s is None:
            return
        current = read_changes(spark, state_dir, "run_id")
        newest = current.agg(F.max("last_sample_ts")).first()[0]
        if newest is None:
            return
        horizon = F.lit(newest) - F.expr(f"INTERVAL {int(lateness_s)} SECONDS")
        final = current.where((F.col("has_run") == 1) & F.col("last_sample_ts").isNotNull()
                              & (F.col("last_sample_ts") <= horizon))
        _append_unlogged(spark, records_from_state(final), log_dir, str(batch_id))
    return _start_run_state(spark, runs_path, samples_path, write, checkpoint, trigger, files_per_batch)


def flush_run_log(spark: SparkSession, work_dir: str) -> None:
    """Once the input has ended and the stream is drained: append every
    current run record that is not in the log yet. Every flush has a folder of its
    own, so written records stay as they are."""
    records = records_from_state(read_changes(spark, posixpath.join(work_dir, "state"), "run_id"))
    _append_unlogged(spark, records, posixpath.join(work_dir, "log"), f"flush-{uuid.uuid4().hex}")


def read_run_log(spark: SparkSession, work_dir: str) -> DataFrame:
    return (spark.read.schema(RUN_RECORD).json(posixpath.join(work_dir, "log"))
            .select(*RUN_RECORD.fieldNames()))


# Relative change: per-sample results kept current as samples arrive late.

_SAMPLE = ["run_id", "seq", "elapsed_us", "mem_mib"]


def start_relative_change(spark: SparkSession, samples_path: str, work_dir: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None,
                          buckets: int | None = None, chunk_us: int = CHUNK_US) -> StreamingQuery:
    """Keep each distinct sample's memory change in the change log ``work_dir/out``.

    Each run's timeline is cut into chunks. A batch decides only the chunks that its samples fall
    into, from all samples stored for them. The first and last sample of each chunk are kept in
    a small table. It tells which earlier batches hold samples of these chunks, so that no others are read back,
    gives a chunk's first sample its predecessor and shows which next chunk
    starts behind a changed end: of that one, only the first sample is decided anew. So a
    late sample rewrites its own chunk and one row more.

    Every folder has one part for each micro-batch, which a replayed batch replaces. A batch's samples
    are stored as they come, or dealt by chunk over ``buckets`` files.
    """
    stream = read_feed_stream(spark, "resource_samples", samples_path, files_per_batch)
    store, ends, out = (posixpath.join(work_dir, name) for name in ("samples", "ends", "out"))
    chunk = ["run_id", "chunk"]

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id}"
        new = (batch.select(*_SAMPLE).where(F.col("run_id").isNotNull())
               .withColumn("chunk", F.call_function("div", F.col("elapsed_us"), F.lit(chunk_us))))
        dealt = new.repartition(buckets, *chunk) if buckets else new
        dealt.write.mode("overwrite").parquet(posixpath.join(store, own))
        touched = spark.read.schema(new.schema).parquet(posixpath.join(store, own)).select(*chunk).distinct()
        holding = [batch_id]
        if batch_id:
            known = spark.read.parquet(ends).where(F.col("batch") < batch_id)
            holding += [row.batch for row in known.join(touched, chunk, "left_semi").select("batch").distinct().collect()]
        order = Window.partitionBy(*chunk).orderBy("elapsed_us", "seq")
        samples = (spark.read.parquet(store).where(F.col("batch").isin(holding)).join(touched, chunk, "left_semi")
                   .dropDuplicates([*chunk, "seq"])
                   .withColumn("before", F.lag("mem_mib").over(order)).withColumn("place", F.row_number().over(order)))
        at = F.struct("elapsed_us", "seq")
        (samples.groupBy(*chunk).agg(F.min_by(F.struct(*_SAMPLE), at).alias("first"), F.max_by("mem_mib", at).alias("last"))
         .write.mode("overwrite").parquet(posixpath.join(ends, own)))

        along = Window.partitionBy("run_id").orderBy("chunk")
        chunks = (spark.read.parquet(ends).where(F.col("batch") <= batch_id).join(touched.select("run_id").distinct(), "run_id", "left_semi")
                  .groupBy(*chunk).agg(F.max_by(F.struct("first", "last", "batch"), "batch").alias("newest"))
                  .select(*chunk, "newest.*")
                  .withColumn("carried", F.lag("last").over(along)).withColumn("changed", F.lag("batch").over(along) == batch_id))
        inside = samples.join(chunks.select(*chunk, "carried"), chunk).select(
            *_SAMPLE, F.when(F.col("place") == 1, F.col("carried")).otherwise(F.col("before")).alias("previous"))
        behind = chunks.where(F.col("changed") & (F.col("batch") != batch_id)).select("first.*", F.col("carried").alias("previous"))
        (inside.unionByName(behind).select(*_SAMPLE, relative_change(F.col("mem_mib"), F.col("previous")).alias("change"))
         .write.mode("overwrite").parquet(posixpath.join(out, own)))
    return start_each_batch(stream, write, checkpoint, trigger)


def read_relative_change(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_changes(spark, posixpath.join(work_dir, "out"), ["run_id", "seq"])
