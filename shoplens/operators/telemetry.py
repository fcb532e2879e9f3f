"""Per-sample and per-run telemetry: relative memory change, sampling interval,
resource summaries and run records.

Samples stored twice share their ``seq`` and count once. Within a run,
samples are ordered by ``elapsed_us`` then ``seq``, never by arrival.

Plan shape. A run may be long and densely sampled, so no step puts a whole run
in one task. The run's timeline is cut into fixed chunks of elapsed time;
samples are hash-partitioned once by (run_id, chunk), which serves the copy
removal, the in-chunk ``lag`` window and the per-chunk last sample alike. The
first sample of a chunk takes its predecessor from the previous non-empty
chunk's last sample, found in a small table of one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import exact, round_half_even, round_half_even_ratio
from shoplens.functions.telemetry import (duration_sec, iso_text, mib, relative_change,
                                          run_status, sampling_interval_us)

# Width of one timeline chunk: one minute of elapsed run time.
CHUNK_US = 60_000_000


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with copies removed (rows equal in seq are copies)."""
    return samples.dropDuplicates(["run_id", "seq"])


def with_previous(samples: DataFrame, value: str = "mem_mib", chunk_us: int = CHUNK_US) -> DataFrame:
    """Distinct samples with ``previous``: ``value`` of the run's previous sample
    by (elapsed_us, seq), null for the run's first sample."""
    chunked = (samples.where(F.col("run_id").isNotNull())
               .withColumn("_chunk", F.call_function("div", F.col("elapsed_us"), F.lit(chunk_us)))
               .repartition("run_id", "_chunk")
               .dropDuplicates(["run_id", "_chunk", "seq"]))
    order = Window.partitionBy("run_id", "_chunk").orderBy("elapsed_us", "seq")
    windowed = (chunked.withColumn("_prev", F.lag(value).over(order))
                .withColumn("_is_last", F.lead("seq").over(order).isNull()))
    # one row per non-empty chunk: its last value, carried to the next chunk
    carried = (windowed.where("_is_last").select("run_id", "_chunk", F.col(value).alias("_last"))
               .withColumn("_carried", F.lag("_last").over(
                   Window.partitionBy("run_id").orderBy("_chunk")))
               .select("run_id", "_chunk", "_carried"))
    return (windowed.join(carried, ["run_id", "_chunk"], "left")
            .withColumn("previous", F.coalesce("_prev", "_carried"))
            .drop("_chunk", "_prev", "_carried", "_is_last"))


def relative_changes(samples: DataFrame) -> DataFrame:
    """Per distinct sample: run_id, seq, elapsed_us, mem_mib and change."""
    prev = with_previous(samples.select("run_id", "seq", "elapsed_us", "mem_mib"))
    return prev.select("run_id", "seq", "elapsed_us", "mem_mib",
                       relative_change(F.col("mem_mib"), F.col("previous")).alias("change"))


def sampling_intervals(samples: DataFrame) -> DataFrame:
    """Per distinct sample: run_id, seq, elapsed_us, change and interval_us."""
    changes = relative_changes(samples)
    return changes.select("run_id", "seq", "elapsed_us", "change",
                          sampling_interval_us(F.col("elapsed_us"), F.col("change")).alias("interval_us"))


def summarise(distinct: DataFrame) -> DataFrame:
    """Per run over already distinct samples: mean and peak CPU and memory
    (exact, half-even to 2 places) and the sample count."""
    return (distinct.groupBy("run_id")
            .agg(F.sum(exact(F.col("cpu_pct"))).alias("_cpu_sum"),
                 F.count("cpu_pct").alias("_cpu_n"),
                 F.max("cpu_pct").alias("_cpu_max"),
                 F.sum(exact(F.col("mem_mib"))).alias("_mem_sum"),
                 F.count("mem_mib").alias("_mem_n"),
                 F.max("mem_mib").alias("_mem_max"),
                 F.count(F.lit(1)).alias("sample_count"))
            .select("run_id",
                    round_half_even_ratio(F.col("_cpu_sum"), F.col("_cpu_n")).alias("cpu_avg"),
                    round_half_even(exact(F.col("_cpu_max")), 2).alias("cpu_max"),
                    round_half_even_ratio(F.col("_mem_sum"), F.col("_mem_n")).alias("memory_avg"),
                    round_half_even(exact(F.col("_mem_max")), 2).alias("memory_max"),
                    "sample_count"))


def resource_summary(samples: DataFrame) -> DataFrame:
    """Per run with samples: figures over its distinct samples. Memory is ``mem_mib``, or ``mem_bytes`` where samples have that."""
    if "mem_mib" not in samples.columns:
        samples = samples.withColumn("mem_mib", mib(F.col("mem_bytes")))
    return summarise(distinct_samples(samples))


def distinct_runs(job_runs: DataFrame) -> DataFrame:
    """One record per run id (a record logged twice is a copy)."""
    return job_runs.dropDuplicates(["run_id"])


def record_columns(df: DataFrame) -> DataFrame:
    """Run-record columns from run fields (ended_at, function, elapsed_us,
    error) joined with figures (null when the run has no samples)."""
    return df.select("run_id",
                     iso_text(F.col("ended_at")).alias("timestamp"),
                     "function",
                     duration_sec(F.col("elapsed_us")).alias("duration_sec"),
                     "cpu_avg", "cpu_max", "memory_avg", "memory_max",
                     F.coalesce(F.col("sample_count"), F.lit(0)).cast("long").alias("sample_count"),
                     run_status(F.col("error")).alias("status"))


def run_records(job_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """One run record per logged run, with figures from ``summary`` (null
    figures and a count of 0 for a run without samples)."""
    runs = distinct_runs(job_runs)
    return record_columns(runs.join(summary, "run_id", "left"))


def failed_runs(job_runs: DataFrame) -> DataFrame:
    """Logged runs with an error (the empty message counts), with status."""
    runs = distinct_runs(job_runs).where(F.col("error").isNotNull())
    return runs.select("run_id", iso_text(F.col("ended_at")).alias("timestamp"), "function",
                       run_status(F.col("error")).alias("status"))
