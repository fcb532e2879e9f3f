"""How reliably and at what cost batch jobs run, and how much their host carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import MEASURE, exact, round_half_even
from shoplens.functions.telemetry import duration_sec
from shoplens.operators.percentiles import nearest_rank
from shoplens.operators.telemetry import distinct_runs, distinct_samples


def job_health(job_runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per calendar month (local time) and job: runs, failures, median and 95th percentile duration, and memory peak.

    A run logged twice counts once. Durations are exact nearest-rank percentiles over all runs,
    failed ones included. The memory peak is null if no run has samples. An empty error text is an error.
    """
    by = ["month", "function"]
    runs = distinct_runs(job_runs).select(
        F.trunc(F.col("ended_at").cast("date"), "month").alias("month"), "function", "run_id", "elapsed_us", "error")
    peaks = samples.groupBy("run_id").agg(F.max("mem_mib").alias("peak"))
    counted = (runs.join(peaks, "run_id", "left").groupBy(*by)
               .agg(F.count("*").alias("runs"), F.count("error").alias("failed_runs"), F.max("peak").alias("peak")))
    durations = nearest_rank(runs, by, "elapsed_us", [50, 95])
    of = lambda percent: F.max(F.when(F.col("percent") == percent, F.col("elapsed_us")))
    return (counted.unionByName(durations, allowMissingColumns=True).groupBy(*by)
            .agg(F.max("runs").alias("runs"), F.max("failed_runs").alias("failed_runs"), F.max("peak").alias("peak"),
                 of(50).alias("p50"), of(95).alias("p95"))
            .select(*by, "runs", "failed_runs", duration_sec(F.col("p50")).alias("duration_p50"),
                    duration_sec(F.col("p95")).alias("duration_p95"),
                    round_half_even(exact(F.col("peak")), 2).alias("memory_peak")))


def host_load(samples: DataFrame, chunk_s: int = 60) -> DataFrame:
    """Per UTC day on which a run is going: the most runs at one moment, and the most memory they held together.

    A run goes from its first sample to its last and holds what its latest sample says. Every sample changes the total
    from its moment on, and a run's end does so just after its last. Sums of these changes per ``chunk_s``
    seconds, which must divide a day, give the state in which each chunk starts, so no task adds up more than
    one chunk in order of time. Memory is summed in exact decimals.
    """
    run = Window.partitionBy("run_id").orderBy("ts", "seq")
    held = exact(F.col("mem_mib"))
    steps = (distinct_samples(samples.select("run_id", "seq", "ts", "mem_mib"))
             .withColumns({"before": F.lag(held).over(run), "next": F.lead("ts").over(run)}))
    none = F.lit(0).cast(MEASURE)
    change = F.struct(F.lit(0).alias("after"), F.when(F.col("before").isNull(), 1).otherwise(0).alias("runs"),
                      (held - F.coalesce("before", none)).cast(MEASURE).alias("memory"))
    end = F.struct(F.lit(1).alias("after"), F.lit(-1).alias("runs"), (-held).cast(MEASURE).alias("memory"))
    events = (steps.select("ts", F.explode(F.when(F.col("next").isNull(), F.array(change, end)).otherwise(F.array(change))).alias("e"))
              .groupBy("ts", "e.after").agg(F.sum("e.runs").alias("runs"), F.sum("e.memory").cast(MEASURE).alias("memory"))
              .withColumn("chunk", F.floor(F.unix_seconds("ts") / chunk_s)))

    def total(name: str, rows) -> Column:
        return F.sum(name).over(rows).cast(MEASURE if name == "memory" else "long")
    chunks = events.groupBy("chunk").agg(F.sum("runs").alias("runs"), F.sum("memory").cast(MEASURE).alias("memory"),
                                         F.min("ts").alias("start"))
    in_order = Window.orderBy("chunk")  # one row for each chunk of time
    states = chunks.select("chunk", *[(total(name, in_order) - F.col(name)).alias(f"{name}_before") for name in ("runs", "memory")],
                           *[total(name, in_order).alias(f"{name}_left") for name in ("runs", "memory")],
                           F.to_date("start").alias("day"),
                           F.to_date(F.lead("start").over(in_order) - F.expr("interval 1 microsecond")).alias("until"))
    inside = Window.partitionBy("chunk").orderBy("ts", "after")
    moments = events.join(states.drop("day"), "chunk").select(
        F.to_date("ts").alias("day"), "after", *[(F.col(f"{name}_before") + total(name, inside)).alias(name) for name in ("runs", "memory")])
    # What is still going when a chunk ends goes on into every day until the next change.
    carried = (states.where((F.col("runs_left") > 0) & (F.col("day") < F.col("until")))
               .select(F.explode(F.sequence(F.date_add("day", 1), F.col("until"))).alias("day"),
                       F.col("runs_left").alias("runs"), F.col("memory_left").alias("memory")))
    return (moments.where("after = 0").select("day", "runs", "memory").unionByName(carried).groupBy("day")
            .agg(F.max("runs").cast("long").alias("peak_runs"), F.max("memory").cast("double").alias("peak_memory")))
