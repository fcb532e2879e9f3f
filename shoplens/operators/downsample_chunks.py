"""Adaptive downsampling of long runs, split across many tasks.

The rule keeps a run's first sample and then, from each kept sample j, the
first later sample i with ``e_i - e_j >= interval(e_i, change(m_i, m_j))``;
call it ``next(j)``. The kept samples are the path first, next(first),
next(next(first)), ... Intervals never exceed 10 s, so next(j) lies at most
one sample beyond ``e_j + 10 s``: it is local, and the path can be found in
parallel.

1. Each run's timeline is cut into chunks (five minutes by default). A chunk is
   decided together with a halo: the next chunk's first 10 s of samples and
   one anchor, the run's first sample at or after the end of that halo. That
   is every sample next(j) can be, for every j in the chunk.
2. Per chunk (one bounded pandas group), ``next`` is computed for all samples
   with vectorised searches, and a backward pass gives for each sample where
   its path leaves the chunk: ``out(j)``, a sample of a later chunk.
3. Only a few samples per chunk are ever an ``out`` target. On that small
   table the path from each run's first sample is found by pointer jumping:
   log2(chunks per run) self-joins.
4. Each chunk marks the path from its entry sample, if the path enters it.

Everything is exact; no run is ever held by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.telemetry import (FIRST_TIER_END_US, FIRST_TIER_US, MIN_INTERVAL_US,
                                          SECOND_TIER_END_US, SECOND_TIER_US, THIRD_TIER_US)
from shoplens.operators.downsample import SAMPLE_COLUMNS, SAMPLE_SCHEMA

# The longest sampling interval: a sample this far after a kept one is always kept.
HALO_US = THIRD_TIER_US
# Five minutes of elapsed time: a few thousand samples per pandas group at the
# densest sampling, few enough groups that their fixed cost stays small.
CHUNK_US = 300_000_000

PRIMARY, HALO = 0, 1

_LINK_SCHEMA = (SAMPLE_SCHEMA + ", chunk bigint, next_seq bigint, out_seq bigint")

# (tier start, tier end, base interval, halved interval) in microseconds
_TIERS = [
    (None, FIRST_TIER_END_US, FIRST_TIER_US, max(FIRST_TIER_US // 2, MIN_INTERVAL_US)),
    (FIRST_TIER_END_US, SECOND_TIER_END_US, SECOND_TIER_US, max(SECOND_TIER_US // 2, MIN_INTERVAL_US)),
    (SECOND_TIER_END_US, None, THIRD_TIER_US, max(THIRD_TIER_US // 2, MIN_INTERVAL_US)),
]


def next_indices(elapsed: np.ndarray, mem: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """For rows ``sources`` of arrays sorted by (elapsed, seq): the index of
    next(j), or -1 when no later row qualifies."""
    n = len(elapsed)
    ej, mj = elapsed[sources], mem[sources]
    best = np.full(len(sources), n, dtype=np.int64)
    for start, end, base, halved in _TIERS:
        lo = 0 if start is None else int(np.searchsorted(elapsed, start, "left"))
        hi = n if end is None else int(np.searchsorted(elapsed, end, "left"))
        if lo >= hi:
            continue
        plain = np.maximum(np.searchsorted(elapsed, ej + base, "left"), lo)
        best = np.where(plain < hi, np.minimum(best, plain), best)
        if halved == base:
            continue
        first = np.maximum(np.searchsorted(elapsed, ej + halved, "left"), lo)
        stop = np.minimum(np.minimum(best, hi), n)
        found = np.full(len(sources), n, dtype=np.int64)
        span = int(np.max(stop - first, initial=0))
        for d in range(max(span, 0)):
            idx = first + d
            active = (idx < stop) & (found == n)
            if not active.any():
                break
            cand = mem[np.minimum(idx, n - 1)]
            with np.errstate(divide="ignore", invalid="ignore"):
                big = (mj == 0) | (np.abs(cand - mj) / mj > 0.1)
            found = np.where(active & big, idx, found)
        best = np.minimum(best, found)
    return np.where(best < n, best, -1)


def _links(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per chunk group: next and out for every primary sample."""
    pdf = pdf.sort_values(["elapsed_us", "seq"], kind="stable").reset_index(drop=True)
    elapsed = pdf["elapsed_us"].to_numpy(dtype=np.int64)
    mem = pdf["mem_mib"].to_numpy(dtype=np.float64)
    seq = pdf["seq"].to_numpy(dtype=np.int64)
    primary = (pdf["role"].to_numpy() == PRIMARY)
    sources = np.flatnonzero(primary)
    nxt = np.full(len(pdf), -1, dtype=np.int64)
    nxt[sources] = next_indices(elapsed, mem, sources)
    out = np.full(len(pdf), -1, dtype=np.int64)
    for j in sources[::-1]:
        k = nxt[j]
        if k < 0:
            continue
        out[j] = out[k] if primary[k] else seq[k]
    rows = pdf.loc[sources, SAMPLE_COLUMNS + ["chunk"]].copy()
    nk = nxt[sources]
    inside = (nk >= 0) & primary[np.maximum(nk, 0)]
    rows["next_seq"] = pd.array(np.where(inside, seq[np.maximum(nk, 0)], 0), dtype="Int64")
    rows.loc[~inside, "next_seq"] = pd.NA
    rows["out_seq"] = pd.array(out[sources], dtype="Int64")
    rows.loc[out[sources] < 0, "out_seq"] = pd.NA
    return rows


def _mark(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per chunk: the path from the chunk's entry sample, while in the chunk."""
    entry = pdf.loc[pdf["is_entry"], "seq"]
    if entry.empty:
        return pdf.iloc[0:0][SAMPLE_COLUMNS]
    by_seq = dict(zip(pdf["seq"].tolist(), pdf["next_seq"].tolist()))
    kept, cur = [], int(entry.iloc[0])
    while cur is not None and not pd.isna(cur):
        kept.append(cur)
        cur = by_seq.get(cur)
        cur = None if cur is None or pd.isna(cur) else int(cur)
    return pdf[pdf["seq"].isin(kept)][SAMPLE_COLUMNS]


def _halo_and_anchors(distinct: DataFrame, chunk_us: int) -> DataFrame:
    """Rows each chunk needs from later chunks, tagged with that chunk."""
    offset = F.col("elapsed_us") - F.col("chunk") * F.lit(chunk_us)
    halo = (distinct.where((offset < HALO_US) & (F.col("chunk") > 0))
            .withColumn("chunk", F.col("chunk") - 1).withColumn("role", F.lit(HALO)))
    point = F.struct("elapsed_us", "seq", "ts", "cpu_pct", "mem_mib")
    firsts = (distinct.groupBy("run_id", "chunk")
              .agg(F.min(point).alias("first_any"),
                   F.min(F.when(offset >= HALO_US, point)).alias("first_late")))
    by_chunk = Window.partitionBy("run_id").orderBy("chunk")
    nxt = F.lead("chunk").over(by_chunk)
    anchor = (F.when(nxt == F.col("chunk") + 1,
                     F.coalesce(F.lead("first_late").over(by_chunk), F.lead("first_any", 2).over(by_chunk)))
              .otherwise(F.lead("first_any").over(by_chunk)))
    anchors = (firsts.select("run_id", "chunk", anchor.alias("a")).where(F.col("a").isNotNull())
               .select("run_id", F.col("a.seq").alias("seq"), F.col("a.ts").alias("ts"),
                       F.col("a.elapsed_us").alias("elapsed_us"), F.col("a.cpu_pct").alias("cpu_pct"),
                       F.col("a.mem_mib").alias("mem_mib"), "chunk", F.lit(HALO).alias("role")))
    return halo.unionByName(anchors)


def _path_entries(links: DataFrame) -> DataFrame:
    """(run_id, seq) of every sample where the kept path enters a chunk."""
    targets = links.select("run_id", F.col("out_seq").alias("seq")).where(F.col("seq").isNotNull())
    starts = (links.groupBy("run_id").agg(F.min(F.struct("elapsed_us", "seq")).alias("f"))
              .select("run_id", F.col("f.seq").alias("seq")))
    nodes = targets.unionByName(starts).distinct()
    jump = (links.join(nodes, ["run_id", "seq"], "left_semi")
            .select("run_id", F.col("seq").alias("src"), F.col("out_seq").alias("dst")).checkpoint())
    levels = [jump]
    while levels[-1].where(F.col("dst").isNotNull()).limit(1).count():
        j = levels[-1]
        doubled = (j.alias("a").join(j.alias("b"), (F.col("a.run_id") == F.col("b.run_id"))
                                     & (F.col("a.dst") == F.col("b.src")), "left")
                   .select(F.col("a.run_id").alias("run_id"), F.col("a.src").alias("src"),
                           F.col("b.dst").alias("dst")).checkpoint())
        levels.append(doubled)
    reached = starts.checkpoint()
    for level in reversed(levels[:-1]):
        hop = level.select("run_id", F.col("src").alias("seq"), F.col("dst").alias("to"))
        step = (reached.join(hop, ["run_id", "seq"]).where(F.col("to").isNotNull())
                .select("run_id", F.col("to").alias("seq")))
        reached = reached.unionByName(step).distinct().checkpoint()
    return reached


def downsample_by_chunks(samples: DataFrame, chunk_us: int = CHUNK_US) -> DataFrame:
    """Kept samples of every run, decided chunk by chunk in parallel."""
    if chunk_us < HALO_US:
        raise ValueError("chunks must be at least as wide as the longest interval")
    distinct = (samples.select(*SAMPLE_COLUMNS).dropDuplicates(["run_id", "seq"])
                .withColumn("chunk", F.call_function("div", F.col("elapsed_us"), F.lit(chunk_us))))
    grouped = (distinct.withColumn("role", F.lit(PRIMARY))
               .unionByName(_halo_and_anchors(distinct, chunk_us)))
    links = (grouped.groupBy("run_id", "chunk")
             .applyInPandas(_links, _LINK_SCHEMA)
             .checkpoint())
    entries = _path_entries(links).withColumn("is_entry", F.lit(True))
    marked = (links.join(entries, ["run_id", "seq"], "left")
              .withColumn("is_entry", F.coalesce("is_entry", F.lit(False))))
    return (marked.groupBy("run_id", "chunk")
            .applyInPandas(_mark, SAMPLE_SCHEMA))
