"""Exact search for the largest inner products, pruned by length and by rotated partial sums.

Queries first meet the longest vectors, which gives each a score that its k-th result cannot
fall below. Vectors and queries are then dealt into parts of bounded size, and each pair of parts is
searched in one task. There, from the longest vector down, those are skipped whose length times the
query's stays under that score (Cauchy-Schwarz), and next, among wide vectors, where the
product over the leading directions of a singular value decomposition plus the product of the
remaining lengths does. What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.storage import stored

BLOCK, STEP, LEADING = 2048, 4096, 16
# Up to this many components, exact products cost no more than their bounds.
WIDE = 128
# Most components of the vectors, and of the queries, that a task holds at once; and the parts of smaller tables.
PART, SPREAD = 2**22, 32


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows, held as floating point numbers where those are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each query: higher score, then smaller vector id."""
    order = np.lexsort((vec, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def _search(q_ids, queries, least, v_ids, vectors, rotation, k):
    """The k best of the vectors, longest first, for each query, as far as they can reach ``least``."""
    q_turned, v_turned = queries @ rotation, vectors @ rotation
    q_length, v_length = np.linalg.norm(q_turned, axis=1), np.linalg.norm(v_turned, axis=1)
    q_rest = np.linalg.norm(q_turned[:, LEADING:], axis=1)
    v_rest = np.linalg.norm(v_turned[:, LEADING:], axis=1)
    found = (np.empty(0, np.int64),) * 3
    for start in range(0, len(v_ids), STEP):
        part = slice(start, start + STEP)
        slack = 1e-9 * q_length * v_length[start] + 1e-6
        rows = np.flatnonzero(q_length * v_length[start] + slack >= least)
        if not len(rows):
            break  # later vectors are shorter
        columns = np.arange(start, min(start + STEP, len(v_ids)))
        if vectors.shape[1] > WIDE:
            bound = q_turned[rows, :LEADING] @ v_turned[part, :LEADING].T + np.outer(q_rest[rows], v_rest[part])
            near = bound + slack[rows, None] >= least[rows, None]
            rows, columns = rows[near.any(axis=1)], columns[near.any(axis=0)]
        score = _products(queries[rows], vectors[columns])
        floor = np.maximum(least[rows], -2.0**62)
        r, c = np.divmod(np.flatnonzero(score >= floor.astype(score.dtype)[:, None]), max(len(columns), 1))
        other = q_ids[rows[r]] != v_ids[columns[c]]
        r, c = r[other], c[other]
        new = rows[r], v_ids[columns[c]], score[r, c].astype(np.int64)
        found = tuple(np.concatenate(x) for x in zip(found, new))
        top = _best(*found, k)
        found = tuple(x[top] for x in found)
        count = np.bincount(found[0], minlength=len(q_ids))
        last = np.cumsum(count) - 1
        full = count >= k
        least = np.where(full, np.maximum(least, found[2][last] if len(found[2]) else 0), least)
    return found


def _packed(width: int, parts: int, kind: str):
    """Deals the vectors of each batch over ``parts``, those of one part as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy().astype("<i8"), _matrix(batch.column("v"), width).astype(kind)
            first = int(ids[0]) if len(ids) else 0  # so that small batches do not all begin with the same part
            dealt = [((first + k) % parts, slice(k, None, parts)) for k in range(min(parts, len(ids)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part for part, _ in dealt], pa.int64()),
                 pa.array([ids[own].tobytes() for _, own in dealt], pa.binary()),
                 pa.array([vectors[own].tobytes() for _, own in dealt], pa.binary())], ["part", "ids", "vectors"])
    return run


def _unpacked(rows: pa.Table, width: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of packed rows, longest first."""
    ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), "<i8")
    vectors = np.frombuffer(b"".join(rows.column("vectors").to_pylist()), kind).reshape(-1, width).astype(np.int64)
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    return ids[order], vectors[order]


def top_products(vectors: DataFrame, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """For each query, the k other vectors (vec_id, embedding) of the largest integer inner product.

    Components count as floor(scale * x); queries are the rows whose vec_id is divisible
    by ``every``. Ties go to the smaller vec_id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``. Vectors that are null, or hold null or non-finite components, take no part;
    shorter vectors count as filled with zeros. With fewer than k others, all are returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)) & F.col(
        "vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")).withColumn(
        "length", F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    spark, is_query = vectors.sparkSession, F.col("vec_id") % every == 0
    total, width, asked, largest = rows.agg(
        F.count("*"), F.max(F.size("v")), F.count_if(is_query),
        F.max(F.aggregate("v", F.lit(0).cast("long"), lambda m, x: F.greatest(m, F.abs(x))))).first()
    width = max(width or 1, 1)
    kind = next(f"<i{size}" for size in (1, 2, 4, 8) if (largest or 0) < 2 ** (8 * size - 1))
    head = rows.orderBy(F.desc("length"), "vec_id").limit(BLOCK).select("vec_id", "v").toArrow().combine_chunks()
    head_ids = head.column("vec_id").to_numpy()
    longest = (_matrix(head.column("v").combine_chunks(), width) if head.num_rows
               else np.zeros((0, width), np.int64))
    rotation = np.linalg.svd(longest.astype(float), full_matrices=True)[2].T if len(longest) else np.eye(width)

    most = max(PART // width, 1)
    parts, query_parts = max(-(-total // most), min(-(-total // BLOCK), SPREAD), 1), max(-(-asked // most), 1)
    pack = lambda df, n: df.select("vec_id", "v").mapInArrow(_packed(width, n, kind), "part long, ids binary, vectors binary")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = pack(rows, parts).withColumn("query_part", each(query_parts))
    queries = pack(rows.where(is_query), query_parts).withColumnRenamed("part", "query_part").withColumn("part", each(parts))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        (v_ids, v), (all_ids, all_queries) = _unpacked(candidates, width, kind), _unpacked(queries, width, kind)
        found = [(np.empty(0, np.int64),) * 3]
        for start in range(0, len(all_ids) if len(v_ids) else 0, BLOCK):
            q_ids, q = all_ids[start:start + BLOCK], all_queries[start:start + BLOCK]
            least = np.full(len(q), -np.inf)
            if len(head_ids) > k:
                known = np.where(q_ids[:, None] == head_ids, -2.0**62, _products(q, longest))
                least = np.partition(known, len(head_ids) - k, axis=1)[:, len(head_ids) - k]
            query, vec, score = _search(q_ids, q, least, v_ids, v, rotation, k)
            found.append((q_ids[query], vec, score))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = candidates.groupBy("part", "query_part").cogroup(queries.groupBy("part", "query_part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
