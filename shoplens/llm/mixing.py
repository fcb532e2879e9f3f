"""Mixing document sources to target weights, in blocks of equal word counts.

Each source's documents are laid end to end in a seeded order, split over shards,
and cut into equal blocks of words. Sainte-Lague apportionment (each further block
goes to the highest quotient weight / (2 * blocks + 1)) gives each source, and within
it each shard, a whole number of blocks. A shard with a quota above its block count repeats all
its blocks; the rest of the quota is spread over it evenly from a seeded start.
What a document contributes follows from its offset alone, so blocks are never stored.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, BLOCK_WORDS, SHARD_WORDS, MAX_SHARDS = (5, 2, 1), 64, 50_000, 50_000


def apportioned(weights: np.ndarray, caps: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague seats for each weight, none above its cap, ties to the earlier one."""
    weights, caps = np.asarray(weights, float), np.asarray(caps, np.int64)
    seats = min(int(seats), int(caps.sum()))
    if seats <= 0 or not (weights > 0).any():
        return np.zeros(len(weights), np.int64)
    given = lambda divisor: np.minimum(np.floor(np.minimum(weights / divisor, 2.0**62) + 0.5), caps).astype(np.int64)
    low, high = weights[weights > 0].min() / (2.0 * seats + 2), weights.max() * 4
    for _ in range(200):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    out = given(high)
    while (left := seats - int(out.sum())) > 0:  # weights tied at the divisor
        quotient = np.where(out < caps, weights / (2 * out + 1), -1.0)
        best = np.lexsort((np.arange(len(out)), -quotient))[:left]
        out[best[quotient[best] >= 0]] += 1
    return out


def targets(weights: np.ndarray, sizes: np.ndarray, share: float, most: float) -> np.ndarray:
    """Splits share * total size by weight; what exceeds ``most`` times a size goes to the others."""
    weights, sizes = np.asarray(weights, float), np.asarray(sizes, float)
    out, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        part = left * weights / weights[free].sum()
        full = free & (part >= most * sizes)
        if not full.any():
            out[free] = part[free]
            break
        out[full] = most * sizes[full]
        left, free = left - out[full].sum(), free & ~full
    return out


def mixed(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: int = 2,
          block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How many words of each document (doc_id, text, source) a weighted mix takes.

    Sources in code-point order, null last, get the ``weights`` in turn and share
    ``share`` times all words; no source or document gives more than ``most`` times its
    words. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (repeats counted). Null and empty texts have no words and give none. The
    same rows give the same mix. One row for each source passes through the driver.
    """
    at = _placed(docs, weights, share, most, block_words, seed)
    before = (_taken_before(F.col("end"), block_words) - _taken_before(F.col("end") - F.col("size"), block_words))
    return at.select("doc_id", "size", "source_size", "target", before.cast("long").alias("taken"))


def _placed(docs: DataFrame, weights: tuple, share: float, most: int, block_words: int, seed: int) -> DataFrame:
    """Each document's size and place (``end``) in its shard, with the shard's blocks, quota and start."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    spark = docs.sparkSession
    sources = [(r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources.sort(key=lambda s: (s[0] is None, s[0] or ""))
    sizes = np.array([s[1] for s in sources], np.int64)
    weight = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    aims = targets(weight, sizes, share, most)
    shard_words = max(SHARD_WORDS, int(sizes.sum()) // MAX_SHARDS + 1)
    plan = spark.createDataFrame(
        [(i, s, int(n), float(t), int(-(-n // shard_words)) or 1) for i, ((s, n), t) in enumerate(zip(sources, aims))],
        "source_no int, source string, source_size long, target double, shards int")
    dealt = sized.join(plan, sized.source.eqNullSafe(plan.source)).drop("source").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))
    cells = sorted(tuple(r) for r in dealt.groupBy("source_no", "shard").agg(F.sum("size")).collect())
    quotas = spark.createDataFrame(_quotas(cells, weight, aims, most, block_words, seed),
                                   "source_no int, shard long, blocks long, quota long, start long")
    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn("end", end).join(quotas, ["source_no", "shard"])


def _quotas(cells: list, weight: np.ndarray, aims: np.ndarray, most: int, block: int, seed: int) -> list:
    """Blocks, quota and seeded start of each (source, shard, words) cell."""
    words = np.array([c[2] for c in cells], np.int64)
    source = np.array([c[0] for c in cells], np.int64)
    blocks = -(-words // block)
    caps = np.bincount(source, most * blocks, len(weight)).astype(np.int64)
    seats = apportioned(weight, np.minimum(caps, np.ceil(aims / block)), round(aims.sum() / block))
    out = []
    for i in range(len(weight)):
        own = np.flatnonzero(source == i)
        for k, quota in zip(own, apportioned(words[own], most * blocks[own], seats[i])):
            start = zlib.crc32(f"{seed} {i} {cells[k][1]}".encode()) % max(int(blocks[k]), 1)
            out.append((i, int(cells[k][1]), int(blocks[k]), int(quota), start))
    return out


def _chosen(block):
    """How many of a shard's first ``block`` blocks are taken once more than the others."""
    return F.floor((block * F.expr("quota % greatest(blocks, 1)") + F.col("start")) / F.greatest("blocks", F.lit(1)))


def _whole_times():
    return F.floor(F.col("quota") / F.greatest("blocks", F.lit(1)))


def _taken_before(x, block: int):
    """Words that the mix takes from the first ``x`` words of a shard."""
    whole = F.floor(x / F.lit(block))
    return _whole_times() * x + _chosen(whole) * block + (_chosen(whole + 1) - _chosen(whole)) * (x - whole * block)


def _parts(block: int):
    """Word ranges of a document that the mix takes: all of it as often as its blocks repeat, and each run of further blocks."""
    first, begin = F.floor((F.col("end") - F.col("size")) / block), F.col("end") - F.col("size")
    blocks = F.filter(F.sequence(first, F.floor((F.col("end") - 1) / block)), lambda i: _chosen(i + 1) > _chosen(i))
    ranges = F.transform(blocks, lambda i: F.struct(
        (F.greatest(i * block, begin) - begin).cast("long").alias("a"),
        (F.least((i + 1) * block, F.col("end")) - begin).cast("long").alias("b")))
    none = F.array().cast("array<struct<a:bigint,b:bigint>>")
    runs = F.aggregate(ranges, none, lambda done, r: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["b"] == r["a"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["a"].alias("a"), r["b"].alias("b"))))).otherwise(F.concat(done, F.array(r))))
    whole = F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b"))
    return F.when(F.col("size") == 0, F.array(whole)).otherwise(F.concat(F.array_repeat(whole, _whole_times().cast("int")), runs))


def mixed_texts(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as documents: each row as often as it is taken whole, and an excerpt for each further run of blocks.

    Keeps the columns of ``docs``, whatever their names. An excerpt has the words of the blocks that
    the mix chose, and updates ``n_chars`` if there is such a column. Texts without words are kept once. Rows that repeat a
    doc_id are taken alike.
    """
    takes = _placed(docs, weights, share, most, block_words, seed).select(
        "doc_id", F.col("size").alias("words"), _parts(block_words).alias("parts")).dropDuplicates(["doc_id"])
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("doc"))
    whole = lambda part: part["b"] - part["a"] == F.col("words")
    words = F.when(~F.forall("parts", whole), F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
    # The outer transform names the words, so that a text is split once for all its excerpts.
    excerpts = F.transform(F.array(words), lambda own: F.transform("parts", lambda part: F.when(~whole(part), F.array_join(
        F.slice(own, (part["a"] + 1).cast("int"), (part["b"] - part["a"]).cast("int")), ""))))[0]
    cut = rows.join(takes, F.col("id").eqNullSafe(F.col("doc_id"))).select("doc", F.explode(excerpts).alias("excerpt"))
    changed = {"text": F.coalesce("excerpt", "doc.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("excerpt").cast(docs.schema["n_chars"].dataType), "doc.n_chars")
    return cut.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])
