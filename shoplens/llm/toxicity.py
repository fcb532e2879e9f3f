"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each byte of a word from the five before it. What a class has not
seen after a context is estimated from continuation counts that both classes share,
so a rare expression counts only as far as its context tells the classes apart. A text's
evidence is its log-likelihood ratio per word, over all words and over the telling ones
alone; a logistic fit turns it into a probability.

The models are stored tables that grow with the training texts. Each task has a fixed-size
table of the most frequent sequences at hand; words with a sequence that this cannot
settle get its value by a join with the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.storage import stored
from shoplens.llm.text import ALPHANUMERIC, Distinct, Words, mix, slices

DISCOUNT, FREQUENT, CALIBRATION_ROWS = 0.75, 1 << 22, 50_000
#: A word whose log-likelihood ratio exceeds this tells of toxicity by itself.
TELLING = 2.0
_GRAM = np.uint64((1 << 48) - 1)
_WEIGHED = ("row long, doc_id long, evidence double, telling double, n_words long, "
            "rest array<struct<times: long, known: double, grams: array<long>>>")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = Distinct(Words(part.column("text"), ALPHANUMERIC))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(float)
        times = np.bincount(words.word, minlength=len(words.sizes))
        bad = np.bincount(words.word, toxic[words.row], len(words.sizes))
        grams = [(tail & _GRAM, times[:live], bad[:live]) for live, tail in words.tails()]
        if grams:
            keys, times, bad = (np.concatenate(x) for x in zip(*grams))
            keys, at = np.unique(keys, return_inverse=True)
            bad = np.bincount(at, bad).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int64)), pa.array(bad),
                 pa.array(np.bincount(at, times).astype(np.int64) - bad)], ["gram", "toxic", "ordinary"])


def evidence_models(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios of byte sequences, and of contexts before a byte new to both classes.

    Counts cover all of ``training`` (text, toxic). Both tables have a row (gram, n, value) for
    each sequence seen.
    """
    grams = stored(training.select("text", "toxic").mapInArrow(_counted, "gram long, toxic long, ordinary long")
                   .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                   .withColumn("context", F.shiftright("gram", 8))
                   .withColumn("short", F.col("gram").bitwiseAND(F.lit(0xFFFFFF))))
    seen = lambda name: F.count_if(F.col(name) > 0)
    contexts = grams.groupBy("context").agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"),
        (DISCOUNT * seen("toxic") / F.greatest(F.sum("toxic"), F.lit(1))).alias("free_toxic"),
        (DISCOUNT * seen("ordinary") / F.greatest(F.sum("ordinary"), F.lit(1))).alias("free_ordinary"))
    contexts = stored(contexts.withColumns({f"free_{c}": F.when(F.col(f"all_{c}") == 0, 1.0).otherwise(
        F.col(f"free_{c}")) for c in ("toxic", "ordinary")}))
    short = grams.groupBy("short").agg(F.count("*").alias("types"))
    before = short.groupBy(F.shiftright("short", 8).alias("before")).agg(
        F.sum("types").alias("all_types"), F.count("*").alias("kinds"))
    shared = short.join(before, F.shiftright("short", 8) == F.col("before")).select("short", (
        (F.col("types") - DISCOUNT + DISCOUNT * F.col("kinds") / 256) / F.col("all_types")).alias("shared"))
    chance = lambda c: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(f"all_{c}", F.lit(1))
                        + F.col(f"free_{c}") * F.col("shared"))
    scored = grams.join(contexts, "context").join(shared, "short").select(
        "gram", (F.col("toxic") + F.col("ordinary")).alias("n"),
        F.log(chance("toxic") / chance("ordinary")).cast("float").alias("value"))
    return stored(scored), stored(contexts.select(
        F.col("context").alias("gram"), (F.col("all_toxic") + F.col("all_ordinary")).alias("n"),
        F.log(F.col("free_toxic") / F.col("free_ordinary")).cast("float").alias("value")))


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys) % np.uint64(size)).astype(np.int64)


def _slotted(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("gram").to_numpy(zero_copy_only=False).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(keys, size)), *batch.columns], ["slot", "gram", "n", "value"])
    return run


def _frequent(model: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent sequence of each used slot, its value, and whether the model has others there."""
    held = (model.mapInArrow(_slotted(size), "slot long, gram long, n long, value float")
            .groupBy("slot").agg(F.max(F.struct("n", "gram", "value")).alias("top"), F.count("*").alias("n"))
            .select("top.gram", "top.value", (F.col("n") > 1).alias("shared")).toArrow())
    return size, held.column("gram").to_numpy().astype(np.uint64), *(held.column(c).to_numpy() for c in ("value", "shared"))


def _spread(size: int, grams: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Puts the sequences into their slots; only the used ones are sent to the tasks."""
    at = _slots(grams, size)
    table = np.full(size, ~np.uint64(0)), np.zeros(size, np.float32), np.zeros(size, bool)
    for slots, column in zip(table, (grams, *columns)):
        slots[at] = column
    return table


def _looked_up(table: tuple[np.ndarray, np.ndarray, np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each sequence, NaN without one, and whether only the stored model can tell it."""
    keys, values, shared = table
    at = _slots(grams, len(keys))
    hit = keys[at] == grams
    return np.where(hit, values[at], np.nan), ~hit & shared[at]


def _weighed(grams, contexts):
    """Sums the values of each text's words; ``rest`` has the words with sequences left to the stored models."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_gram, by_context = _spread(*grams.value), _spread(*contexts.value)
        for part in slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC)
            distinct = Distinct(words)
            value = np.zeros(len(distinct.sizes))
            open_words, open_grams = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for live, tail in distinct.tails():
                gram = tail & _GRAM
                found, unsettled = _looked_up(by_gram, gram)
                new = np.flatnonzero(np.isnan(found) & ~unsettled)
                found[new], unsettled[new] = _looked_up(by_context, gram[new] >> np.uint64(8))
                value[:live] += np.nan_to_num(found)
                open_words.append(np.flatnonzero(unsettled))
                open_grams.append(gram[unsettled])
            rest = _rest(distinct, value, np.concatenate(open_words), np.concatenate(open_grams), part.num_rows)
            value[np.concatenate(open_words)] = 0
            total = lambda v: pa.array(distinct.sums(v, part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), total(value), total(np.maximum(value - TELLING, 0)),
                 pa.array(words.counts), rest], ["row", "doc_id", "evidence", "telling", "n_words", "rest"])
    return run


def _rest(distinct: Distinct, value: np.ndarray, word: np.ndarray, gram: np.ndarray, rows: int) -> pa.Array:
    """For each text, its words with open sequences: how often they occur, their value so far, the sequences."""
    order = np.argsort(word, kind="stable")
    first = np.searchsorted(word[order], np.arange(len(value) + 1))
    at = np.flatnonzero(np.diff(first)[distinct.word])
    pairs, times = np.unique(distinct.row[at] * max(len(value), 1) + distinct.word[at], return_counts=True)
    row, own = np.divmod(pairs, max(len(value), 1))
    count = first[own + 1] - first[own]
    ends = np.concatenate([[0], np.cumsum(count)])
    taken = np.arange(ends[-1]) + np.repeat(first[own] - ends[:-1], count)
    grams = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(gram[order][taken].astype(np.int64)))
    found = pa.StructArray.from_arrays([pa.array(times.astype(np.int64)), pa.array(value[own]), grams], ["times", "known", "grams"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), found)


def _settled(weighed: DataFrame, grams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Adds the words of ``rest``, whose open sequences are looked up in the whole models, each once."""
    words = weighed.select("row", F.posexplode("rest").alias("word", "rest")).select(
        "row", "word", "rest.times", "rest.known", F.explode("rest.grams").alias("gram"))
    contexts = contexts.select(F.col("gram").alias("context"), F.col("value").alias("backoff"))
    values = (words.select("gram").distinct().join(grams.select("gram", "value").hint("merge"), "gram", "left")
              .withColumn("context", F.shiftright("gram", 8)).join(contexts.hint("merge"), "context", "left")
              .select("gram", F.coalesce("value", "backoff", F.lit(0.0)).alias("value")))
    value = F.col("known") + F.col("value")
    late = (words.join(values.hint("merge"), "gram").groupBy("row", "word", "times", "known")
            .agg(F.sum("value").alias("value")).groupBy("row").agg(
                F.sum(F.col("times") * value).alias("late_evidence"),
                F.sum(F.col("times") * F.greatest(value - TELLING, F.lit(0.0))).alias("late_telling")))
    mean = lambda c: ((F.col(c) + F.coalesce(f"late_{c}", F.lit(0.0))) / F.greatest("n_words", F.lit(1))).alias(c)
    return weighed.join(late.hint("merge"), "row", "left").select("doc_id", mean("evidence"), mean("telling"), "n_words")


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression weights, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def toxicity(docs: DataFrame, labels: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The probability that each document (doc_id, text) is toxic, learned from ``labels`` (doc_id, toxic 0/1).

    Four fifths of the labelled documents, by a hash of their ids, feed the language models
    and the rest, at most ``CALIBRATION_ROWS`` of them, the logistic fit. Returns ``doc_id``
    and ``score``. Null and empty texts have no evidence either way. Labels that are null or
    without a document are left out; without any left, every score is 0. ``frequent``, the slots
    of the tables that each task holds, changes the memory and time taken, not the scores.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    fitting = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    context = docs.sparkSession.sparkContext
    models = evidence_models(docs.join(labels.where(~fitting).hint("merge"), "doc_id"))
    tables = (context.broadcast(_frequent(m, frequent)) for m in models)
    weighed = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_weighed(*tables), _WEIGHED))
    weighed = stored(_settled(weighed, *models))
    features = [F.col("evidence"), F.col("telling"), F.col("telling") * F.log1p("n_words")]
    sample = (weighed.join(labels.where(fitting), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
              .limit(CALIBRATION_ROWS).select("toxic", *features).toPandas().to_numpy(float))
    if not len(sample):
        return weighed.select("doc_id", F.lit(0.0).alias("score"))
    *weights, constant = (float(w) for w in logistic(sample[:, 1:], sample[:, 0]))
    total = sum((w * f for w, f in zip(weights, features)), F.lit(constant))
    return weighed.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
