"""Near-duplicate documents by one-permutation hashing, exact on the final links.

Each document's set of word shingles is hashed once; the hashes fall into bins and
the smallest of each bin is kept. An empty bin copies the bin that a fixed random
sequence names for it (optimal densification). Bands of bins are bucket keys.
Documents with equal sets are one class from then on. In a bucket, every class is
compared with one hub, so a bucket of n classes costs n - 1 pairs; classes that
this leaves in different components meet a new hub in the next round, until a round
confirms no further link. Links can still be left between two altered copies that
never were hubs. Similar sets have one of their rarest shingles in common, so the
classes of buckets that hold several components are grouped once more by those, and
compared until no group has two components with a pair left. Pairs are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import stored
from shoplens.llm.text import Words, mix, slices

BANDS, BAND_ROWS, SHINGLE_WORDS, SIMILARITY = 32, 6, 5, 85


def _sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each row, and the row of each."""
    runs, rows = words.windows(width)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    return runs[new], row[new]


def _densified(least: np.ndarray) -> np.ndarray:
    """Fills the empty bins (largest value) of each row from bins that a fixed sequence names."""
    n, bins = least.shape
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out, attempt = least.copy(), 0
    todo = np.argwhere(least == empty)
    while len(todo):
        attempt += 1
        donor = mix((todo[:, 1] + attempt * bins).astype(np.uint64)) % np.uint64(bins)
        value = least[todo[:, 0], donor.astype(np.int64)]
        found = value != empty
        out[todo[found, 0], todo[found, 1]] = value[found]
        todo = todo[~found]
    return out


def band_keys(hashes: np.ndarray, row: np.ndarray, n: int, bands: int, band_rows: int) -> np.ndarray:
    """The bucket keys (n x bands) of n rows, none of which may be without shingles."""
    bins = bands * band_rows
    least = np.full(n * bins, 0xFFFFFFFFFFFFFFFF, np.uint64)
    spread = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    cell = row * bins + (spread % np.uint64(bins)).astype(np.int64)
    np.minimum.at(least, cell, spread >> np.uint64(1))
    filled = _densified(least.reshape(n, bins)).reshape(n, bands, band_rows)
    keys = np.zeros((n, bands), np.uint64)
    for k in range(band_rows):
        keys = mix(keys + filled[:, :, k])
    return mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _signatures(width: int, bands: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, row = _sets(Words(part.column("text")), width)
            size = np.bincount(row, minlength=part.num_rows)
            full = np.flatnonzero(size)
            prints = np.zeros((2, part.num_rows), np.uint64)
            offsets = np.zeros(part.num_rows + 1, np.int64)
            keys = np.empty((0, bands), np.int64)
            if len(full):
                at = np.concatenate([[0], np.cumsum(size[full])[:-1]])
                prints[0, full] = np.add.reduceat(mix(hashes + np.uint64(1)), at)
                prints[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5555555555555555)), at)
                keys = band_keys(hashes, np.searchsorted(full, row), len(full), bands, band_rows)
            offsets[1:] = np.cumsum(size > 0) * bands
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(size.astype(np.int64)),
                pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "keys"])
    return run


def _confirm(width: int, similarity: int):
    """Keeps the pairs whose sets reach the similarity (percent of intersection to union)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text_a"), "text_b"):
            texts = pa.concat_arrays([part.column("text_a").dictionary_encode().dictionary,
                                      part.column("text_b")])
            hubs, n_hubs = part.column("text_a").dictionary_encode(), len(texts) - part.num_rows
            hashes, row = _sets(Words(texts), width)
            bounds = np.searchsorted(row, np.arange(len(texts) + 1))
            hub = hubs.indices.to_numpy(zero_copy_only=False)
            keep = np.zeros(part.num_rows, bool)
            for i in range(part.num_rows):
                a = hashes[bounds[hub[i]]:bounds[hub[i] + 1]]
                b = hashes[bounds[n_hubs + i]:bounds[n_hubs + i + 1]]
                if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
                    continue
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                both = int((a[at] == b).sum())
                keep[i] = 100 * both >= similarity * (len(a) + len(b) - both)
            yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, row = _sets(Words(part.column("text")), width)
            size = np.bincount(row, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(size[row].astype(np.int64))],
                ["id", "key", "size"])
    return run


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Groups the documents (doc_id, text) that near copies link.

    Two documents are linked if their sets of ``shingle_words``-word shingles have
    ``100 * intersection >= similarity * union``. Returns for each row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links reach) and ``kept``
    (whether it is that document).

    A text of fewer words is one shingle. Null texts and texts without words have
    no shingles and stay alone. Rows that repeat a doc_id are returned as often as given.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = stored(docs.mapInArrow(
        _signatures(shingle_words, bands, band_rows),
        "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"))
    classes = marks.where("n_shingles > 0").groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("class_id"))
    buckets = (marks.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]).select(F.explode("keys").alias("key"), F.col("doc_id").alias("id")))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    active = stored(buckets.join(shared, "key").distinct())
    texts = stored(docs.join(active.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]))
    roots = _roots(active, texts, similarity, shingle_words)
    member = marks.join(classes, ["print_a", "print_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(
            F.col("doc_id")).alias("class_id"))
    return (member.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _links(pairs: DataFrame, texts: DataFrame, similarity: int, width: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    return stored(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, similarity), "a long, b long"))


def _extended(roots: DataFrame, links: DataFrame) -> DataFrame:
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def _split(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members (key, id and more) of groups that hold several components, each with its present root."""
    placed = members.drop("root").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return stored(placed.join(split.select("key"), "key"))


def _roots(active: DataFrame, texts: DataFrame, similarity: int, width: int) -> DataFrame:
    """The component (node, root) of each id that a bucket of ``active`` (key, id) links with another.

    A bucket's hub is its member with the most bucket mates in all its bands: the
    text that the others were copied from has more of them than any altered copy.
    """
    mates = (active.join(active.groupBy("key").agg(F.count("*").alias("n")), "key")
             .groupBy("id").agg((-F.sum("n")).alias("place")))
    roots = active.sparkSession.createDataFrame([], "node long, root long")
    active = stored(active.join(mates, "id").select("key", "place", "id", F.col("id").alias("root")))
    while True:
        hubs = active.groupBy("key").agg(F.min(F.struct("place", "id", "root")).alias("hub"))
        rest = active.join(hubs, "key").where("id <> hub.id")
        pairs = stored(rest.where("root <> hub.root").select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
                       .distinct())
        found = _links(pairs, texts, similarity, width)
        if found.isEmpty():
            return _completed(_split(rest.select("key", "id"), roots), roots, texts, similarity, width)
        roots = _extended(roots, found)
        active = _split(rest.select("key", "place", "id"), roots)


def _completed(left: DataFrame, roots: DataFrame, texts: DataFrame, similarity: int, width: int) -> DataFrame:
    """Adds to ``roots`` every link between the ids of ``left`` that is still missing.

    In any common order of all shingles, two similar sets share one within the first few of
    each, and the ranks of the first one shared bound how many they share in all. Rare shingles
    come first, which keeps the groups small. Each round compares several hubs of each group with
    the rest of it, and eight times as many in the next round.
    """
    some = texts.join(left.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(some.mapInArrow(_shingles(width), "id long, key long, size long"))
    spread = sets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ranked = sets.join(spread, "key", "left").withColumn("rank", F.row_number().over(
        Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(1)), "key")))
    first = ranked.where((F.col("n") > 1) & (100 * (F.col("size") - F.col("rank") + 1) >= similarity * F.col("size")))
    groups, hubs_each = _split(first.select("key", "id", "size", "rank"), roots), 8
    while not groups.isEmpty():
        order = F.xxhash64("id")
        hubs = groups.groupBy("key", F.pmod(order, F.lit(hubs_each)).alias("part")).agg(
            F.min(F.struct(order.alias("order"), "id", "size", "rank", "root")).alias("hub")).select("key", "hub")
        both = F.least(F.col("size") - F.col("rank"), F.col("hub.size") - F.col("hub.rank")) + 1
        pairs = groups.join(hubs, "key").where(
            (F.col("root") != F.col("hub.root"))
            & ((100 + similarity) * both >= similarity * (F.col("size") + F.col("hub.size"))))
        pairs = stored(pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
        found = _links(pairs, texts, similarity, width)
        rest = groups.join(hubs.select("key", F.col("hub.id").alias("id")), ["key", "id"], "left_anti")
        roots = _extended(roots, found)
        groups, hubs_each = _split(rest, roots), 8 * hubs_each
    return roots
