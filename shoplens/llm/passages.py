"""Passages that repeat across documents, by a sparse suffix array over the whole corpus.

Of every window of word runs, the run with the smallest hash is retained, so equal
passages retain suffixes at equal places. Suffixes whose leading words no other document
has are dropped. The rest carry the words around them and are sorted over all partitions, once
by the words that follow and once by those before; each is compared with its nearest neighbours from other documents,
and a match is extended left and right. The nearest neighbours also bound how many words any other document
shares on either side. A window within these bounds that no match covers may still be in a document
further away, so its hash is looked up among all suffixes with the same leading words. Overlapping passages are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.storage import stored
from shoplens.llm.text import Words, mix, powers, slices

PASSAGE_WORDS = 50
#: A key with more than one in so many rows is joined by broadcast; there are fewer such keys than this.
HOT_SHARE = 1000


def _retained(runs: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose hash is the smallest of some ``width`` neighbouring runs of one row.

    With each comes how many runs lie before it in those windows, at least and at most.
    """
    if len(runs) < width:
        return (np.empty(0, np.int64),) * 3
    least, at, done = runs.copy(), np.arange(len(runs)), 1
    while done < width:  # doubles the range that each minimum covers, up to the window width
        step = min(done, width - done)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = runs[at]
        done += step
    start = np.arange(len(at))
    row = np.searchsorted(rows, start, side="right") - 1
    start = start[start + width <= rows[row + 1]]
    kept, first, count = np.unique(at[start], return_index=True, return_counts=True)
    most = kept - start[first]
    return kept, most - count + 1, most


def _suffixes(lead: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, rows = Words(part.column("text")).windows(lead)
            kept, least, most = _retained(runs, rows, width)
            row = np.searchsorted(rows, kept, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(runs[kept].view(np.int64)),
                 *(pa.array(x.astype(np.int32)) for x in (kept - rows[row], least, most))],
                ["doc_id", "lead", "place", "least", "most"])
    return run


def _surrounded(lead: int, reach: int):
    """Adds the ``reach`` words (three hash bytes each) after and before each retained run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, places = Words(part.column("text")), part.column("places")
            count = np.diff(places.offsets.to_numpy())
            row = np.repeat(np.arange(part.num_rows), count)
            held = places.flatten()
            place = held.field("place").to_numpy().astype(np.int64)
            marks = np.append((words.hashes >> np.uint64(40)) | np.uint64(1), np.uint64(0)).astype(">u4")
            marks = marks.view(np.uint8).reshape(-1, 4)[:, 1:]
            first, last = words.rows[row][:, None], words.rows[row + 1][:, None]
            side = np.arange(reach)
            after = (words.rows[row] + place + lead)[:, None] + side
            before = (words.rows[row] + place - 1)[:, None] - side
            text = lambda at: pa.array([r.tobytes() for r in marks[
                np.where((at >= first) & (at < last), at, len(marks) - 1)]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), *(held.field(k) for k in ("lead", "place", "least", "most")),
                 text(after), text(before)], ["doc_id", "lead", "place", "least", "most", "after", "before"])
    return run


def _marks(column: pa.Array, reach: int) -> np.ndarray:
    """The hash of each word of stored contexts, one row each."""
    high, middle, low = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, reach, 3).astype(np.uint32).T
    return (high << 16 | middle << 8 | low).T


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two contexts have in common; 0 is the end of a text."""
    return np.logical_and.accumulate((a == b) & (a > 0), axis=1).sum(axis=1)


def _compared(side: str, reach: int):
    """Compares sorted suffixes with the nearest rows before and after them of other documents.

    Returns for each suffix the longest match found, as words before (``left``, -1 without any) and after its run
    (``right``) and the smallest ``other`` document, and which of its windows may be elsewhere still: those with
    ``least`` to ``most`` words before the run. A neighbour in another batch is not looked at; it may share
    everything, so the windows stay open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            doc, key = batch.column("doc_id").to_numpy(), batch.column("lead").to_numpy()
            least, most = (batch.column(name).to_numpy().copy() for name in ("least", "most"))
            after, before = (_marks(batch.column(name), reach) for name in ("after", "before"))
            start = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])]))
            block = np.searchsorted(start, np.arange(n), side="right") - 1
            left, right, other = np.full(n, -1, np.int32), np.full(n, -1, np.int32), np.zeros(n, np.int64)
            bound, covered = np.zeros(n, np.int32), []
            for near in (start[block] - 1, np.append(start[1:], n)[block]):
                known = (near >= 0) & (near < n)
                bound[~known] = reach
                own = np.flatnonzero(known)
                own = own[key[own] == key[near[own]]]
                r, l = _shared(after[own], after[near[own]]), _shared(before[own], before[near[own]])
                bound[own] = np.maximum(bound[own], r if side == "after" else l)
                long = l + r >= reach
                own, l, r = own[long], l[long], r[long]
                found = doc[near[own]]
                other[own] = np.where(left[own] < 0, found, np.minimum(other[own], found))
                left[own], right[own] = np.maximum(left[own], l), np.maximum(right[own], r)
                covered.append((own, reach - r, l))
            if side == "after":
                least = np.maximum(least, reach - bound)
            else:
                most = np.minimum(most, bound)
            for own, low, high in covered * 2:  # twice, as one match may open the way for the other
                least[own] = np.where(low <= least[own], np.maximum(least[own], high + 1), least[own])
                most[own] = np.where(high >= most[own], np.minimum(most[own], low - 1), most[own])
            out = pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "lead", "place")),
                 *(pa.array(x) for x in (left, right, other, least.astype(np.int32), most.astype(np.int32)))],
                ["doc_id", "lead", "place", "left", "right", "other", "least", "most"])
            yield out.filter(pa.array((left >= 0) | (least <= most)))
    return run


def _windows(reach: int):
    """A hash of each window with ``least`` to ``most`` words before the retained run, and where it starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            after, before = (
                np.pad(np.cumsum(_marks(batch.column(name), reach) * powers(reach, np.uint64(step)), axis=1, dtype=np.uint64),
                       ((0, 0), (1, 0)))
                for name, step in (("after", 0x9E3779B97F4A7C15), ("before", 0xC2B2AE3D27D4EB4F)))
            least, most = (batch.column(name).to_numpy().astype(np.int64) for name in ("least", "most"))
            count = np.maximum(most - least + 1, 0)
            row = np.repeat(np.arange(batch.num_rows), count)
            left = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - least, count)
            lead = batch.column("lead").to_numpy().view(np.uint64)[row]
            window = mix(lead + mix(after[row, reach - left] + mix(before[row, left] + left.astype(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(window.view(np.int64)),
                 pa.array((batch.column("place").to_numpy()[row] - left).astype(np.int32))], ["doc_id", "window", "start"])
    return run


def _joined(rows: DataFrame, keys: DataFrame, by: str, hot: DataFrame) -> DataFrame:
    """Joins ``keys``, unique on ``by``; rows of the few ``hot`` keys stay where they are instead of meeting in one task."""
    hot = F.broadcast(hot.select(by))
    return rows.join(F.broadcast(keys.join(hot, by, "left_semi")), by).unionByName(
        rows.join(hot, by, "left_anti").join(keys.join(hot, by, "left_anti"), by))


def _in_several(rows: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """The values of ``by`` that several documents have, with the smallest and largest id; and the hot ones among them."""
    keys = stored(rows.groupBy(by).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
                  .where("low < high"))
    return keys.drop("n"), keys.where(F.col("n") * HOT_SHARE > rows.count())


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``passage_words`` words that another document (doc_id, text) has as well.

    Words are runs of anything but ASCII white space, A-Z in either case. Returns one row
    for each merged passage: ``doc_id``, ``start`` and ``end`` (word numbers, end excluded), ``n_words`` and
    ``other_doc_id``, the smallest id found to share a part of it; where that is smaller than doc_id, an earlier
    document has the passage. Null, empty and shorter texts have none. Repeats within one document
    do not count. Rows of equal doc_id count as one document.
    """
    lead = passage_words // 2
    reach = passage_words - lead
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    row = "doc_id long, lead long, place int, least int, most int"
    suffixes = stored(docs.mapInArrow(_suffixes(lead, reach + 1), row))
    common, hot = _in_several(suffixes, "lead")
    places = _joined(suffixes, common.select("lead"), "lead", hot).groupBy("doc_id").agg(
        F.collect_list(F.struct("lead", "place", "least", "most")).alias("places"))
    around = stored(docs.join(places, "doc_id").mapInArrow(_surrounded(lead, reach), row + ", after binary, before binary"))
    found = stored(_neighbours(around, "after", reach).union(_neighbours(around, "before", reach)))

    doubtful = found.where("least <= most").groupBy("doc_id", "lead", "place").agg(
        F.count_distinct("side").alias("sides"), F.max("least").alias("least"), F.min("most").alias("most")).where(
        "sides = 2 and least <= most")
    sought = stored(doubtful.groupBy("lead").agg(F.min("least").alias("from"), F.max("most").alias("to")))
    windows = stored(_joined(around, sought, "lead", hot).withColumn("least", F.greatest("least", "from"))
                     .withColumn("most", F.least("most", "to")).where("least <= most")
                     .mapInArrow(_windows(reach), "doc_id long, window long, start int"))
    shared, frequent = _in_several(windows, "window")
    elsewhere = _joined(windows, shared, "window", frequent)

    spans = found.where("left >= 0").select(
        "doc_id", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + lead + F.col("right")).alias("end"),
        "other").union(elsewhere.select(
            "doc_id", "start", F.col("start") + passage_words,
            F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))))
    ordered = Window.partitionBy("doc_id").orderBy("start", "end", "other")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    return (parted.withColumn("passage", F.sum("new").over(ordered)).groupBy("doc_id", "passage")
            .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
                 F.min("other").alias("other_doc_id"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_doc_id"))


def _neighbours(around: DataFrame, side: str, reach: int) -> DataFrame:
    """Compares suffixes that are neighbours when sorted by their leading words and then one side's."""
    order = ["lead", side, "doc_id", "place"]
    tasks = max(around.rdd.getNumPartitions(), int(around.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (around.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
            .mapInArrow(_compared(side, reach), "doc_id long, lead long, place int, left int, right int, other long, "
                                                "least int, most int").withColumn("side", F.lit(side)))
