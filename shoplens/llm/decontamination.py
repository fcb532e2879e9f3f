"""Finds benchmark passages in training documents with an FM-index for each shard of documents.

A shard's words become symbols of the benchmark's vocabulary; runs of words too short
to hold any benchmark window cannot match and are left out. The rest is sorted into
a suffix array, whose Burrows-Wheeler transform is kept as wavelet-tree levels. All
windows are searched backwards at once by their ranks, occurrences are located
from sampled suffix positions, and overlapping ones are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.storage import stored
from shoplens.llm.text import ALPHANUMERIC, Words, slices

WINDOW_WORDS, SHARD_SYMBOLS, SAMPLE_STEP, BLOCK_BYTES = 10, 1 << 20, 16, 16 << 20


class FmIndex:
    """Full-text index of a symbol sequence in which 0 separates independent runs."""

    def __init__(self, text: np.ndarray, symbols: int):
        n, apart = len(text), text == 0
        rank = np.where(apart, np.cumsum(apart) - 1, text + apart.sum())
        step, order = 1, np.argsort(rank, kind="stable")
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[:max(n - step, 0)] = rank[step:] + 1
            both = rank * (n + symbols + 2) + ahead
            order = np.argsort(both, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(both[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            step *= 2
        self.before = text[order - 1]  # the Burrows-Wheeler transform
        self.first = np.searchsorted(text[order], np.arange(symbols + 2))
        sampled = np.concatenate([[True], apart[:-1]]) | (np.arange(n) % SAMPLE_STEP == 0)
        self.position = np.where(sampled[order], order, -1)
        self.levels = []
        row = self.before
        for bit in reversed(range(max(int(symbols).bit_length(), 1))):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its end."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def find(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The window and text position of every occurrence; window i is lengths[i] of ``symbols`` from starts[i] on."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.before))
        for k in reversed(range(lengths.max(initial=0))):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = symbols[starts[live] + k]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        count = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(starts)), count)
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        steps, walking = np.zeros(len(row), np.int64), self.position[row] < 0
        while walking.any():
            symbol = self.before[row[walking]]
            row[walking] = self.first[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
            walking = self.position[row] < 0
        return window, self.position[row] + steps


class Benchmark:
    """Distinct windows of benchmark items, as places in the items' symbols, and the items of each window.

    Everything is held in arrays of a few bytes a word, as each task gets a copy.
    """

    def __init__(self, ids: list[str], texts: pa.Array, width: int):
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64)) * 2]
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = Words(part.column("text"), ALPHANUMERIC)
            runs, rows = words.windows(width)
            parts.append((words.hashes, words.counts, runs, np.diff(rows)))
        hashes, counts, runs, sizes = map(np.concatenate, zip(*parts))
        self.vocabulary, self.width = np.unique(hashes), width
        self.text = (np.searchsorted(self.vocabulary, hashes) + 1).astype(np.int32)
        item = np.repeat(np.arange(len(sizes)), sizes)
        _, first, window = np.unique(runs, return_index=True, return_inverse=True)
        self.starts = (first + (np.cumsum(counts - sizes) - counts + sizes)[item[first]]).astype(np.int32)
        self.lengths = np.minimum(counts[item[first]], width).astype(np.int32)
        self.ids, number = np.unique(np.array(ids, object), return_inverse=True)
        owners = np.unique(window * max(len(self.ids), 1) + number[item])
        self.owners = (owners % max(len(self.ids), 1)).astype(np.int32)
        self.owned = np.searchsorted(owners, np.arange(len(first) + 1) * max(len(self.ids), 1))
        self.shortest = np.full(len(self.vocabulary) + 1, width)
        np.minimum.at(self.shortest, self.text, np.repeat(counts, counts))

    def items(self, doc: np.ndarray, window: np.ndarray, docs: int) -> pa.Array:
        """The ids of the items whose windows occur in each of ``docs`` documents, ascending."""
        pairs = np.unique(doc * max(len(self.starts), 1) + window)
        doc, window = np.divmod(pairs, max(len(self.starts), 1))
        count = self.owned[window + 1] - self.owned[window]
        at = np.arange(count.sum()) + np.repeat(self.owned[window] - np.cumsum(count) + count, count)
        doc, item = np.divmod(np.unique(np.repeat(doc, count) * max(len(self.ids), 1) + self.owners[at]), max(len(self.ids), 1))
        bounds = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.ids[item], pa.string()))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and word numbers of the runs that may hold a window, each run ended by a 0."""
        symbol = self.symbols(words.hashes)
        edge = np.zeros(len(symbol) + 1, bool)
        edge[words.rows] = True
        inside = symbol > 0
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        need = np.minimum.reduceat(np.where(inside, self.shortest[symbol], self.width), starts)
        long = ends - starts >= need
        starts, sizes = starts[long], (ends - starts)[long] + 1
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        last = np.cumsum(sizes) - 1
        text = symbol[np.minimum(at, len(symbol) - 1)]
        text[last] = 0
        return text, at


def _searched(benchmark: Benchmark):
    def results(shard: list) -> Iterator[pa.RecordBatch]:
        text = np.concatenate([s[2] for s in shard])
        base = np.cumsum([0] + [s[1][-1] for s in shard])
        at = np.concatenate([s[3] + b for s, b in zip(shard, base)])
        rows = np.concatenate([s[1][:-1] + b for s, b in zip(shard, base)] + [base[-1:]])
        window, found = (FmIndex(text, len(benchmark.vocabulary)).find(benchmark.text, benchmark.starts, benchmark.lengths)
                         if len(text) and len(benchmark.starts) else (np.empty(0, np.int64),) * 2)
        start = at[found]
        cover = np.zeros(base[-1] + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + benchmark.lengths[window], -1)
        hit = np.cumsum(cover)[:-1] > 0
        doc = np.searchsorted(rows, start, side="right") - 1
        spans = {int(d): _spans(hit[rows[d]:rows[d + 1]]) for d in np.unique(doc)}
        ids = pa.concat_arrays([s[0] for s in shard])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(np.diff(rows)), pa.array([spans.get(i, []) for i in range(len(ids))], _SPANS),
             benchmark.items(doc, window, len(ids))],
            ["doc", "n_words", "spans", "items"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for part in slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC)
            text, at = benchmark.candidates(words)
            shard.append((part.column("doc"), words.rows, text, at))
            size += len(text) + len(words.hashes) // 16
            if size >= SHARD_SYMBOLS:
                yield from results(shard)
                shard, size = [], 0
        if shard:
            yield from results(shard)
    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Word spans of each document (doc_id, text) that benchmark items (item_id, text) share.

    Words are runs of letters A-Z in either case, digits and non-ASCII characters. A span
    is made of windows of ``window_words`` words of an item; an item of fewer words is one
    window, and one without words has none. Returns ``doc_id``, ``n_words``, ``spans`` (start and end word, merged and
    ascending) and ``items`` (ids as sorted strings) for each row, also where rows repeat a doc_id or
    have none. Null texts have no words. Every document is searched for every item: a large benchmark
    is searched in blocks of about ``block_bytes``, whose results are brought together by row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    doc, text = F.struct(F.col("doc_id").cast("long").alias("doc_id")), F.col("text").cast("string").alias("text")
    rows = docs.select(doc.alias("doc"), text)
    if blocks > 1:  # the row numbers are stored, so that every block sees the same ones
        rows = stored(rows.select(F.col("doc").withField("row", F.monotonically_increasing_id()).alias("doc"), "text"))
    kind, found = rows.schema["doc"].dataType.simpleString(), []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        known = Benchmark([str(i) for i in part.column("item_id").to_pylist()],
                          texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, window_words)
        found.append(rows.mapInArrow(
            _searched(known), f"doc {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"))
    whole = found[0] if blocks == 1 else _merged(found)
    return whole.select("doc.doc_id", "n_words", "spans", "items")


def _merged(found: list[DataFrame]) -> DataFrame:
    """Brings the results of several benchmark blocks together by document row."""
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    joined = every.groupBy("doc", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    grown = F.expr("""aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                  'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))""")
    return joined.withColumn("spans", grown)
