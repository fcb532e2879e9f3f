"""Words, hashes and shingles of whole Arrow text columns, computed with numpy.

Texts stay one byte buffer with offsets, so that a batch costs a few vector
operations instead of a Python object for each word. Callers pass slices from
``slices``, which bounds the memory of a step by bytes of text, not by rows; a
single longer text is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Words are runs of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix((_BYTES + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD1342543DE82EF95)


def powers(n: int, step: np.uint64 = _STEP) -> np.ndarray:
    """step ** 0 .. step ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches by rows so that a slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = buffer(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them; nulls are empty."""
    n = len(column)
    if column.null_count:
        column = column.fill_null("")
    if not n or column.type == pa.null():
        return np.empty(0, np.uint8), np.zeros(n + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a slice: byte bounds, a 64-bit hash each, and each row's range of words."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = SPACED):
        raw, offsets = buffer(column)
        text = LOWER[raw]
        inside = word_bytes[text]
        first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[first] = False
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[last] = False
        self.text, self.offsets = text, offsets
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.rows)
        self.hashes = self._hash(inside)

    def _hash(self, inside: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.empty(0, np.uint64)
        spans = np.diff(np.append(self.starts, len(self.text)))
        place = np.arange(self.starts[0], len(self.text)) - np.repeat(self.starts, spans)
        table = powers(int((self.ends - self.starts).max()) + 1)
        values = np.where(inside, _BYTE_VALUES[self.text], np.uint64(0))[self.starts[0]:]
        values *= table[np.minimum(place, len(table) - 1)]
        return mix(np.add.reduceat(values, self.starts - self.starts[0]))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words and each row's range of them.

        A row of fewer words, but not none, has one run: all its words.
        """
        n = len(self.hashes)
        runs = np.zeros(n, np.uint64)
        for k, power in enumerate(powers(width, np.uint64(0x9FB21C651E98DF25))):
            runs[:max(n - k, 0)] += self.hashes[k:] * power
        sizes = np.where(self.counts >= width, self.counts - width + 1, np.minimum(self.counts, 1))
        rows = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(rows[-1]) + np.repeat(self.rows[:-1] - rows[:-1], sizes)
        out = runs[at]
        for row in np.flatnonzero((self.counts > 0) & (self.counts < width)):
            own = self.hashes[self.rows[row]:self.rows[row + 1]]
            out[rows[row]] = (own * powers(len(own), np.uint64(0x9FB21C651E98DF25))).sum(dtype=np.uint64)
        return mix(out), rows


class Distinct:
    """The distinct words of a slice, longest first and each after a space, and where they occur.

    Words over ``width`` bytes count as several, one for each part of that length.
    """

    def __init__(self, words: Words, width: int = 30):
        sizes = words.ends - words.starts
        parts = -(-sizes // width)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(words.starts, parts) + number * width
        size = np.minimum(np.repeat(words.ends, parts) - start, width)
        _, first, self.word = np.unique(np.repeat(words.hashes, parts) + number.astype(np.uint64) * _STEP,
                                        return_index=True, return_inverse=True)
        order = np.argsort(-size[first], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.word, first = place[self.word], first[order]
        self.sizes = size[first]  # longest first
        self.row = np.repeat(np.repeat(np.arange(len(words.counts)), words.counts), parts)
        self.text, self.start = words.text, start[first]

    def tails(self) -> Iterator[tuple[int, np.ndarray]]:
        """After each byte: how many words have it, and their last 8 bytes packed, the newest lowest."""
        tail = np.full(len(self.sizes), 32, np.uint64)
        for k in range(int(self.sizes.max(initial=0))):
            live = int(np.searchsorted(-self.sizes, -k, side="left"))
            tail = (tail[:live] << np.uint64(8)) | np.maximum(self.text[self.start[:live] + k], 1).astype(np.uint64)
            yield live, tail

    def sums(self, values: np.ndarray, rows: int) -> np.ndarray:
        """Adds up a value of each distinct word over all words of each row."""
        return np.bincount(self.row, values[self.word], rows)
