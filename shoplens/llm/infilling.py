"""Fill-in-the-middle training texts: a part is moved to the end, where a model learns to fill it in.

A text is cut at two units, a unit being a word with the white space before it, or the
white space at the end. To find the cuts, a text's UTF-8 bytes are viewed as 64-bit
words: a few additions and masks mark the last byte of every unit in eight bytes at
once, the marks of each word are counted and summed up, and a search in the sums leads to
the word, and inside it to the byte, where a given unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.text import slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_EACH = 0x0101010101010101
_HIGH, _LOW = np.uint64(0x80 * _EACH), np.uint64(0x7F * _EACH)
#: Added to the low seven bits of a byte, these set its highest bit from 9, from 14 and from 1 on.
_FROM_9, _FROM_14, _FROM_1 = (np.uint64((0x80 - n) * _EACH) for n in (9, 14, 1))
_SPACE = np.uint64(0x20 * _EACH)


class Units:
    """The units of a UTF-8 text."""

    def __init__(self, text: bytes):
        words = np.frombuffer(text + b" " * (8 - len(text) % 8), "<u8")
        low = words & _LOW
        control = (low + _FROM_9) & ~(low + _FROM_14)
        white = (control | ~((low ^ _SPACE) + _FROM_1)) & ~words & _HIGH
        after = white >> np.uint64(8)
        after[:-1] |= white[1:] << np.uint64(56)
        after[-1] |= np.uint64(0x80 << 56)
        self.marks = ~white & after & _HIGH
        if text[-1:].isspace():  # the white space at the end is a unit of its own
            last = len(text) - 1
            self.marks[last // 8] |= np.uint64(0x80 << last % 8 * 8)
        self.sums = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.count = int(self.sums[-1])

    def end(self, units: int) -> int:
        """Bytes of the first ``units`` units."""
        if not units:
            return 0
        word = int(np.searchsorted(self.sums, units))
        rank = units - int(self.sums[word - 1] if word else 0)
        so_far = (int(self.marks[word]) >> 7) * _EACH  # byte k holds the number of marks in bytes 0 to k
        return 8 * word + sum((so_far >> 8 * k) & 0xFF < rank for k in range(8)) + 1


def _moved(percent: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text, a, b, chosen, order in zip(*(column.to_pylist() for column in (
                    part.column("doc_id"), part.column("text").cast(pa.large_binary()), *part.columns[2:]))):
                text = text or b""
                units = Units(text) if text else None
                n = units.count if text else 0
                if not n or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, PLAIN, None, None, text))
                    continue
                start, end = (units.end(k) for k in sorted((a % (n + 1), b % (n + 1))))
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                first = order % 100 < suffix_first
                moved = (SUFFIX + suffix + PREFIX + prefix if first else PREFIX + prefix + SUFFIX + suffix) + MIDDLE + middle
                rows.append((doc_id, n, SUFFIX_FIRST if first else PREFIX_FIRST, len(prefix.decode()), len(middle.decode()),
                             moved))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                part.column("doc_id").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Each document (doc_id, text) as a training text with its middle moved to the end.

    ``percent`` of the texts are changed, ``suffix_first`` percent of these in the form
    ``spm`` (suffix, prefix, middle), the others in the form ``psm``. Choice and cuts depend
    on ``seed`` and doc_id alone, so reruns and copies of a row agree. ``n`` counts the text's
    units. Left as they are, in the form ``plain`` and without lengths: empty texts, null ones
    (which become empty) and those that hold one of the marks. A null doc_id counts as an
    empty one. Further columns of ``docs`` are left out; a table without rows gives none.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(draw, k, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in (1, 9, 17, 25)]
    rows = docs.select("doc_id", "text", *draws)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_moved(percent, suffix_first),
                           f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
