"""Packs documents into token sequences of a fixed length with hardly any padding.

Documents arrive one after another. Each goes on top of an open sequence, or into a new
one, so that the sum of the squared numbers of open sequences at each fill level
becomes smallest. This keeps sequences spread over many levels, so that most documents
find one that they fill up exactly, and nearly all stay whole.

Every Spark partition packs its own rows: nothing is shuffled, and a task holds the
open sequences only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplens.llm.encoding import id_type, word_encoder
from shoplens.llm.text import slices

SEQUENCE_TOKENS, END_ID, OPEN_SEQUENCES = 4096, 2, 1024
_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Ids of one document, from its ``start``-th on."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def length(sequence: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in sequence)


class Packer:
    """Packs pieces in the order given; ``done`` collects the finished sequences."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)  # open sequences that hold so many ids
        self.open: dict[int, list[list[Piece]]] = {}
        self.done: list[list[Piece]] = []

    def level_for(self, n: int) -> int:
        """Where ``n`` ids, fewer than a sequence holds, make the sum of squares smallest; 0 is a new sequence.

        Moving a sequence from level h to h + n changes the sum by 2 * (levels[h + n] - levels[h] + 1). A
        full or a new sequence counts at one end only. Of equal levels the fullest wins.
        """
        change = 2 * (self.levels[n:] - self.levels[:self.size + 1 - n] + 1)
        change[0] -= 1
        change[-1] -= 1
        used = np.flatnonzero(self.levels[:self.size + 1 - n])
        best = used[len(used) - 1 - int(np.argmin(change[used][::-1]))] if len(used) else 0
        return int(best) if len(used) and change[best] <= change[0] else 0

    def add(self, piece: Piece) -> None:
        """Packs a document; what fills whole sequences is cut off first."""
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            self.done.append([full])
        if not len(piece.ids):
            return
        if piece.start:
            piece = piece._replace(ids=piece.ids.copy())  # lets go of the rest of a long document
        level = self.level_for(len(piece.ids))
        sequence = self._take(level) if level else []
        self._put([*sequence, piece])
        if self.levels.sum() > self.most_open:
            self.close()

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, sequence: list[Piece]) -> None:
        level = length(sequence)
        if level == self.size:
            self.done.append(sequence)
        else:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(sequence)

    def close(self) -> None:
        """Fills up the fullest open sequences with what the emptiest hold, cut where needed; at most one stays open."""
        waiting = [sequence for level in sorted(self.open) for sequence in self.open[level]]
        self.levels[:], self.open = 0, {}
        spare: list[Piece] = []
        while waiting:
            sequence = waiting.pop()
            room = self.size - length(sequence)
            while room and (spare or waiting):
                if not spare:
                    spare = waiting.pop(0)
                    continue
                piece = spare.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            self._put(sequence)
        if spare:
            self._put(spare)

    def finish(self) -> None:
        """Closes all; the last sequence is cut into lengths that are powers of two, which need no padding."""
        self.close()
        rest = [piece for sequences in self.open.values() for sequence in sequences for piece in sequence]
        self.levels[:], self.open = 0, {}
        total = sum(len(piece.ids) for piece in rest)
        for part in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
            sequence = []
            while part:
                piece = rest.pop(0)
                if len(piece.ids) > part:
                    piece, left = piece.cut(part)
                    rest.insert(0, left)
                sequence.append(piece)
                part -= len(piece.ids)
            self.done.append(sequence)


def _packed(tokenizer_json: str, size: int, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_json, kind), Packer(size)
        end, number, doc_type = encoder.pack([end_id]), TaskContext.get().partitionId() << 33, pa.int64()

        def finished() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in packer.done:
                offset = 0
                for piece in sequence:
                    n = len(piece.ids)
                    rows.append((piece.doc, piece.start, n, piece.ids.astype("<u4").tobytes(), piece.doc_tokens, number, offset))
                    offset += n
                number += 1
            packer.done = []
            types = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, held) for column, held in zip(zip(*rows) if rows else [[]] * 7, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for part in slices(batches):
            doc_type = part.column("doc_id").type
            for doc_id, code in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                ids = np.frombuffer(code + end, kind)
                packer.add(Piece(doc_id, 0, ids, len(ids)))
            yield finished()
        packer.finish()
        yield finished()
    return run


def packed_sequences(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents (doc_id, text) packed into sequences of at most ``size`` token ids; one row per piece.

    ``tokenizer_json`` is the content of a tokenizers file as ``WordEncoder`` needs it. Each
    document ends with ``end_id``; a null or empty text is that id alone. A piece holds
    ``length`` ids of its document from ``start`` on, and lies at ``offset`` in the sequence
    ``sequence_id``. Sequences are full but for a few at the end of each partition, whose
    lengths are powers of two. Only documents longer than a sequence, and those still open
    when too many sequences are, get cut. Each input row is packed once, repeated rows and null
    doc_ids included; further columns are left out; a table without rows gives none.

    ``docs`` should come straight from stored files. A shuffle can hand a repeated task its
    rows in another order, and then the sequences differ.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_packed(tokenizer_json, size, end_id, id_type(tokenizer_json, end_id)),
                           f"doc_id {kind}, {_SCHEMA}")
