"""Language identification with unigram pieces, summed over all segmentations of a text.

Each language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over every way to cut it into pieces, computed from left
to right (the forward algorithm); a text's is the product over its words.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.text import Distinct, Words, mix, slices

UNSEEN, NO_LANGUAGE, SLICE_BYTES, SCALE = 0.5, "und", 4 << 20, 2.0**24
#: Longer words, such as whole lines of a script without spaces, are scored in parts of so many bytes.
WORD_BYTES = 1000
_BASE = 0xD1342543DE82EF95


class Pieces:
    """Vocabulary pieces, found by their packed bytes or, over 8 bytes, by a 64-bit hash."""

    def __init__(self, ranks: str):
        """``ranks``: lines of a base64 piece and its number, as public byte-level vocabularies have."""
        pieces = {b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()}
        pieces |= {bytes([b]) for b in range(1, 256)}
        kept = sorted(p for p in pieces if 0 not in p and p == p.lower())
        self.sizes = np.array([len(p) for p in kept])
        self.keys = np.array([int.from_bytes(p, "big") if len(p) <= 8 else self._hash(p) for p in kept], np.uint64)
        self.tables, left = [], np.arange(len(self.keys))
        while len(left):  # each table takes what finds a free slot
            bits = max(10, int(len(left)).bit_length() + 4)
            table = np.full(1 << bits, -1, np.int32)
            slot = self._slots(self.keys[left], len(self.tables), bits)
            table[slot] = left
            self.tables.append((bits, table))
            left = left[table[slot] != left]

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * _BASE + byte) % 2**64
        return int(mix(np.array([value], np.uint64))[0])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        odd = np.uint64(0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019 & (2**64 - 1))
        return ((keys * odd) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the packed keys are pieces, and the number of each that is."""
        where, found, left = [], [], np.arange(len(keys))
        for level, (bits, table) in enumerate(self.tables):
            at = table[self._slots(keys[left], level, bits)]
            taken = np.flatnonzero(at >= 0)  # a piece would have taken an empty slot
            left, at = left[taken], at[taken]
            hit = self.keys[at] == keys[left]
            where.append(left[hit])
            found.append(at[hit])
            left = left[~hit]
        return np.concatenate(where), np.concatenate(found)

    def endings(self, words: Distinct) -> Iterator[tuple[int, int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """After each byte of the words: its number, how many words have it, and the pieces that end there.

        Pieces come by size: which words have one, and the pieces' numbers. They may start with the space before the word.
        """
        sizes = np.unique(self.sizes).tolist()
        start = np.zeros(len(words.sizes), np.uint64)
        hashes = [start, start + np.uint64(32)]  # of the space and each further byte
        for end, (live, tail) in enumerate(words.tails(), 1):
            hashes.append(hashes[-1][:live] * np.uint64(_BASE) + (tail & np.uint64(255)))
            found = []
            for size in sizes:
                if size > end + 1:
                    break
                if size <= 8:
                    keys = tail & np.uint64((1 << 8 * size) - 1)
                else:
                    keys = mix(hashes[-1] - hashes[-1 - size][:live] * np.uint64(pow(_BASE, size, 2**64)))
                where, piece = self.find(keys)
                if len(where):
                    found.append((size, where, piece))
            yield end, live, found


def _counted(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches, limit=SLICE_BYTES):
            words = Distinct(Words(part.column("text")), WORD_BYTES)
            langs = part.column("lang").dictionary_encode()
            lang, names = langs.indices.to_numpy(zero_copy_only=False), langs.dictionary.to_pylist()
            times = np.zeros((len(names), len(words.sizes)))
            np.add.at(times, (lang[words.row], words.word), 1.0)
            for _, _, ending in pieces.endings(words):
                for _, where, found in ending:
                    for i, name in enumerate(names):
                        own = counts.setdefault(name, np.zeros(len(pieces.keys)))
                        np.add.at(own, found, times[i, where])
        for name, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(own[seen])], ["lang", "piece", "n"])
    return run


def piece_probabilities(docs: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages (lang) of the documents and each piece's probability in each, from all their texts.

    The table has one number for each language and piece, whatever the corpus size.
    """
    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(_counted(pieces), "lang string, piece long, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    table = np.full((len(pieces.keys), len(names)), UNSEEN)
    table[rows["piece"], np.searchsorted(names, rows["lang"])] += rows["n"]
    return names, table / table.sum(axis=0)


def word_likelihoods(words: Distinct, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log-probability of each distinct word in each language, over all its segmentations.

    Sums are kept times ``SCALE`` for each byte so far, and every eighth sum of a long word is set to one, so that
    words of rare pieces stay above zero and common ones finite.
    """
    reach, sizes = int(pieces.sizes.max()), pieces.sizes[:, None]
    inside, spaced = table * SCALE ** sizes, table * SCALE ** (sizes - 1)
    forward = [np.ones((len(words.sizes), table.shape[1]))]
    out = np.zeros((len(words.sizes), table.shape[1]))
    for end, live, ending in pieces.endings(words):
        total = np.zeros((live, table.shape[1]))
        for size, where, found in ending:
            # a piece that starts with the space before the word starts at its first byte
            part = np.take(forward[max(end - size, 0)], where, axis=0)
            part *= np.take(inside if size <= end else spaced, found, axis=0)
            total[where] += part
        forward.append(total)
        done = words.sizes[:live] == end
        if end >= 24 and end % 8 == 0:
            out[:live] += np.log(total)
            for k in range(max(end - reach, 0), end + 1):
                forward[k] = forward[k][:live] / total
        else:
            out[:live][done] += np.log(total[done])
        out[:live][done] -= end * np.log(SCALE)
    return out


def _identified(pieces: Pieces, names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            words = Distinct(Words(part.column("text")), WORD_BYTES)
            scores = word_likelihoods(words, pieces, table)
            total = np.stack([words.sums(scores[:, i], part.num_rows) for i in range(len(names))], axis=1)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            lettered = np.array([any(map(str.isalpha, text or "")) for text in part.column("text").to_pylist()], bool)
            best = share.argmax(axis=1)
            lang = np.where(lettered, np.array(names, object)[best], NO_LANGUAGE)
            score = np.where(lettered, share[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return run


def identified_languages(docs: DataFrame, training: DataFrame, ranks: str) -> DataFrame:
    """The language of each document (doc_id, text), learned from ``training`` (text, lang).

    Returns ``doc_id``, ``lang_pred`` (a learned language, or ``und`` for null texts and texts
    without a letter) and ``score``, the language's posterior probability (0 for ``und``). Ties
    go to the first language in code-point order. Rows of ``training`` without lang or text
    are left out; if none is left, every text is ``und``.
    """
    pieces = Pieces(ranks)
    names, table = piece_probabilities(training, pieces)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not names:
        return docs.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(_identified(pieces, names, table), "doc_id long, lang_pred string, score double")
