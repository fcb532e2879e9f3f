"""Fill-in-the-middle texts, hash trees, packed sequences and word encoding against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.encoding import WordEncoder
from shoplens.llm.infilling import Units, fill_in_middle, original_text
from shoplens.llm.manifest import folded, joined_siblings, leaf_hash, manifest
from shoplens.llm.packing import Packer, Piece, packed_sequences

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = ["", " ", "a", "\t\n", " a", "a ", "ab  c\n", "é ñandú x", "日本 語", "x" * 64, "a b c d e f g h i ", "<P> a b",
             "in <S", "1\x0b2\x0c3\r4\x085\x0e6", "𝔘nicode  " * 3, "!\x1f \x7f ÿ"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def random_texts(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("ab é\t\n 語<>PSM.", k=rng.randrange(70))) for _ in range(n)]


def test_units_end_where_a_plain_search_ends_them():
    for text in ODD_TEXTS[1:] + [t for t in random_texts(300) if t]:
        ends = [len(text[:found.end()].encode()) for found in UNIT.finditer(text)]
        units = Units(text.encode())
        assert [units.end(k) for k in range(units.count + 1)] == [0, *ends], text


def plainly_moved(doc_id, text):
    draws = [int(sha(f"42:{'' if doc_id is None else doc_id}")[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text or "")
    n = len(units)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return (doc_id, n, "plain", None, None, text or "")
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 80:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_moved_middles_match_a_plain_version_and_come_back(spark):
    rows = list(enumerate(ODD_TEXTS + random_texts(400, 1) + ["word " * 900_000])) + [(None, "a b c"), (None, None), (7, None), (7, " a")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n int")
    found = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted((plainly_moved(i, t) for i, t in rows), key=key)
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top node and each leaf's siblings, joined from leaf to top."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, under = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1:])
            parents.append(sha("".join(run)))
            under.append([leaf for own in below[start:start + 8] for leaf in own])
        nodes, below = parents, under
    return nodes[0] if nodes else "", proofs


def test_manifest_matches_a_plain_tree(spark):
    rows = [(i * 3, "en", f"Text {i}") for i in range(1200)] + [(i, None, "é" * (i % 5)) for i in range(9)]
    rows += [(5, "de", None), (None, "fr", "x"), (None, "fr", "x"), (2, "fr", ""), (9, "", "z")] + [(i, "Z", "s") for i in range(65)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "doc_id long, lang string, text string, root string, _at string")
    leaves = docs.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = manifest(leaves.repartition(7)).select(
        "doc_id", "lang", "leaf", "subroot", "root", joined_siblings(F.col("proof")).alias("siblings"),
        folded(F.col("leaf"), F.col("proof")).alias("back"), folded(F.sha2("leaf", 256), F.col("proof")).alias("wrong")).collect()

    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = defaultdict(list)
    for doc_id, lang, text in rows:
        trees[lang].append((doc_id is not None, doc_id, sha("".join(map(part, (doc_id, lang, text))))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in order}
    root, upper = plain_tree([tops[lang][0] for lang in order])
    expected = [(doc_id, lang, leaf, tops[lang][0], root, siblings + upper[k]) for k, lang in enumerate(order)
                for (_, doc_id, leaf), siblings in zip(sorted(trees[lang]), tops[lang][1])]
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(expected, key=key)
    assert all(r.back == root != r.wrong for r in found)


@pytest.mark.parametrize("rows", [[], [(4, "en", "a")], [(4, "en", "a"), (4, "de", "b")]])
def test_small_manifests(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = manifest(docs.select("*", leaf_hash(F.col("text")).alias("leaf"))).collect()
    leaves = [sha(f"1:{text}") for _, _, text in sorted(rows, key=lambda row: row[1])]
    assert {r.root for r in found} == ({sha("".join(leaves))} if len(rows) > 1 else set(leaves))
    assert all(r.subroot == r.leaf for r in found) and len(found) == len(rows)


@pytest.mark.parametrize("sizes", [[3000] * 3000, [1, 4095] * 50, [4096, 9000, 1], [], "mixed"])
def test_packer_keeps_every_id_without_padding(sizes):
    rng = random.Random(5)
    sizes = [int(rng.paretovariate(0.9) * 100) for _ in range(4000)] if sizes == "mixed" else sizes
    packer = Packer()
    for doc, size in enumerate(sizes):
        packer.add(Piece(doc, 0, np.arange(size), size))
        assert packer.levels.sum() <= packer.most_open
    packer.finish()
    pieces = defaultdict(list)
    for sequence in packer.done:
        held = sum(len(piece.ids) for piece in sequence)
        assert held == packer.size or held.bit_count() == 1
        for piece in sequence:
            pieces[piece.doc].append((piece.start, piece.ids))
    assert sum(sum(len(p.ids) for p in s) < packer.size for s in packer.done) <= 12
    for doc, size in enumerate(sizes):
        own = sorted(pieces[doc], key=lambda piece: piece[0])
        assert np.array_equal(np.concatenate([ids for _, ids in own]), np.arange(size))
        assert all(start == ids[0] for start, ids in own)


def test_packer_chooses_the_smallest_sum_of_squares():
    rng, packer = random.Random(6), Packer(size=30, most_open=10_000)
    for doc in range(600):
        size = rng.randrange(1, 30)
        held = packer.levels.copy()

        def squares(level):
            after = held.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 30
            return int((after ** 2).sum())
        best = min(squares(level) for level in range(31 - size) if not level or held[level])
        packer.add(Piece(doc, 0, np.zeros(size), size))
        assert int((packer.levels ** 2).sum()) == best


def test_packed_sequences_hold_the_plain_encoding(spark, vocabulary):
    rows = list(enumerate(ODD_TEXTS)) + [(None, None), (3, "again"), (3, "again"), (99, "many words, " * 3000)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    plain = Tokenizer.from_str(vocabulary)
    found = packed_sequences(docs, vocabulary).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        if doc_id != 3:
            own = sorted(texts[doc_id])
            assert sum((part for _, part, _ in own), []) == ids and {n for *_, n in own} == {len(ids)}
    assert sum(r.length for r in found) == sum(len(plain.encode(t or "").ids) + 1 for _, t in rows)
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 4096 or ends[-1].bit_count() == 1)
    assert packed_sequences(docs.limit(0), vocabulary).count() == 0


def test_words_encode_as_in_their_text(vocabulary):
    rng = random.Random(8)
    words = ["it's", "Straße***", "naïve,", "DON'T!!", "l'été.", "x<|endoftext|>", "İ!?", "áb", "क़!", "1st", "²", "ŉ.", "", "e-mail@x.io",
             "snake_case_", "'s", "''", "№5%", " y", "ﬁn.", "K.", "don't,", "日本語。", "\r", "a\tb"]
    texts = [rng.choice(" \n(*'").join(rng.choices(words, k=rng.randrange(12))) + rng.choice(["", "\n", " "]) for _ in range(600)]
    texts += ["".join(rng.choices("aé× ß'*\u0338.\u0301İ9_A<|>…\n\x85\xa0", k=rng.randrange(40))) for _ in range(1000)]
    plain = Tokenizer.from_str(vocabulary)
    for half_bytes in (0, 1 << 20):  # with and without a store that outlives a call
        encoder = WordEncoder(vocabulary, "<u2", half_bytes)
        for start in range(0, len(texts), 50):
            some = texts[start:start + 50]
            assert [np.frombuffer(code, "<u2").tolist() for code in encoder.encode(pa.array(some))] == [
                plain.encode(text, add_special_tokens=False).ids for text in some]


def test_long_texts_and_other_tokenizers(vocabulary):
    text = "A long, made-up text. " * 110_000
    plain = Tokenizer.from_str(vocabulary)
    assert WordEncoder(vocabulary, "<u4").encode(pa.array([text])) == [
        np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    other = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    texts = ["Two  Words\n", None, "x"]
    assert WordEncoder(other, "<u2").encode(pa.array(texts)) == [
        np.array(Tokenizer.from_str(other).encode(t or "", add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
