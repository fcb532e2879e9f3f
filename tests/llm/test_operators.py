"""Each corpus operator on small built rows, against a brute-force version or an exact round trip.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from base64 import b64decode
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_copies
from shoplens.llm.decontamination import contaminated_spans
from shoplens.llm.extraction import extracted_texts
from shoplens.llm.language import Pieces, identified_languages, word_likelihoods
from shoplens.llm.mixing import apportioned, mixed, mixed_texts, targets
from shoplens.llm.near_dedup import _roots, near_duplicates
from shoplens.llm.passages import repeated_passages
from shoplens.llm.sharding import permuted, shuffled_shards
from shoplens.llm.text import Distinct, Words
from shoplens.llm.token_files import ids_of, planes, token_ids
from shoplens.llm import topk
from shoplens.llm.topk import top_products
from shoplens.llm.toxicity import toxicity

DOCS = "doc_id long, text string"


def prose(seed: int, n: int, words: int = 4000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def vocabulary(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_near_duplicates(spark):
    base = prose(1, 300)
    near, far = base[:], base[:]
    near[150] = "other"
    for k in range(0, 300, 12):
        far[k] = "other"
    rows = [(5, " ".join(base)), (3, " ".join(near).upper()), (9, " ".join(far)), (4, "\n".join(base)), (7, "A b"),
            (6, "a  B"), (1, None), (2, ""), (8, " \t ")]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 3, 3: 3, 4: 3, 9: 9, 7: 6, 6: 6, 1: 1, 2: 2, 8: 8}
    assert [found[i].n_shingles for i in (5, 7, 1, 8)] == [296, 1, 0, 0]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_no_link_between_variants_of_a_template_is_lost(spark, seed):
    rng, base, texts = random.Random(seed), prose(seed, 200), []
    for _ in range(420):
        text = base[:]
        for k in rng.sample(range(200), rng.randrange(2, 9)):
            text[k] = f"v{rng.randrange(60)}"
        texts.append(text)
    sets = [{tuple(t[k:k + 5]) for k in range(196)} for t in texts]
    root = list(range(420))
    for a in range(420):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 420
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(root))


def test_copies_meet_though_their_only_bucket_has_another_hub(spark):
    copy = prose(31, 200)
    texts = {1: prose(30, 200), 2: copy, 3: copy[:100] + ["other"] + copy[101:], 4: prose(32, 200)}
    buckets = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 1), (8, 4)], "key long, id long")
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], DOCS)
    assert sorted(map(tuple, _roots(buckets, docs, 85, 5).collect())) == [(2, 2), (3, 2)]


def test_corpus_drops_copies_from_80_percent(spark):
    base = prose(2, 300)
    near, far = base[:], base[:]
    for k in range(20, 290, 45):  # 6 words, 266 of 326 runs in common
        near[k] = "other"
    for k in range(20, 290, 30):  # 9 words, 251 of 341
        far[k] = "another"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((base, near, far))], DOCS)
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_highest_quotients_give_the_seats():
    weights, caps, seats = np.array([53.0, 24.0, 23.0, 24.0]), np.array([3, 9, 9, 9]), 11
    given = [0] * 4
    for _ in range(seats):
        given[max((i for i in range(4) if given[i] < caps[i]), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
    assert apportioned(weights, caps, seats).tolist() == given
    assert apportioned(weights, caps, 100).tolist() == caps.tolist()
    assert targets([5, 2, 1], [100, 900, 1000], 1.5, 2).tolist() == pytest.approx([200, 1800, 1000])


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(prose(i, 40 + i % 90)), f"s{i % 3}" if i % 7 else None) for i in range(400)]
    rows += [(1000, None, "s0"), (1001, "", "s1"), (1002, "one", "s2")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    found = mixed(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r.target] += r.taken
    assert all(abs(n - target) < 0.03 * target + 64 for target, n in taken.items())
    assert sorted(found) == sorted(mixed(docs.repartition(5)).collect())
    assert sum(len((r.text or "").split()) for r in mixed_texts(docs).collect()) == sum(r.taken for r in found)
    assert mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(total):
    places = permuted(np.arange(total), total, seed=3)
    assert sorted(places) == list(range(total))


def test_shards_are_even_and_reproducible(spark):
    docs = spark.createDataFrame([(i if i % 50 else None, i) for i in range(1003)], "doc_id long, order_key long")
    found = shuffled_shards(docs, 7)
    slots = {}
    for r in found.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {143, 144} and len(slots) == 7
    again = shuffled_shards(docs.repartition(9), 7)
    assert found.where("doc_id is not null").exceptAll(again.where("doc_id is not null")).count() == 0


def test_leaks_match_a_plain_search(spark):
    item, other = prose(5, 25), prose(6, 12)
    rows = [(1, " ".join(prose(7, 30) + item[3:18] + prose(8, 20))), (2, " ".join(item[:9])), (3, " ".join(other)),
            (4, "x Tiny, item y"), (5, None), (6, ""), (7, ". ".join(item).upper()), (8, " ".join(prose(9, 500)))]
    bench = [(10, " ".join(item)), (9, " ".join(other)), (11, "tiny ITEM"), (12, None), (13, "?!"), (14, "tiny item")]
    found = {r.doc_id: r for r in contaminated_spans(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(bench, "item_id long, text string")).collect()}
    spans = {i: [tuple(s) for s in r.spans] for i, r in found.items()}
    assert spans == {1: [(30, 45)], 2: [], 3: [(0, 12)], 4: [(1, 3)], 5: [], 6: [], 7: [(0, 25)], 8: []}
    assert found[4]["items"] == ["11", "14"] and found[7]["items"] == ["10"] and found[5].n_words == 0


@pytest.mark.parametrize("block_bytes", [16 << 20, 500])
def test_leaks_match_brute_force_in_any_number_of_blocks(spark, block_bytes):
    rng = random.Random(4)
    bench = [(f"i{k % 30}", prose(100 + k, rng.choice([0, 3, 9, 10, 11, 40]), 60)) for k in range(40)]
    rows = []
    for k in range(60):
        text = prose(200 + k, rng.randrange(50), 60)
        for _, item in rng.sample(bench, 2):
            at = rng.randrange(len(item) + 1)
            text += item[at:at + rng.randrange(8, 30)] + prose(300 + k, 3, 60)
        rows.append((rng.choice([None, 1, 2, k]), text))
    rows += [rows[5], rows[5], (None, []), (None, [])]
    expected = []
    for doc, text in rows:
        hit, items = set(), set()
        for name, item in bench:
            n = min(len(item), 10)
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if n else ()
            for at in range(len(text) - n + 1):
                if tuple(text[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    items.add(name)
        expected.append((str(doc), len(text), sorted(hit), sorted(items)))
    found = contaminated_spans(
        spark.createDataFrame([(i, " ".join(t)) for i, t in rows], DOCS),
        spark.createDataFrame([(i, " ".join(t)) for i, t in bench], "item_id string, text string"), block_bytes=block_bytes).collect()
    assert any(r.spans for r in found)
    assert sorted((str(r.doc_id), r.n_words, [w for a, b in r.spans for w in range(a, b)], r["items"])
                  for r in found) == sorted(expected)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=24) * rng.uniform(0.1, 2)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)]
    odd = [(500, None), (520, [float("nan")] * 24), (540, [None] * 24), (541, [float("inf")] * 24)]
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), k=5).collect()}
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected


def test_top_products_meet_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(topk, "PART", 150 * 40, raising=False)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 150)) * rng.uniform(0.1, 2, size=(1000, 1))
    result = top_products(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                                "vec_id long, embedding array<double>"), k=3)
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    whole = np.floor(64 * vectors).astype(int)
    expected = {(q, r + 1, i, -s) for q in range(0, 1000, 20) for r, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(1000) if i != q)[:3])}
    assert {tuple(row) for row in result.collect()} == expected


def test_bit_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 49408, 1000)
    for case in (ids, ids[:1], np.zeros(300, int), np.array([2**31])):
        assert ids_of(planes(case, 256), len(case), 256).tolist() == case.tolist()


def test_token_files_hold_the_plain_encoding(spark):
    from tokenizers import Tokenizer

    rows = [(9, "It's  a\n TEST <|endoftext|> ok"), (2, None), (4, ""), (7, "naïve   42 words " * 50)]
    text = vocabulary("word_bpe_49k.json")
    plain, start = Tokenizer.from_str(text), 0
    found = token_ids(spark.createDataFrame(rows, DOCS), text).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [2, 4, 7, 9]
    for row, given in zip(found, sorted(rows)):
        ids = plain.encode(given[1] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_languages(spark):
    train = [("en", "the cat and the dog were there with them"), ("de", "der Hund und die Katze waren nicht hier"), (None, "x")]
    docs = [(1, "the dog and the cat"), (2, "die Katze und der Hund"), (3, None), (4, "12 + 3"), (5, "the " * 5000), (6, "")]
    found = identified_languages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        train * 20, "lang string, text string"), vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und"}
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("probability", [1e-11, 1e-3, 0.5])
def test_rare_and_common_words_have_finite_likelihoods(probability):
    pieces, word = Pieces(vocabulary("byte_bpe_multi_50k.tiktoken")), b"thequickbrownfoxxqzjumpsover30"
    known = {int(key).to_bytes(8, "big").lstrip(b"\0") for key in pieces.keys}
    sums = [Fraction(1)]
    for end in range(1, len(word) + 1):
        sums.append(sum((sums[k] * Fraction(probability) for k in range(end) if word[k:end] in known), Fraction(0)))
        sums[end] += Fraction(probability) * (b" " + word[:end] in known)
    found = word_likelihoods(Distinct(Words(pa.array([word.decode()]))), pieces, np.full((len(pieces.keys), 2), probability))
    exact = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
    assert found.tolist() == [[pytest.approx(exact)] * 2]


@pytest.mark.parametrize("word", ["использовать", "ありがとうございました", "достопримечательностями", "internationalisation" * 9])
def test_words_are_summed_over_all_segmentations(word):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    known = {b64decode(line.split()[0]) for line in ranks.splitlines()} | {bytes([b]) for b in range(1, 256)}
    known = {piece for piece in known if piece == piece.lower()}
    pieces, text, probability = Pieces(ranks), word.encode(), Fraction(1, 50_000)
    sums = [Fraction(1)]
    for end in range(1, len(text) + 1):
        sums.append(probability * sum((sums[k] for k in range(end) if text[k:end] in known), Fraction(b" " + text[:end] in known)))
    found = word_likelihoods(Distinct(Words(pa.array(["a " + word])), 1000), pieces, np.full((len(pieces.keys), 1), 1 / 50_000))
    assert found[0, 0] == pytest.approx(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))


def test_toxic_words_raise_the_score(spark):
    rows = [(i, " ".join(prose(i, 60, 300) + ["zzgrumph"] * (i % 4 == 0))) for i in range(600)] + [(900, None), (901, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(10_000, 1), (401, None)]
    found = {r.doc_id: r.score for r in toxicity(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600))


def test_every_sequence_has_its_own_toxicity_value(spark):
    rows = [(i, " ".join(prose(i, 40, 300) + ["zzgrumph"] * (i % 4 == 0) + [f"new{i}"])) for i in range(300)] + [(7, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    wide, narrow = (sorted(map(tuple, toxicity(docs, labels, n).collect())) for n in (1 << 22, 50))
    assert [i for i, _ in narrow] == [i for i, _ in wide]
    assert [s for _, s in narrow] == pytest.approx([s for _, s in wide], abs=1e-6)


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>Some <b>bo</b>ld\n\n words"
            "<aside>no</aside></p><div id=comments><p>nice</p></div><p>end&hellip;</article><footer>f</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>Cut <b>off")]
    found = {r.page_id: r.text for r in extracted_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B Some bold words end…", 2: "", 3: "", 4: "Cut off"}


def test_markup_around_an_article_does_not_hide_it(spark):
    title, text = "A title", " ".join(prose(40, 60))
    article, marked = f"<h1 class='entry-header'>{title}</h1><p>{text}</p>", "<article>{}</article>"
    pages = [
        "<nav>Home</nav>" + marked.format(article), f"<div class='market-share-story'>{article}</div>",
        f"<div class='share'>{marked.format(article)}</div><div class=comments><article>me too</article></div>",
        f"<ul><li class='nav'>Home<li class=nav>About</ul><div>{article}</div>", f"<p class='ad'>Buy<p class=ad>more<div>{article}</div>",
        f"<form action=x><nav>Home</nav><div>{article}</div></form>", f"<form>{marked.format(article)}<select><option>a<option>b</select></form>",
        f"<table><tr><td class=menu>Home<td>{article}</table>", f"<div class=ad><b>Buy</div></b><div>{article}</div><div class=ad>more"]
    rows = [(i, "u", f"<html><body>{page}</body></html>") for i, page in enumerate([*pages, marked.format("<p>word word</p>")])]
    found = {r.page_id: r.text for r in extracted_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: found[i] for i in range(len(pages))} == dict.fromkeys(range(len(pages)), f"{title} {text}")


def test_repeated_passages(spark):
    shared, short = prose(20, 63), prose(21, 49)
    rows = [(1, prose(22, 80) + shared + prose(23, 5)), (2, shared + prose(24, 90)), (3, prose(25, 30) + short),
            (4, short + prose(26, 40)), (5, prose(27, 60) * 2)]
    rows = [(i, " ".join(t)) for i, t in rows] + [(6, None), (7, "")]
    found = sorted(tuple(r) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(1, 80, 143, 63, 2), (2, 0, 63, 63, 1)]


@pytest.mark.parametrize("batch_rows", [7, 16, 10_000])
def test_long_repeats_are_whole_passages(spark, batch_rows):
    rows = [(1, "again " * 700), (2, " ".join(prose(28, 60)) + " again" * 100), (3, " ".join(prose(29, 90)))]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = spark.conf.get(size)
    spark.conf.set(size, str(batch_rows))  # small ones, so that the repeats fill many batches
    try:
        found = sorted(tuple(r) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect())
    finally:
        spark.conf.set(size, given)
    assert found == [(1, 0, 700, 700, 2), (2, 60, 160, 100, 1)]


def shared_words(texts: dict[int, list[str]], width: int) -> set[tuple[int, int, int]]:
    """Every run of words in windows that another text has, found by comparing all windows."""
    owners = {}
    for i, words in texts.items():
        for k in range(len(words) - width + 1):
            owners.setdefault(tuple(words[k:k + width]), set()).add(i)
    runs = set()
    for i, words in texts.items():
        hit = sorted({k + j for k in range(len(words) - width + 1) if len(owners[tuple(words[k:k + width])]) > 1
                      for j in range(width)})
        starts = [k for k in hit if k - 1 not in set(hit)]
        runs |= {(i, a, next(b for b in range(a, len(words) + 1) if b not in set(hit))) for a in starts}
    return runs


@pytest.mark.parametrize("passage_words, edits, batch_rows", [(50, 0.03, 10_000), (50, 0.03, 50), (9, 0.15, 10_000)])
def test_no_shared_passage_of_edited_copies_is_lost(spark, passage_words, edits, batch_rows):
    rng = random.Random(passage_words + batch_rows)
    bases = [prose(50 + k, 150) for k in range(5)]
    texts = {i: [w if rng.random() > edits else f"e{rng.randrange(3)}" for w in bases[i % 5][rng.randrange(40):]]
             for i in range(300)}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = spark.conf.get(size)
    spark.conf.set(size, str(batch_rows))
    try:
        docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], DOCS)
        found = {(r.doc_id, r.start, r.end) for r in repeated_passages(docs, passage_words).collect()}
    finally:
        spark.conf.set(size, given)
    assert found == shared_words(texts, passage_words)


def test_no_passages_in_an_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], DOCS)).count() == 0

