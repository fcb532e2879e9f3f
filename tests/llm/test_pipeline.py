"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import posixpath
from collections import Counter

import corpus_pipeline
from shoplens.llm.mixing import mixed, mixed_texts

from test_operators import prose

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, size string, lang_pred string, order_key string, "
          "shard string, doc string, id string")


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", f"s{i % 2}", len(text or ""), *["own"] * 6) for i, text in texts], SCHEMA)


def test_all_stages_with_columns_of_their_own_names(spark, scratch):
    leak, base = prose(1, 30), prose(2, 200)
    texts = {i: " ".join(prose(100 + i, 150)) for i in range(40)}
    texts |= {50: " ".join(base), 51: " ".join(base[:199]), 52: " ".join(prose(3, 50) + leak + prose(4, 50)), 53: None, 54: "12 + 3",
              55: " ".join([*prose(5, 99), "tiny"])}
    documents(spark, texts.items()).write.parquet(posixpath.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, " ".join(leak)), (2, "tiny"), (3, None)], "item_id long, text string").write.parquet(
        posixpath.join(scratch, "benchmark.parquet"))
    found = corpus_pipeline.run(spark, scratch).collect()
    assert not {r.doc_id for r in found} & {51, 52, 53, 54} and found
    assert all((r["size"], r.lang_pred, r.order_key, r.doc, r.id) == ("own",) * 5 and r.n_chars == len(r.text) for r in found)
    assert all(r.text in texts[r.doc_id] for r in found)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    leaks = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, texts.items()), scratch)
    assert {r.doc_id for r in leaks.select("doc_id").collect()} == set(texts) - {52}


def test_an_empty_corpus_stays_empty(spark, scratch):
    documents(spark, []).write.parquet(posixpath.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(posixpath.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_excerpts_have_the_blocks_that_the_mix_chose(spark):
    docs = documents(spark, [(i, " ".join(f"{i}:{k}" for k in range(700))) for i in range(30)])
    found, takes = mixed_texts(docs, share=0.5).collect(), {r.doc_id: r.taken for r in mixed(docs, share=0.5).collect()}
    words, starts = Counter(), Counter()
    for r in found:
        own = [int(word.split(":")[1]) for word in r.text.split()]
        assert own == list(range(own[0], own[0] + len(own)))
        words[r.doc_id] += len(own)
        starts[own[0] == 0] += 1
    assert all(words[i] == taken for i, taken in takes.items()) and starts[False] > 3 * starts[True]
