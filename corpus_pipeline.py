"""Prepares a training corpus in five stages.

Texts without a recognisable language, near copies and benchmark leaks go; the
sources are then mixed to target weights and the result is shuffled into shards.

All stages keep further columns of ``documents``, whatever their names; only ``shard`` and ``slot``
are replaced by the last one. Rows that repeat a doc_id are judged alike: all stay or all
go. A table without rows stays empty.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.decontamination import WINDOW_WORDS, contaminated_spans
from shoplens.llm.language import NO_LANGUAGE, identified_languages
from shoplens.llm.mixing import mixed_texts
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.sharding import shuffled_shards
from shoplens.llm.storage import stored

#: Texts are near copies if they share so many percent of their five-word runs.
NEAR_COPY = 80
#: A word of a benchmark item.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops null texts and texts without a letter, which have no language.

    A null ``lang`` gets the language found; a given one stays.
    """
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text(encoding="utf-8")
    found = identified_languages(docs, docs, ranks).where(F.col("lang_pred") != NO_LANGUAGE).select(
        F.col("doc_id").alias("id"), F.col("lang_pred").alias("found")).dropDuplicates(["id"])
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("id"))
    return rows.select(*[F.coalesce("doc.lang", "found").alias(name) if name == "lang" else F.col("doc")[name].alias(name)
                         for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    kept = near_duplicates(docs, similarity=NEAR_COPY).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of ``benchmark``.

    Items of fewer words than a passage prove no leak: any text may hold them.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.regexp_count("text", F.lit(WORD)) >= WINDOW_WORDS)
    found = contaminated_spans(docs, items)
    leaks = found.where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats, excerpts or leaves out documents so that the sources reach their target weights."""
    return mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffles the documents into 40 shards; adds ``shard`` and ``slot``, in place of columns of these names."""
    text = F.coalesce("text", F.lit(""))
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    rows = docs.select("doc_id", F.struct(F.crc32(text), F.octet_length(text)).alias("order_key"), F.struct(*kept).alias("doc"))
    return shuffled_shards(rows, shards=40).select("doc.*", "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
