"""Corpus jobs over a folder of Parquet tables: each reads its whole table and returns all rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.decontamination import contaminated_spans
from shoplens.llm.extraction import extracted_texts
from shoplens.llm.infilling import fill_in_middle, original_text
from shoplens.llm.language import identified_languages
from shoplens.llm.manifest import folded, joined_siblings, leaf_hash, manifest
from shoplens.llm.mixing import mixed
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.packing import packed_sequences
from shoplens.llm.passages import repeated_passages
from shoplens.llm.sharding import shuffled_shards
from shoplens.llm.token_files import token_ids
from shoplens.llm.topk import top_products
from shoplens.llm.toxicity import toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _fold(folds: int):
    """A fixed part of the documents, by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: one row per document with its group and whether it is kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources of ``documents`` takes from each document."""
    return mixed(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of ``documents`` into 40 shards that differ by at most one row."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    placed = shuffled_shards(sizes.withColumn("order_key", F.struct("text_crc32", "size")), shards=40)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length, position and checksum of the token ids of ``documents``, from written token files."""
    return token_ids(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json")).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ``benchmark``, and of which items."""
    found = contaminated_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector of ``embeddings``, its 20 largest inner products among all others."""
    return top_products(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    found = identified_languages(docs, docs.where(_fold(4) != 2), _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each of ``documents`` is toxic, learned from the labels of two thirds of them."""
    scores = toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(_fold(3) != 1))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that several of ``documents`` have in common."""
    return repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each of ``pages`` and its length in characters."""
    return extracted_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` as fill-in-the-middle texts: their form, the sizes of their parts and checksums both ways."""
    moved = fill_in_middle(_table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree over ``documents``, and whether each row still leads to its root after a trial change.

    The change puts the texts of a third of the rows in lower case, so their check fails unless they had no capitals.
    """
    docs = _table(spark, folder, "documents")
    values = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(_fold(3) == 0, leaf_hash(*(values | {"text": lower}).values()))
    tree = manifest(docs.select("doc_id", "lang", leaf_hash(*values.values()).alias("leaf"), changed.alias("changed")))
    found = tree.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(joined_siblings(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of ``documents`` in token sequences of at most 4096 ids, with a checksum of each piece's ids."""
    packed = packed_sequences(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
