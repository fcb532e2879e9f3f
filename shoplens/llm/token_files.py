"""Token-id files: documents encoded with a public tokenizer and stored as compressed bit planes.

A file is a run of chunks in ascending doc_id order. A chunk holds whole documents;
their ids are cut into fixed-size blocks, each block is transposed into bit planes
(all lowest bits, then all second bits, ...), and each plane is compressed with
zstandard, since the high planes of token ids are nearly constant. The chunk index has
each document's id and length and the chunk's offset in the file. Files are
Parquet, one row per chunk, so Spark writes them to any store and commits them whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from shoplens.llm.encoding import id_type, word_encoder
from shoplens.llm.storage import shared_folder, stored
from shoplens.llm.text import slices

END_ID, BLOCK_IDS, CHUNK_IDS = 1, 1 << 16, 1 << 20


def planes(ids: np.ndarray, block: int = BLOCK_IDS) -> list[bytes]:
    """The compressed bit planes of all blocks, from the lowest bit up; each block starts with its plane count."""
    pack, out = zstandard.ZstdCompressor(level=3).compress, []
    for start in range(0, len(ids), block):
        part = ids[start:start + block].astype(np.uint32)
        bits = max(1, int(part.max()).bit_length())
        out.append(bytes([bits]))
        out += [pack(np.packbits((part >> np.uint32(k)) & np.uint32(1)).tobytes()) for k in range(bits)]
    return out


def ids_of(stored_planes: list[bytes], total: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``planes`` stored."""
    unpack, out, at = zstandard.ZstdDecompressor().decompress, np.zeros(total, np.uint32), 0
    for start in range(0, total, block):
        part, bits = out[start:start + block], stored_planes[at][0]
        for k in range(bits):
            plane = np.frombuffer(unpack(stored_planes[at + 1 + k]), np.uint8)
            part |= np.unpackbits(plane, count=len(part)).astype(np.uint32) << np.uint32(k)
        at += 1 + bits
    return out


def _encoded(tokenizer_json: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, kind)
        end = encoder.pack([end_id])
        for part in slices(batches):
            codes = [code + end for code in encoder.encode(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes, pa.binary())], ["doc_id", "ids"])
    return run


def _chunked(kind: str):
    return lambda batches: _chunks(batches, np.dtype(kind))


def _chunks(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Gathers sorted documents into chunks of at most CHUNK_IDS ids, or one document."""
    start, docs, codes, size = 0, [], [], 0

    def chunk():
        lengths = [len(code) // kind.itemsize for code in codes]
        ids = np.frombuffer(b"".join(codes), kind)
        return pa.RecordBatch.from_arrays(
            [pa.array([start]), pa.array([len(ids)]), pa.array([docs], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([planes(ids)], pa.list_(pa.binary()))],
            ["start", "n_ids", "doc_ids", "lengths", "planes"])

    for batch in batches:
        for doc_id, code in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
            if docs and size + len(code) // kind.itemsize > CHUNK_IDS:
                yield chunk()
                start, docs, codes, size = start + size, [], [], 0
            docs.append(doc_id)
            codes.append(code)
            size += len(code) // kind.itemsize
    if docs:
        yield chunk()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encodes the documents (doc_id, text) and writes their ids, in ascending doc_id order, to a new folder.

    ``tokenizer_json`` is the content of a tokenizers file whose tokens never span white
    space. Each document ends with ``end_id``; a null or empty text is that id alone.
    """
    kind = id_type(tokenizer_json, end_id)
    codes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encoded(tokenizer_json, end_id, kind), "doc_id long, ids binary"))
    files = max(1, docs.sparkSession.sparkContext.defaultParallelism, codes.rdd.getNumPartitions())
    (codes.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_chunked(kind), "start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>")
     .withColumn("file", F.spark_partition_id()).write.parquet(folder))


def read_token_files(spark, folder: str) -> DataFrame:
    """Each stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    chunks = spark.read.parquet(folder)
    sizes = chunks.groupBy("file").agg(F.sum("n_ids").alias("n"))
    ahead = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = ids_of(row["planes"], row["n_ids"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for k in range(0, len(lengths), 1000):
                    some = slice(k, k + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][some], pa.int64()),
                         pa.array(row["base"] + row["start"] + ends[some] - lengths[some]), pa.array(lengths[some]),
                         pa.array([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends[some], lengths[some])],
                                  pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return chunks.join(F.broadcast(base), "file").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_ids(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Writes the documents' token files to the shared folder and reads them back."""
    folder = shared_folder(docs.sparkSession)
    write_token_files(docs, folder, tokenizer_json)
    return read_token_files(docs.sparkSession, folder)
