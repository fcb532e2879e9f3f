"""Readers of the shop's entity files.

Two layouts are supported:

- one or more JSON arrays per entity, each array element a row. Rows are ordered by file
  path, then by position in the file, kept as ``_seq``. Files too small to be split are read by one task
  each, with ``multiLine``. If there are larger ones, whose lines hold whole objects, all are split over tasks. A file
  whose objects run over several lines (pretty-printed) is read by one task, whatever its size.
- JSON Lines spread over many files, one object per line, each carrying its own
  ``seq``. These split freely across tasks.

Both fail the job on malformed input (``FAILFAST``) and use declared schemas, or
the caller's; a field absent from an object reads as null. The optional ``late``
flag may hold any JSON value and is kept as JSON text, so that the string
"false" and the value false stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas

ARRAY, JSON_LINES, PARQUET = "json_array", "jsonl", "parquet"
# The field kept as JSON text, and the bits of a row's position within its file.
FLAG, POSITION_BITS = "late", 33
JOINED_LINES = 200
# The largest file that one task reads at once: it holds all rows of the file in memory.
WHOLE_FILE = 32 << 20


@dataclass(frozen=True)
class EntitySource:
    """Where one entity comes from: a path, its layout and, where its columns differ
    from the declared ones (fractional quantities, say), their schema."""

    path: str
    layout: str = PARQUET
    schema: T.StructType | None = None


def _with_flag(schema: T.StructType) -> T.StructType:
    """The schema with the flag as any JSON value."""
    return T.StructType([T.StructField(f.name, T.VariantType()) if f.name == FLAG else f for f in schema])


def _read_json(spark: SparkSession, schema: T.StructType, path: str, multi_line: bool) -> DataFrame:
    """JSON objects as rows, with the path of each row's file as ``_file``."""
    types = _with_flag(schema)
    rows = (spark.read.schema(types).option("multiLine", multi_line).option("mode", "FAILFAST").json(path)
            .select("*", F.col("_metadata.file_path").alias("_file")))
    return rows.withColumn(FLAG, F.to_json(FLAG)) if FLAG in types.fieldNames() else rows


def _array_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON array files: what stands ``before`` and ``after`` their objects, and how many ``objects`` they hold.

    A line break never stands inside a JSON string, so a line can be judged alone.
    """
    text = F.col("value")
    head, tail = F.substring_index(text, "{", 1), F.substring_index(text, "}", -1)
    body = F.substring(text, F.length(head) + 1, F.length(text) - F.length(head) - F.length(tail))
    braces = F.length(body) - F.length(F.replace(body, F.lit("{"), F.lit("")))
    outside = lambda part: F.translate(part, " \t\r", "")
    return (spark.read.text(path)
            .select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
            .where(text.rlike("[^ \\t\\r]"))
            .select("_file", "_start", body.alias("body"), outside(head).alias("before"),
                    outside(tail).alias("after"),
                    F.when(braces == 0, 0).when(braces == 1, 1).otherwise(
                        F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))).cast("long").alias("objects")))


def _array_splits(lines: DataFrame) -> list[tuple[str, int, int]] | None:
    """File, start and first ``_seq`` of each split of the files; None unless every line holds whole
    objects and the lines of each file make up one array."""
    at, full = F.monotonically_increasing_id(), F.col("objects") > 0
    opens, closes = F.col("before") == "[", F.col("after") == "]"
    fits = F.when(full, F.col("before").isin("", "[", ",") & F.col("after").isin("", "]", ",")).otherwise(
        F.col("before").isin("[", "]"))
    found = (lines.withColumn("at", at).groupBy("_file", "_start").agg(
        F.sum("objects").alias("objects"), F.count_if(full).alias("full"), F.bool_and(F.coalesce(fits, F.lit(False))).alias("fits"),
        F.count_if(opens).alias("opens"), F.count_if(closes).alias("closes"),
        F.min_by(opens, "at").alias("opened"), F.max_by(closes, "at").alias("closed"),
        F.count_if(full & (F.col("before") == ",")).alias("leading"), F.count_if(full & (F.col("after") == ",")).alias("trailing"),
        F.min_by("before", F.when(full, F.col("at"))).alias("first"), F.max_by("after", F.when(full, F.col("at"))).alias("last"))
        .orderBy("_file", "_start").collect())  # one row for each split of a file
    splits = []
    for number, (file, own) in enumerate(groupby(found, lambda row: row["_file"])):
        own = list(own)
        objects = [row for row in own if row.full]
        total = lambda name: sum(row[name] for row in own)
        commas = total("leading"), total("trailing")
        if not (objects and all(row.fits for row in own) and total("opens") == total("closes") == 1 and own[0].opened and own[-1].closed
                and (commas == (total("full") - 1, 0) and objects[0]["first"] != ","
                     or commas == (0, total("full") - 1) and objects[-1]["last"] != ",")):
            return None
        before = number << POSITION_BITS
        for row in own:
            splits.append((file, row["_start"], before))
            before += row.objects
    return splits or None


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins some hundred lines to one array, with its ``place``: how many objects precede it in its split.

    The lines of a split follow one another. Parsing arrays costs far less than parsing every line alone.
    """
    current, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        split, objects = batch.column("split").to_numpy(), batch.column("objects").to_numpy()
        first = np.append(split[0] != current, split[1:] != split[:-1])
        before = count + np.cumsum(objects) - objects
        place = before - np.maximum.accumulate(np.where(first, before, 0))
        current, count = split[-1], place[-1] + objects[-1]
        starts = np.union1d(np.flatnonzero(first), np.arange(0, batch.num_rows, JOINED_LINES))
        bodies = batch.column("body").to_pylist()
        arrays = ["[" + ",".join(bodies[a:b]) + "]" for a, b in zip(starts, [*starts[1:], None])]
        yield pa.RecordBatch.from_arrays([*(batch.column(name).take(pa.array(starts)) for name in ("_file", "_start")),
                                          pa.array(arrays, pa.string()), pa.array(place[starts])], ["_file", "_start", "body", "place"])


def read_json_array(spark: SparkSession, entity: str, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read one entity's JSON array file(s); adds ``_seq``, which orders the elements:
    their 0-based position for a single file, and files follow one another by path."""
    kinds = schemas.without(schema or schemas.ENTITIES[entity], "seq")
    files = _files(spark, path)
    if max((size for _, size in files), default=0) <= min(WHOLE_FILE, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()):
        return _read_whole_arrays(spark, kinds, path, files)
    lines = _array_lines(spark, path)
    splits = _array_splits(lines)
    if splits is None:
        return _read_whole_arrays(spark, kinds, path, files)
    bases = F.broadcast(spark.createDataFrame(splits, "_file string, _start long, _base long"))
    counted = (lines.where(F.col("objects") > 0).select("_file", "_start", "body", "objects", F.xxhash64("_file", "_start").alias("split"))
               .mapInArrow(_counted, "_file string, _start long, body string, place long"))
    rows = F.from_json("body", T.ArrayType(_with_flag(kinds)), {"mode": "FAILFAST"})
    changed = F.raise_error(F.concat(F.lit("changed since it was opened: "), "_file")).cast("long")
    found = (counted.join(bases, ["_file", "_start"], "left")
             .select(F.coalesce("_base", changed).alias("_base"), "place", F.posexplode(rows).alias("_at", "_row"))
             .select("_row.*", (F.col("_base") + F.col("place") + F.col("_at")).alias("_seq")))
    return found.withColumn(FLAG, F.to_json(FLAG)) if FLAG in kinds.fieldNames() else found


def _files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of each file, ordered by path; none is opened."""
    found = spark.read.format("binaryFile").load(path).select("_metadata.file_path", "_metadata.file_size")
    return sorted(tuple(row) for row in found.collect())


def _read_whole_arrays(spark: SparkSession, schema: T.StructType, path: str, files: list[tuple[str, int]]) -> DataFrame:
    """JSON array files of any layout, each read by one task.

    The files' numbers are broadcast: a shuffle by path would bring all rows of a file into one task once more.
    """
    numbers = spark.createDataFrame([(file, nr) for nr, (file, _) in enumerate(files)], "_file string, _nr long")
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (_read_json(spark, schema, path, True).withColumn("_at", within).join(F.broadcast(numbers), "_file")
            .withColumn("_seq", F.shiftleft("_nr", POSITION_BITS) + F.col("_at")).drop("_file", "_nr", "_at"))


def read_json_lines(spark: SparkSession, entity: str, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read one entity's JSON Lines files, ``seq`` included."""
    return _read_json(spark, schema or schemas.ENTITIES[entity], path, False).drop("_file")


def read_entity(spark: SparkSession, entity: str, source: EntitySource) -> DataFrame:
    """One entity as the feed's columns, whatever the layout. For JSON arrays
    the element position stands in for ``seq``."""
    if source.layout == ARRAY:
        return read_json_array(spark, entity, source.path, source.schema).withColumnRenamed("_seq", "seq")
    if source.layout == JSON_LINES:
        return read_json_lines(spark, entity, source.path, source.schema)
    if source.layout == PARQUET:
        return spark.read.schema(source.schema or schemas.ENTITIES[entity]).parquet(source.path)
    raise ValueError(f"unknown layout {source.layout!r}")
