"""Writers: report documents, JSON Lines run logs and replaced output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


def to_json_text(col) -> F.Column:
    """JSON text of a struct column, writing nulls as null instead of dropping
    the field."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def write_document(doc: DataFrame, folder: str) -> None:
    """Write a one-column (``json``) DataFrame of documents as text, replacing
    earlier output. A single document lands in a single file."""
    doc.select("json").coalesce(1).write.mode("overwrite").text(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).withColumnRenamed("value", "json")


def append_run_log(records: DataFrame, folder: str) -> None:
    """Append run records to a JSON Lines log folder. Earlier files are never
    touched; nulls are written explicitly."""
    (records.select(*[f.name for f in schemas.RUN_RECORD.fields])
     .write.mode("append").option("ignoreNullFields", False).json(folder))


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run log read back with the declared run record schema."""
    return spark.read.schema(schemas.RUN_RECORD).option("mode", "FAILFAST").json(folder)


#: Files that a task may write at once before it must sort its rows by partition.
OPEN_FILES = 8


def replace_parquet(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet, replacing what the folder held; a rerun after a
    stop rewrites the same content.

    With ``partition_by``, a column of few values, a task keeps a file open for each value. Sorting
    by it would hold all rows of a task in memory.
    """
    writer = df.write.mode("overwrite")
    if not partition_by:
        writer.parquet(folder)
        return
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, OPEN_FILES)
    try:
        writer.partitionBy(partition_by).parquet(folder)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)
