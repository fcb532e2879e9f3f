"""Parquet feeds read with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``folder`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan as usual, since
    the declared schema only fixes the types.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Feeds:
    """Lazy access to the feeds of one folder, one attribute per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
