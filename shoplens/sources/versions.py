"""Outputs that reruns replace without touching what earlier readers still use.

Every run of a job writes into a new folder of its own below the output's lasting
folder. Readers take the newest run whose last part was written to the end, so
a run that stopped halfway is never seen, and results read earlier stay readable. Old
runs are for the owner of the folder to remove.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import SparkSession


def new_run(folder: str) -> str:
    """A new run's folder; later runs sort behind earlier ones."""
    return posixpath.join(folder, f"run-{time.time_ns():020d}")


def newest_run(spark: SparkSession, folder: str, last_part: str) -> str:
    """The newest run in ``folder`` that has written ``last_part``; raises FileNotFoundError without one."""
    sc = spark.sparkContext
    marks = sc._jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, "run-*", last_part, "_SUCCESS"))
    found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks)
    runs = sorted(mark.getPath().toString() for mark in found or [])
    if not runs:
        raise FileNotFoundError(f"no finished run in {folder}")
    return runs[-1].removesuffix(f"/{last_part}/_SUCCESS")
