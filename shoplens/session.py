"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that keep state (stored tables, stream checkpoints, report folders) need a
folder that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers here read it from the running session and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that TIMESTAMP and TIMESTAMP_NTZ values
# format the same on every host, adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion from
# measured sizes), streaming state on disk instead of the heap, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Raises when the cluster names none: state written anywhere else would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return folder


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint folder, for one job's outputs."""
    return posixpath.join(checkpoint_root(spark), "shoplens", *parts)


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of one job's outputs for one input, the same in every application."""
    checkpoint_root(spark)
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or posixpath.dirname(sc.getCheckpointDir())
    source = source.rstrip("/")
    name = f"{posixpath.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return posixpath.join(root, "shoplens", job, name)
