"""Run a job while sampling its process's CPU and memory, and log the run.

The sampler polls every 50 ms and records a sample only when the adaptive
sampling rule allows it (0.1 s, 1 s or 10 s apart by elapsed time, halved on a
memory change above 10 %). It watches the Spark driver's JVM, which in local
mode also runs the tasks. When the job ends, the samples and one run-log row
become small DataFrames (their size is bounded by the run's duration, not by
the data), the run record is computed by the same Spark operators as for any
logged run, and appended to the JSON Lines run log.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import time
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.operators import telemetry
from shoplens.operators.downsample import RunState
from shoplens.session import work_folder
from shoplens.sources import sinks

POLL_S = 0.05


class ProcessProbe:
    """CPU percent and resident MiB of one process (psutil, else /proc)."""

    def __init__(self, pid: int):
        self.pid = pid
        try:
            import psutil
            self._proc = psutil.Process(pid)
            self._proc.cpu_percent(None)
        except Exception:
            self._proc = None
            self._last = (time.monotonic(), self._cpu_seconds())

    def _cpu_seconds(self) -> float:
        with open(f"/proc/{self.pid}/stat") as fh:
            fields = fh.read().rsplit(")", 1)[1].split()
        ticks = os.sysconf("SC_CLK_TCK")
        return (int(fields[11]) + int(fields[12])) / ticks

    def sample(self) -> tuple[float, float]:
        if self._proc is not None:
            return self._proc.cpu_percent(None), self._proc.memory_info().rss / 1048576
        now, cpu = time.monotonic(), self._cpu_seconds()
        pct = 100.0 * (cpu - self._last[1]) / max(now - self._last[0], 1e-9)
        self._last = (now, cpu)
        with open(f"/proc/{self.pid}/statm") as fh:
            rss_pages = int(fh.read().split()[1])
        return pct, rss_pages * os.sysconf("SC_PAGE_SIZE") / 1048576


class Sampler(threading.Thread):
    """Background sampler applying the adaptive rule to one process."""

    def __init__(self, probe: ProcessProbe):
        super().__init__(daemon=True)
        self.probe = probe
        self.samples: list[tuple] = []
        self._stop_event = threading.Event()
        self.start_wall = dt.datetime.now(dt.timezone.utc)
        self.started_at = time.monotonic()

    def run(self) -> None:
        rule = RunState(0)
        seq = 0
        while not self._stop_event.is_set():
            elapsed_us = int((time.monotonic() - self.started_at) * 1_000_000)
            cpu, mem = self.probe.sample()
            if rule.offer(seq, elapsed_us, mem):
                ts = self.start_wall + dt.timedelta(microseconds=elapsed_us)
                self.samples.append((seq, ts, elapsed_us, float(cpu), float(mem)))
            seq += 1
            self._stop_event.wait(POLL_S)

    def stop(self) -> None:
        self._stop_event.set()
        self.join()


def _jvm_pid(spark: SparkSession) -> int:
    return int(spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid())


def run_monitored(spark: SparkSession, name: str, job: Callable[[], object], log_dir: str
                  ) -> tuple[object, DataFrame]:
    """Run ``job`` under the sampler and append its run record to ``log_dir``.

    Returns the job's result (None when it failed) and the run record. A
    failure is recorded as 'failed: <message>' and then raised again.
    """
    sampler = Sampler(ProcessProbe(_jvm_pid(spark)))
    sampler.start()
    result, error = None, None
    try:
        result = job()
    except Exception as exc:
        error = f"{exc}" or traceback.format_exc()
    finally:
        sampler.stop()
    elapsed_us = int((time.monotonic() - sampler.started_at) * 1_000_000)
    run_id = time.time_ns() // 1000
    ended_local = dt.datetime.now().replace(tzinfo=None)
    runs = spark.createDataFrame([(run_id, name, ended_local, elapsed_us, error)], schemas.JOB_RUNS)
    samples = spark.createDataFrame([(run_id, *s) for s in sampler.samples], schemas.RESOURCE_SAMPLES)
    record = telemetry.run_records(runs, telemetry.resource_summary(samples))
    sinks.append_run_log(record, log_dir)
    if error is not None:
        raise RuntimeError(error)
    return result, sinks.read_run_log(spark, log_dir).where(f"run_id = {run_id}")


def monitored_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report over ``folder`` run under the sampler; returns its run
    record as appended to the run log under the work folder."""
    from shoplens.plans.report import business_report

    def job():
        return business_report(spark, folder).collect()
    log_dir = work_folder(spark, "monitored_report_run", "log")
    _, record = run_monitored(spark, "business_report", job, log_dir)
    return record
