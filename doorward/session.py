"""Spark session utilities and the shared directory for intermediate job results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

PARQUET_SETTINGS = {
    # Spark's default INT96 timestamps have no statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers let a task skip the sort when it writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint DataFrames in every batch; let Spark delete the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_pinned_dataframes: WeakSet[DataFrame] = WeakSet()

# Per-session reference counts: the number of active contexts using each default setting.
_default_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("doorward")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def applied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads. A setting stays in effect until the last one using it exits.
    """
    with _defaults_lock:
        ref_counts = _default_ref_counts.setdefault(spark, Counter())
        names = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in names:
            if not ref_counts[name]:
                spark.conf.set(name, settings[name])
        ref_counts.update(names)
    try:
        yield
    finally:
        with _defaults_lock:
            ref_counts.subtract(names)
            for name in names:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently to make use of idle cores.

    Results are returned in job order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may fall back on a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="doorward-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for the tables of one job run."""
    return f"{get_shared_dir(spark)}/doorward/{job_name}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss. No-op if already pinned."""
    if df not in _pinned_dataframes:
        get_shared_dir(df.sparkSession)
        df = df.checkpoint()
        _pinned_dataframes.add(df)
    return df
