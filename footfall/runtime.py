"""Spark session configuration, scratch space on shared storage, caching and checkpointing."""

from __future__ import annotations

import gc
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import footfall
from footfall.files import HadoopFileSystem

# Pickle this library's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(footfall)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the plans depend on: use UTC for day and hour boundaries, split skewed join partitions
# even if that adds a downstream shuffle, avoid writing small cached results as many small files,
# and cap the Arrow batch size when sending wide rows to Python.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Applied only to sessions created by ``build_session``: clean up unreferenced checkpoints, reduce
# JVM calls while building plans, and reuse generated code across deliveries.
_TUNING_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Scratch folders created inside each active ``own_scratch`` block, keyed by thread ID.
_tracked_folders: dict[int, list[str]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    options = {**_TUNING_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = unique_folder_path(spark, prefix)
    HadoopFileSystem(spark, folder).make_temporary(folder)
    _tracked_folders.get(threading.get_ident(), []).append(folder)
    return folder


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Track the scratch folders created in this block and yield a callback to delete them early."""
    created_folders: list[str] = []

    def cleanup() -> None:
        while created_folders:
            HadoopFileSystem(spark, created_folders[-1]).remove_own(
                created_folders.pop()
            )

    _tracked_folders[threading.get_ident()] = created_folders
    try:
        yield cleanup
    finally:
        _tracked_folders.pop(threading.get_ident(), None)


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so that executors release unused broadcasts and shuffle files.

    Spark cleans these up only after garbage collection on the driver, which rarely runs otherwise.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The result is bound to ``reader_session``, if provided.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to shared storage. Unlike ``materialize``, this preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory and on disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    If any fail, the first failure in that order is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
