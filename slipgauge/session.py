"""Spark session setup, the shared working directory, and helpers for concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("slipgauge").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="slipgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the session's shared directory."""
    return f"{_shared_root(spark)}/slipgauge-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    _shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to 24 MB, unless the session already sets a split size.

    Log rows are over ten times larger in memory than in Parquet, so a task that sorts a default
    128 MB split spills to disk.
    """
    if spark.conf.get(SPLIT_BYTES, None):
        yield
        return
    spark.conf.set(SPLIT_BYTES, "24m")
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_BYTES)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
