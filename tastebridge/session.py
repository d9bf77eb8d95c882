"""Helpers for creating a Spark session, reading its configuration and sharing it across threads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Input = TypeVar("Input")
Result = TypeVar("Result")

TILE_ROWS_SETTING = "spark.tastebridge.tileRows"
DEFAULT_TILE_ROWS = 1000

_MAX_CONCURRENT_STEPS = 8
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions Spark reports average block sizes, which hides skew from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when partitions are within this size at runtime, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterations and micro-batches repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each sort and hash table first zeroes a memory page (up to 64 MB by default). 4 MB still allows 32 GB per task.
    "spark.buffer.pageSize": "4m",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tastebridge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tile_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks.

    This only affects query plans; exact results do not depend on it.
    """
    return int(spark.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's full parallelism, for shuffles that are compute-heavy relative to their input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Input], Result], inputs: Iterable[Input]
) -> list[Result]:
    """Apply ``func`` to each input in a thread pool, so independent jobs can use otherwise idle executors.

    Each call inherits the caller's job group and scratch scope. Results are returned in input order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func), arg)
            for arg in inputs
        ]
        return [future.result() for future in futures]
