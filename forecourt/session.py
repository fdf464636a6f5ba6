"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the jobs also run in any other session.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the facts when every dimension partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep one sketch per model in memory; by default Spark falls back to sorting after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let a task write accepted and rejected rows to two partitions without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Loads reuse the same plans, and the default codegen cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The jobs add no JARs, so generated code does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
LOCAL_SETTINGS = {
    # In local mode, launching a Spark job to list monthly partitions only adds overhead.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Otherwise each sort and aggregation in a small task zeroes a memory page of up to 64 MB.
    "spark.buffer.pageSize": "2m",
}
# Limit open files per task, because each Parquet writer allocates its own buffers.
MAX_OPEN_FILES = 32

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Per session: the number of active unsorted writes and the original config value to restore.
_running_writes: dict[SparkSession, tuple[int, str]] = {}
_running_writes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if (master or "").startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName("forecourt").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes can skip sorting.

    A task that reaches ``MAX_OPEN_FILES`` partitions sorts its remaining rows. The setting is
    session-wide, so it is restored only after the last overlapping write finishes.
    """
    with _running_writes_lock:
        active_writes, original_limit = _running_writes.get(spark) or (
            0,
            spark.conf.get(_MAX_FILE_WRITERS_CONF),
        )
        spark.conf.set(_MAX_FILE_WRITERS_CONF, max(int(original_limit), MAX_OPEN_FILES))
        _running_writes[spark] = active_writes + 1, original_limit
    try:
        yield
    finally:
        with _running_writes_lock:
            active_writes, original_limit = _running_writes.pop(spark)
            if active_writes > 1:
                _running_writes[spark] = active_writes - 1, original_limit
            else:
                spark.conf.set(_MAX_FILE_WRITERS_CONF, original_limit)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for all items concurrently, so straggler tasks do not leave the cluster idle.

    Waits for every job to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
