"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached data, they survive executor
loss, and Spark has accurate size statistics for them when planning the next join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import HadoopFileSystem, escape_glob

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/forecourt/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "work")
    register_cleanup(lambda: HadoopFileSystem(spark, scratch_path).remove(scratch_path))
    df.write.parquet(scratch_path, compression=compression)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_path))


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run when the innermost ``scratch_scope``, if any, exits."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders and sandboxes created in this scope.

    Also usable as a decorator. Intended for jobs that publish their result: a DataFrame that still
    reads scratch data must not be used outside the scope.
    """
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)
