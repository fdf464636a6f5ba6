"""Runtime helpers for shipping code to executors and materializing intermediate DataFrames."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import flatten_bytes, batch_slices
from forecourt.sources.files import HadoopFileSystem
from forecourt.sources.scratch import new_scratch_path, materialize

ARCHIVE_NAME = "forecourt-code.zip"
# Limit the text processed at once, as intermediate arrays are tens of times larger than the input.
SLICE_BYTES = 2**21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_code_lock = Lock()


def ship_code(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is not installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_code_lock:
        if package_dir.is_dir() and not any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            archive_path = f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
            HadoopFileSystem(spark, archive_path).create(
                archive_path, _zip_package(package_dir)
            )
            sc.addPyFile(archive_path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return batch_slices(flatten_bytes(texts)[1], SLICE_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any other inputs."""
    ship_code(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its output.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_code(df.sparkSession)
    return df.mapInArrow(func, schema)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    return buffer.getvalue()
