"""Size checks for choosing between a broadcast and a shuffle.

The threshold is the session's ``spark.sql.autoBroadcastJoinThreshold``. Sizes are Spark's estimates
based on a DataFrame's input files. A source of unknown size is treated as very large.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

# Spark's default minimum file split size.
MIN_BYTES_PER_TASK = 4 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return _optimized_plan(rows).stats().sizeInBytes() <= _broadcast_threshold(
        rows.sparkSession
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the total input size is within the threshold, making any skew harmless."""
    return _input_size(rows) <= _broadcast_threshold(rows.sparkSession)


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size is negligible: at most a tenth of the threshold."""
    return _input_size(rows) * 10 <= _broadcast_threshold(rows.sparkSession)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a file scan with no shuffle, so a column is cheap to reread."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    if _input_size(rows) >= default_size:
        return False
    return not re.search(
        r"\bExchange\b", rows._jdf.queryExecution().executedPlan().toString()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Rebalance an input that is too small to use every core, before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if is_small_input(rows) or _input_size(rows) >= cores * MIN_BYTES_PER_TASK:
        return rows
    return rows.hint("rebalance")


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column``, splitting partitions that exceed the advisory size."""
    if fits_one_task(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column
        )
    return rows.hint("rebalance", F.col(column))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its estimated size exceeds the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input. Materializing it gives accurate
    size statistics, which often avoids shuffling the large side of a join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _input_size(rows: DataFrame) -> int:
    leaves = _optimized_plan(rows).collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
