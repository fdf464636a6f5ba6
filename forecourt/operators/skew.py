"""Data skew handling for hot keys and heavily duplicated rows.

Hot keys are detected by sampling. The sample only affects partitioning: results are the same
regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.values import row_hash, sum_or_zero
from forecourt.operators.frames import join_on, union_all
from forecourt.operators.sizes import fits_one_task, is_small_input
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
COPIES_PER_TASK = 100_000
GROUPS_PER_TASK = 250_000
# By default, Spark bypasses the in-memory sort for shuffles with up to this many partitions.
STREAMED_SHUFFLE_TASKS = 200

# Maps each hot key's ``row_hash`` to the number of shuffle partitions its rows would fill.
HotKeys = dict[int, float]


def materialize_sample(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Materialize a sample of ``columns`` for repeated hot key detection.

    Sampling scans the full input, so without materializing, every check would rescan ``df``.
    """
    sample = _sample(df, columns)
    return sample.limit(0) if fits_one_task(df) else materialize(sample)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys whose rows would fill more than half of an average shuffle partition.

    This threshold guarantees fewer than twice as many hot keys as partitions.
    """
    return {} if fits_one_task(df) else find_hot_keys_in_sample(_sample(df, keys), keys)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find a DataFrame's hot keys using its sample from ``materialize_sample``."""
    if is_small_input(sample):
        return {}
    return find_hot_keys_from_counts(
        sample.groupBy(row_hash(keys).alias("hash")).count()
    )


def find_hot_keys_from_counts(counts: DataFrame) -> HotKeys:
    """Find hot keys given a row ``count`` per ``hash``, the ``row_hash`` of the key columns."""
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    partitions_filled = fraction * shuffle_partitions(counts.sparkSession)
    hot_keys_df = counts.filter(
        (F.col("count") >= MIN_SAMPLED_ROWS) & (partitions_filled > 0.5)
    )
    return dict(hot_keys_df.select("hash", partitions_filled).collect())


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Add the aggregates ``aggs`` to each row, grouping by ``keys`` with null-safe equality.

    Non-skewed groups use a window, which costs a single shuffle. Hot keys would overload a window
    task, so they are aggregated map-side and their totals, one row per key, are broadcast. This
    scans ``df`` three times. Pass ``hot_keys`` if they are already known. The ``apart`` columns act
    as a salt: give rows whose totals are not needed different values to spread them across tasks.
    """
    window = Window.partitionBy(*keys, *apart)
    window_exprs = {name: expr.over(window) for name, expr in aggs.items()}
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.withColumns(window_exprs)

    is_hot = row_hash(keys).isin(*hot_keys)
    skewed_df = df.filter(is_hot)
    totals_df = skewed_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    joined_df = join_on(
        skewed_df, F.broadcast(totals_df), keys, "inner", null_safe=True
    )
    return df.filter(~is_hot).withColumns(window_exprs).unionByName(joined_df)


def aggregate_by_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Compute ``aggs`` grouped by high-cardinality ``keys``, where most groups have few rows.

    A plain aggregation would hold nearly all of a task's input in a hash table. Instead, the data
    is first repartitioned based on its estimated row count, and only hot keys are aggregated
    map-side. This scans a large ``df`` twice, or three times if there are hot keys.
    """
    if fits_one_task(df):
        return df.groupBy(*keys).agg(*aggs)
    counts = materialize(
        _sample(df, keys).groupBy(row_hash(keys).alias("hash")).count()
    )
    (sample_size,) = counts.agg(sum_or_zero("count")).first()
    num_partitions = _partition_count_for(
        df.sparkSession, sample_size / SAMPLE_FRACTION
    )
    hot_keys = find_hot_keys_from_counts(counts)

    is_hot = row_hash(keys).isin(*hot_keys)
    non_skewed_df = (
        df.filter(~is_hot).repartition(num_partitions, *keys).groupBy(*keys).agg(*aggs)
    )
    return (
        non_skewed_df.union(df.filter(is_hot).groupBy(*keys).agg(*aggs))
        if hot_keys
        else non_skewed_df
    )


def count_occurrences(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per distinct value of ``keys``, with its row count in each named DataFrame.

    This is a null-safe multiset comparison in a single shuffle. Very frequent rows are aggregated
    map-side.
    """
    tagged_df = union_all(
        df.select(*keys, F.lit(side).alias("_side"))
        for side, df in enumerate(dfs.values())
    )
    counts = (
        F.count_if(F.col("_side") == side).alias(name) for side, name in enumerate(dfs)
    )
    return aggregate_by_keys(tagged_df, keys, *counts)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows with very high counts are split into batches and repartitioned before being exploded.
    """
    count = F.col(count_col)
    batch_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK)))
    batches = (
        df.filter(count > COPIES_PER_TASK)
        .withColumn("_start", batch_starts)
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_start")
        .withColumn(count_col, F.least(count - F.col("_start"), F.lit(COPIES_PER_TASK)))
        .drop("_start")
    )
    return (
        df.filter(count <= COPIES_PER_TASK)
        .unionByName(batches)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), count.cast("int"))))
        .drop("_copy", count_col)
    )


def _sample(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns).sample(SAMPLE_FRACTION, seed=0)


def _partition_count_for(spark: SparkSession, num_groups: float) -> int:
    target = max(
        math.ceil(num_groups / GROUPS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return min(target, max(shuffle_partitions(spark), STREAMED_SHUFFLE_TASKS))
