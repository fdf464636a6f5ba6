"""Exact medians of groups that are too large to sort or to hold in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize

BINS_PER_OCTAVE = 64
BINS_PER_REFINEMENT = 65_536


def exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the ``median`` of a positive double column and the ``row_count`` per non-null key.

    A histogram locates the bins containing the two middle ranks. Only those bins are refined, until
    each holds a single distinct value. Each pass resolves 16 of a double's 52 mantissa bits, and
    two passes are usually enough.
    """
    values = df.filter(F.isnotnull(key_col)).select(
        key_col, F.col(value_col).alias("value")
    )
    median_ranks = F.array(
        F.expr("(row_count + 1) div 2"), F.expr("row_count div 2 + 1")
    )
    coarse_bins = (
        _histogram(values, [key_col], F.log2("value") * BINS_PER_OCTAVE)
        .withColumn("row_count", F.sum("band_rows").over(Window.partitionBy(key_col)))
        .select("*", F.posexplode(median_ranks).alias("middle", "position"))
    )
    bins = _select_median_bins(coarse_bins, key_col)

    low, high = F.col("low"), F.col("high")
    while not (unresolved_bins := bins.filter(low < high)).isEmpty():
        candidates = lookup_join(values, unresolved_bins, key_col, "inner").filter(
            F.col("value").between(low, high)
        )
        scaled_value = (F.col("value") - low) / (high - low) * BINS_PER_REFINEMENT
        refined_bins = _histogram(
            candidates, [key_col, "row_count", "middle", "position"], scaled_value
        )
        bins = _select_median_bins(
            refined_bins.unionByName(bins.filter(low == high)), key_col
        )
    return bins.groupBy(key_col, "row_count").agg(F.avg(low).alias("median"))


def _histogram(
    values: DataFrame, group_cols: Sequence[str], scaled_value: Column
) -> DataFrame:
    """Bin by ``floor(scaled_value)`` and return each bin's row count, ``low`` and ``high``."""
    return (
        values.groupBy(*group_cols, F.floor(scaled_value).alias("band"))
        .agg(
            F.count("*").alias("band_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .drop("band")
    )


def _select_median_bins(bins: DataFrame, key_col: str) -> DataFrame:
    """Select the bin containing each median rank, and make ``position`` relative to that bin."""
    window = Window.partitionBy(key_col, "middle").orderBy("low")
    preceding_rows = F.sum("band_rows").over(window) - F.col("band_rows")
    rebased_bins = bins.withColumn("position", F.col("position") - preceding_rows)
    return materialize(
        rebased_bins.filter(F.col("position").between(1, F.col("band_rows")))
    )
