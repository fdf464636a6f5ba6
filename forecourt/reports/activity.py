"""Approximate counts of active branches, dealers and branch-model pairs, using HyperLogLog.

Monthly distinct counts are not additive, but their sketches can be merged. Storing one small
row per month therefore supports any longer period without rescanning the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date, month_label
from forecourt.functions.values import all_not_null

SKETCH_COLUMNS = {
    "branches": ("branch_id",),
    "dealers": ("dealer_id",),
    "branch_models": ("branch_id", "model_id"),
}
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute the exact row count and HLL sketches per month for sales with a valid date."""
    sketches = (
        _sketch(id_columns).alias(name) for name, id_columns in SKETCH_COLUMNS.items()
    )
    # Filter on the count instead of the day so that Spark does not parse each date id twice.
    return (
        sales.withColumn("day", calendar_date())
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.count("day").alias("sale_rows"), *sketches)
        .filter(F.col("sale_rows") > 0)
        .withColumn("month", month_label(F.col("month")))
    )


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_sketches`` to estimate distinct counts for each month, year and ``all``."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SKETCH_COLUMNS
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("sale_rows").alias("sale_rows"), *estimates)
    )


def _sketch(id_columns: tuple[str, ...]) -> Column:
    # Hash the ids first, because the sketch takes a single column and would skip empty strings.
    return F.hll_sketch_agg(
        F.when(all_not_null(id_columns), F.xxhash64(*id_columns)), HLL_LG_CONFIG_K
    )
