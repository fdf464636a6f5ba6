"""Cohort retention analysis for branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.values import sum_or_zero
from forecourt.operators.star import StarSchema
from forecourt.schemas import ADDITIVE_MEASURES


def branch_cohorts(star: StarSchema) -> DataFrame:
    """Compute quarterly retention and sales for branch cohorts, defined by quarter of first sale.

    Facts are pre-aggregated, so each branch or cohort window partition has one row per quarter.
    """
    quarter = F.col("quarter")
    cohort = F.col("cohort")
    active_branches = F.col("active_branches")
    cohort_size = F.max(active_branches).over(Window.partitionBy(cohort))
    return (
        star.facts_by(["branch_id", "month_number"], where=F.col("units_sold") > 0)
        .groupBy("branch_id", F.expr("int(month_number div 3)").alias("quarter"))
        .agg(*(F.sum(name).alias(name) for name in ADDITIVE_MEASURES))
        .withColumn("cohort", F.min(quarter).over(Window.partitionBy("branch_id")))
        .groupBy(cohort, quarter)
        .agg(
            F.count("*").alias("active_branches"),
            *(sum_or_zero(name).alias(name) for name in ADDITIVE_MEASURES),
        )
        .select(
            F.expr("int(cohort div 4)").alias("cohort_year"),
            (cohort % 4 + 1).alias("cohort_quarter"),
            (quarter - cohort).alias("quarters_since"),
            cohort_size.alias("cohort_branches"),
            active_branches,
            (active_branches / cohort_size).alias("retention"),
            *ADDITIVE_MEASURES,
        )
    )
