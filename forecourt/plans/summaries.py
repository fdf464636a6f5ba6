"""Gold table of monthly totals, refreshed incrementally from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import period
from forecourt.functions.values import sum_or_zero
from forecourt.plans.by_date import period_of
from forecourt.schemas import ADDITIVE_MEASURES
from forecourt.sources.tables import Table

JOB = "monthly sales"


def refresh_monthly_sales(silver: Table, summary: Table) -> None:
    """Refresh row counts, revenue and units by month and model category from silver.

    The summary checkpoints the last silver version it processed and re-aggregates only the months
    whose partitions have changed since. Only current silver data is read, so obsolete folders may
    already be vacuumed. This works for any kind of change, including a restore.
    """
    last_processed = silver.version(summary.last_step(JOB))
    current = silver.version()
    if last_processed.number == current.number:
        return
    changed_periods = {
        period_of(folder) for folder in set(last_processed.paths) ^ set(current.paths)
    }
    if None in changed_periods.union(map(period_of, current.paths)):
        totals_df = _monthly_totals(silver.read_paths(current.paths))
    else:
        sales_df = silver.read_paths(
            path for path in current.paths if period_of(path) in changed_periods
        )
        unchanged_df = summary.read().filter(~F.col("period").isin(*changed_periods))
        totals_df = unchanged_df.unionByName(_monthly_totals(sales_df))
    summary.at_step(JOB, current.number).replace(totals_df, "refresh")


def _monthly_totals(sales_df: DataFrame) -> DataFrame:
    """Compute monthly totals, pre-aggregating so ``period`` is derived per date, not per sale."""
    return (
        sales_df.groupBy("date_id", "model_category")
        .agg(
            F.count("*").alias("sale_rows"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
        .groupBy(period().alias("period"), "model_category")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("sale_rows", *ADDITIVE_MEASURES)
            )
        )
    )
