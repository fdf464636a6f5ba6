"""Reports on model categories over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.sales import has_valid_price
from forecourt.functions.values import sum_or_zero
from forecourt.operators.frames import create_local_df, union_all
from forecourt.operators.star import StarSchema
from forecourt.schemas import BIGINT, ADDITIVE_MEASURES, build_schema

ROLLING_DAYS = (7, 28)


def sales_rollup(star: StarSchema) -> DataFrame:
    """Roll up sales by year, quarter and category; ``depth`` is the number of grouping columns."""
    levels = ["calendar_year", "calendar_quarter", "model_category"]
    model_totals = (
        star.facts_by([*levels, "model_id"], keep_unlabelled=True)
        .groupBy(*levels, "model_id")
        .agg(
            F.count("*").alias("fact_rows"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
    )
    # Spark's rollup omits the grand total for empty input, so add a zero-count placeholder row.
    placeholder = create_local_df(
        star.facts.sparkSession, [[0]], build_schema(fact_rows=BIGINT)
    )
    depth = sum(1 - F.grouping(level) for level in levels).cast("int")
    return (
        union_all([model_totals, placeholder])
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            sum_or_zero("fact_rows").alias("fact_rows"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
            F.count_distinct("model_id").alias("models"),
        )
        .filter((F.col("fact_rows") > 0) | (F.col("depth") == 0))
        .select("depth", *levels, "fact_rows", *ADDITIVE_MEASURES, "models")
    )


def rolling_sales(star: StarSchema) -> DataFrame:
    """Compute daily sales and rolling revenue per category, from its first sale to its last."""
    day = F.col("calendar_date")
    category_window = Window.partitionBy("model_category").orderBy(day)
    daily_sales = (
        star.facts_by(["model_category", "calendar_date"])
        .groupBy("model_category", "calendar_date")
        .agg(*(sum_or_zero(name).alias(name) for name in ADDITIVE_MEASURES))
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead(day).over(category_window), 1), day),
        )
    )
    # Fill date gaps with zeros by exploding each sale date up to the day before the next one.
    gap_filled = daily_sales.withColumn(
        "day", F.explode(F.sequence(day, "quiet_until"))
    ).select(
        "model_category",
        F.col("day").alias("calendar_date"),
        *(
            F.when(F.col("day") == day, F.col(name)).otherwise(0).alias(name)
            for name in ADDITIVE_MEASURES
        ),
    )
    return gap_filled.withColumns(
        {
            f"revenue_{days}d": F.sum("revenue").over(
                category_window.rowsBetween(1 - days, 0)
            )
            for days in ROLLING_DAYS
        }
    )


def price_volume_bridge(star: StarSchema) -> DataFrame:
    """Break down each category's yearly revenue change by price, volume, new and dropped models."""
    revenue, units = F.col("revenue"), F.col("units")
    old_revenue = F.col("old_revenue")
    old_units = F.col("old_units")
    old_price = old_revenue / old_units
    return (
        _model_totals_with_prior_year(star)
        .groupBy("model_category", "calendar_year")
        .agg(
            (F.sum(revenue) - F.sum(old_revenue)).alias("revenue_change"),
            sum_or_zero((revenue / units - old_price) * units).alias("price_effect"),
            sum_or_zero((units - old_units) * old_price).alias("volume_effect"),
            sum_or_zero(F.when(old_revenue.isNull(), revenue)).alias(
                "new_model_revenue"
            ),
            sum_or_zero(F.when(revenue.isNull(), old_revenue)).alias(
                "dropped_model_revenue"
            ),
        )
        .filter(F.isnotnull("revenue_change"))
    )


def _model_totals_with_prior_year(star: StarSchema) -> DataFrame:
    """Return each model's yearly and prior-year (``old_``) totals, null for years without sales."""

    def lag_measure(name: str, years_ago: int) -> Column:
        return F.max(F.when(F.col("years_ago") == years_ago, F.col(name)))

    group_keys = ["model_category", "model_id", "calendar_year"]
    # Emit each yearly total twice: for its own year, and as the prior-year baseline for the next.
    return (
        star.facts_by(group_keys, where=has_valid_price())
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in ADDITIVE_MEASURES))
        .withColumn("years_ago", F.explode(F.lit([0, 1])))
        .withColumn("calendar_year", F.col("calendar_year") + F.col("years_ago"))
        .groupBy(*group_keys)
        .agg(
            lag_measure("revenue", 0).alias("revenue"),
            lag_measure("units_sold", 0).alias("units"),
            lag_measure("revenue", 1).alias("old_revenue"),
            lag_measure("units_sold", 1).alias("old_units"),
        )
    )
