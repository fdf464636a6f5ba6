"""Reports on dealers and branches. Surrogate keys that share a natural key count as one member.

Facts are aggregated before any window function runs, so a dealer's window partition has one row
per month or model rather than one per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import year_and_month
from forecourt.functions.values import sum_or_zero
from forecourt.operators.facts import with_dimension_attributes
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import running_sum, with_running_totals
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.star import StarSchema
from forecourt.schemas import BRANCH, ADDITIVE_MEASURES
from forecourt.sources.scratch import materialize

# A branch gets the first class whose threshold exceeds the revenue share of higher-ranked branches.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def monthly_growth(star: StarSchema) -> DataFrame:
    """Compute monthly and YTD revenue per dealer, with month-over-month and year-over-year growth."""
    dealer_window = Window.partitionBy("dealer_id").orderBy("month_number")
    ytd_window = Window.partitionBy("dealer_id", "calendar_year").orderBy(
        "month_number"
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            dealer_window.rangeBetween(-months_back, -months_back)
        )
        return F.when(
            prior_revenue > 0, (F.col("revenue") - prior_revenue) / prior_revenue
        )

    return (
        star.facts_by(["dealer_id", "month_number"])
        .groupBy("dealer_id", "month_number")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .select("*", *year_and_month("month_number"))
        .withColumns(
            {"growth_month": compute_growth(1), "growth_year": compute_growth(12)}
        )
        .select(
            "dealer_id",
            "calendar_year",
            "calendar_month",
            "revenue",
            F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
            "growth_month",
            "growth_year",
        )
    )


def top_models(star: StarSchema, count: int = 3) -> DataFrame:
    """Return each dealer's top ``count`` models by revenue, with their share of its revenue."""
    dealer_window = Window.partitionBy("dealer_id")
    dealer_revenue = F.sum("revenue").over(dealer_window)
    return (
        star.facts_by(["dealer_id", "model_id"])
        .groupBy("dealer_id", "model_id")
        .agg(*(sum_or_zero(name).alias(name) for name in ADDITIVE_MEASURES))
        .select(
            "dealer_id",
            F.row_number()
            .over(dealer_window.orderBy(F.desc("revenue"), "model_id"))
            .alias("model_rank"),
            "model_id",
            *ADDITIVE_MEASURES,
            F.when(dealer_revenue > 0, F.col("revenue") / dealer_revenue).alias(
                "revenue_share"
            ),
        )
        .filter(F.col("model_rank") <= count)
    )


def market_shares(star: StarSchema) -> DataFrame:
    """Compute each dealer's market share and rank by units sold per model category and year.

    One market may contain most dealers. To avoid sorting them, ranks come from a histogram of
    dealer counts by units sold, whose size grows only with the square root of the total units.
    """
    market_keys = ["calendar_year", "model_category"]
    dealer_units = materialize(
        star.facts_by([*market_keys, "dealer_id"], where=F.col("units_sold") > 0)
        .groupBy(*market_keys, "dealer_id")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    market_window = Window.partitionBy(*market_keys)
    market_units = F.sum(F.col("units_sold") * F.col("dealers")).over(market_window)
    higher_ranked_count = F.sum("dealers").over(
        market_window.orderBy(F.desc("units_sold"))
    ) - F.col("dealers")
    rank_lookup = (
        dealer_units.groupBy(*market_keys, "units_sold")
        .agg(F.count("*").alias("dealers"))
        .select(
            *market_keys,
            "units_sold",
            (F.col("units_sold") / market_units).alias("market_share"),
            (higher_ranked_count + 1).alias("dealer_rank"),
        )
    )
    return lookup_join(
        dealer_units,
        materialize_if_large(rank_lookup),
        [*market_keys, "units_sold"],
        "inner",
    )


def branch_pareto(star: StarSchema) -> DataFrame:
    """Rank branches with positive revenue and assign ABC classes by cumulative revenue share."""
    # Use decimals to keep the class boundaries exact and prevent the grand total from overflowing.
    revenue = F.col("revenue").cast("decimal(24, 0)")
    ranked, grand_totals = with_running_totals(
        _branch_revenues(star).filter(F.col("revenue") > 0),
        [F.desc("revenue"), "branch_id"],
        branches_ahead=running_sum(F.lit(1)),
        revenue_ahead=running_sum(revenue),
    )
    preceding_revenue = F.col("revenue_ahead")
    total_revenue = F.lit(grand_totals["revenue_ahead"])
    classes = (
        F.when(preceding_revenue * 100 < total_revenue * pct, name)
        for name, pct in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "branch_id",
        "revenue",
        (F.col("branches_ahead") + 1).alias("branch_rank"),
        F.try_divide((preceding_revenue + revenue).cast("double"), total_revenue).alias(
            "cumulative_share"
        ),
        F.coalesce(*classes).alias("abc_class"),
    )


def _branch_revenues(star: StarSchema) -> DataFrame:
    """Sum revenue per branch id, pre-aggregating by surrogate key to avoid joining raw facts."""
    revenue_by_key = star.facts.groupBy(BRANCH.key).agg(
        F.sum("revenue").alias("revenue")
    )
    id_lookup = (
        star.dimensions[BRANCH]
        .filter(F.isnotnull(BRANCH.id))
        .select(BRANCH.key, BRANCH.id)
    )
    return (
        with_dimension_attributes(
            materialize_if_large(revenue_by_key), {BRANCH: id_lookup}, "inner"
        )
        .groupBy(BRANCH.id)
        .agg(F.sum("revenue").alias("revenue"))
    )
