"""Recommend models that a dealer has not sold yet.

Dealer similarity is based on the categories sold. A model's score for a dealer is the dealer's
affinity for its category, times the model's recent popularity among dealers in that category.

All dealers share one ranking within each category, and one market-wide ranking for categories they
have never sold. Candidates are therefore limited to a dealer's top unsold models in these rankings.
This gives the same result as scoring every dealer-model pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date
from forecourt.functions.sales import model_category
from forecourt.functions.values import all_not_null
from forecourt.operators.frames import max_value, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.running import running_sum, with_running_totals
from forecourt.sources.scratch import materialize

# Half-life of a dealer's vote for a model, measured from its last sale of that model.
HALF_LIFE_DAYS = 270
# Minimum vote weight, also used when there is no valid sale date.
DECAYED_VOTE_WEIGHT = 0.001
# Smoothing prior: add this many models to each dealer's history, in the market-wide mix.
PRIOR_MODELS = 4.0


def recommend_models(sales: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each dealer's ``top_k`` models sold only by others, ranked by ``model_rank``."""
    dealer_models = materialize(
        sales.filter(
            all_not_null(["dealer_id", "model_id"]) & (F.col("units_sold") > 0)
        )
        .groupBy("dealer_id", "model_id")
        .agg(F.max(F.unix_date(calendar_date())).alias("last_day"))
    )
    model_ranks = _rank_models(dealer_models)
    sold_ranks = lookup_join(dealer_models, model_ranks, "model_id", "inner")

    category_candidates = (
        sold_ranks.groupBy("dealer_id", "category")
        .agg(F.count("*").alias("interest"), _top_unsold_ranks("category_rank", top_k))
        .withColumn("category_rank", F.explode("category_rank"))
    )
    market_candidates = (
        sold_ranks.groupBy("dealer_id")
        .agg(
            F.collect_set("category").alias("categories"),
            _top_unsold_ranks("market_rank", top_k),
        )
        .withColumn("market_rank", F.explode("market_rank"))
    )
    is_new_category = ~F.array_contains("categories", F.col("category"))
    candidates = union_all(
        [
            lookup_join(
                category_candidates, model_ranks, ["category", "category_rank"], "inner"
            ),
            lookup_join(market_candidates, model_ranks, "market_rank", "inner").filter(
                is_new_category
            ),
        ]
    )

    affinity = F.coalesce("interest", F.lit(0))
    score = affinity * F.col("category_share") + PRIOR_MODELS * F.col("market_share")
    rank_window = Window.partitionBy("dealer_id").orderBy(score.desc(), "model_id")
    return candidates.select(
        "dealer_id", F.row_number().over(rank_window).alias("model_rank"), "model_id"
    ).filter(F.col("model_rank") <= top_k)


def _top_unsold_ranks(rank_col: str, top_k: int) -> Column:
    """Return the ranks of the ``top_k`` best models that a dealer has not sold.

    Each sold model excludes at most one rank, which bounds the range to search.
    """
    candidate_ranks = F.sequence(F.lit(1), F.count(rank_col) + top_k)
    return F.slice(
        F.array_except(candidate_ranks, F.collect_list(rank_col)), 1, top_k
    ).alias(rank_col)


def _rank_models(dealer_models: DataFrame) -> DataFrame:
    """Compute each model's vote share and rank, both within its category and market-wide."""
    age_days = (max_value(dealer_models, "last_day") or 0) - F.col("last_day")
    vote_weight = F.greatest(
        F.pow(0.5, age_days / HALF_LIFE_DAYS), F.lit(DECAYED_VOTE_WEIGHT)
    )
    # Sum as fixed-point integers so the result is order-independent and ties stay exact.
    votes = F.sum(F.rint(vote_weight * 1e6).cast("bigint")).alias("votes")
    sort_cols = [F.desc("votes"), F.col("model_id")]
    ranked_df, grand_totals = with_running_totals(
        dealer_models.groupBy("model_id").agg(votes),
        sort_cols,
        models_ahead=running_sum(F.lit(1)),
        votes_ahead=running_sum("votes"),
    )
    category_window = Window.partitionBy("category")
    return materialize(
        ranked_df.withColumn("category", model_category()).select(
            "category",
            "model_id",
            (F.col("models_ahead") + 1).alias("market_rank"),
            F.try_divide("votes", F.lit(grand_totals["votes_ahead"])).alias(
                "market_share"
            ),
            F.row_number()
            .over(category_window.orderBy(*sort_cols))
            .cast("bigint")
            .alias("category_rank"),
            (F.col("votes") / F.sum("votes").over(category_window)).alias(
                "category_share"
            ),
        )
    )
