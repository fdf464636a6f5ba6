"""Segment dealers by the mix of model categories they sell.

Uses k-means initialised by grouping dealers on their top category, an initialisation that
``pyspark.ml`` does not support. No iteration increases the cost, so the result is never worse than
that grouping, and it does not depend on a random seed. Profiles and centroids remain DataFrames
with one row per category; each iteration collects only a few values per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.sales import model_category
from forecourt.functions.values import all_not_null, nested_literal, sum_or_zero
from forecourt.operators.joins import lookup_join
from forecourt.schemas import STRING
from forecourt.sources.scratch import materialize

# Fixed-point resolution for summing distance terms, so that summation order cannot put dealers
# with identical profiles in different segments.
_STEP = 2.0**-50
_MIN_GAIN = 1e-9


def segment_dealers(
    sales: DataFrame, num_segments: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Return each dealer's units sold, top category and ``segment``.

    Iterates until the fraction of dealers that would be reassigned is at most ``tolerance``.
    Every iteration lowers the cost, so convergence is guaranteed.
    """
    category_units = materialize(
        sales.filter(
            all_not_null(["dealer_id", "model_id"]) & (F.col("units_sold") > 0)
        )
        .groupBy("dealer_id", model_category().alias("category"))
        .agg(F.sum("units_sold").alias("units"))
    )
    dealers = _segment_by_top_category(category_units, num_segments)
    share = (F.col("units") / F.col("units_sold")).alias("share")
    profiles = materialize(
        lookup_join(category_units, dealers, "dealer_id").select(
            "dealer_id", "category", share
        )
    )

    while sizes := dict(dealers.groupBy("segment").count().collect()):
        assignments = materialize(_with_nearest_segment(dealers, profiles, sizes))
        if assignments.filter("nearest <> segment").count() <= tolerance * sum(
            sizes.values()
        ):
            break
        dealers = assignments.drop("segment").withColumnRenamed("nearest", "segment")
    return dealers


def _segment_by_top_category(category_units: DataFrame, num_segments: int) -> DataFrame:
    """Assign one segment to each of the most common top categories, and one to all the rest."""
    top_category = F.min(F.struct(-F.col("units"), "category")).category.alias(
        "leading_category"
    )
    dealers = materialize(
        category_units.groupBy("dealer_id").agg(
            F.sum("units").alias("units_sold"), top_category
        )
    )
    dealer_counts = dealers.groupBy("leading_category").count()
    top_rows = dealer_counts.orderBy(F.desc("count"), "leading_category").take(
        num_segments - 1
    )
    category_names = nested_literal(
        [row.leading_category for row in top_rows], ArrayType(STRING)
    )
    return dealers.withColumn(
        "segment",
        F.array_position(category_names, F.col("leading_category")).cast("int"),
    )


def _with_nearest_segment(
    dealers: DataFrame, profiles: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Add ``nearest``, the segment with the closest centroid. Near-ties keep the current one."""
    segment, share = F.col("segment"), F.col("share")
    centroid_cols = {segment_id: F.col(f"mean_{segment_id}") for segment_id in sizes}
    mean_shares = (
        sum_or_zero(F.when(segment == segment_id, share)) / size
        for segment_id, size in sizes.items()
    )
    centroids = materialize(
        profiles.join(dealers, "dealer_id")
        .groupBy("category")
        .agg(
            *(
                col.alias(f"mean_{segment_id}")
                for segment_id, col in zip(sizes, mean_shares, strict=True)
            )
        )
    )
    squared_norms = centroids.agg(
        *(F.sum(col * col) for col in centroid_cols.values())
    ).first()

    def build_candidate(segment_id: int, squared_norm: float) -> Column:
        # Omit the dealer's own squared norm, since it is the same for every segment.
        distance = squared_norm - 2 * _STEP * F.col(f"product_{segment_id}")
        margin = F.when(segment == segment_id, _MIN_GAIN).otherwise(0.0)
        return F.struct(
            (distance - margin).alias("distance"), F.lit(segment_id).alias("segment")
        )

    dot_products = (
        lookup_join(profiles, centroids, "category")
        .groupBy("dealer_id")
        .agg(
            *(
                F.sum(F.floor(share * col / _STEP)).alias(f"product_{n}")
                for n, col in centroid_cols.items()
            )
        )
    )
    nearest = F.array_min(F.array(*map(build_candidate, sizes, squared_norms))).segment
    return dealers.join(dot_products, "dealer_id").select(
        *dealers.columns, nearest.alias("nearest")
    )
