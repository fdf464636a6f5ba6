"""Reports that read silver sales directly, bypassing the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sales import has_valid_price
from forecourt.operators.joins import lookup_join
from forecourt.operators.medians import exact_medians
from forecourt.schemas import ID_COLUMNS, MEASURES

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def branch_years(silver: DataFrame) -> DataFrame:
    """Sum revenue per unit and count sales by year and branch name, each year's highest sum first."""
    return (
        silver.groupBy("sale_year", "branch_name")
        .agg(
            F.sum("revenue_per_unit").alias("total_unit"),
            F.count("*").alias("row_count"),
        )
        .orderBy(F.asc_nulls_first("sale_year"), F.desc_nulls_last("total_unit"))
    )


def price_outliers(
    silver: DataFrame, factor: float = 3, min_rows: int = 3
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their model's exact median."""
    priced_sales = silver.filter(has_valid_price()).select(*ID_COLUMNS, *MEASURES)
    medians = (
        exact_medians(priced_sales, "model_id", "revenue_per_unit")
        .filter(F.col("row_count") >= min_rows)
        .select("model_id", F.col("median").alias("model_median"))
    )
    price = F.col("revenue_per_unit")
    median = F.col("model_median")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged_sales = lookup_join(priced_sales, medians, "model_id", "inner").withColumn(
        "direction", direction
    )
    return flagged_sales.filter(F.col("direction").isNotNull())


def price_bands(silver: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate p10, p50 and p90 unit prices per model category and year.

    Each quantile is an observed price, with a relative rank error of at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "revenue_per_unit", list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        silver.filter(has_valid_price())
        .groupBy("model_category", "sale_year")
        .agg(
            F.count("*").alias("sale_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )
