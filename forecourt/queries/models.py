"""Queries that fit statistical models to the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark, is_at_or_below_watermark
from forecourt.models.demand import backtest_demand
from forecourt.models.identity import resolve_dealer_groups
from forecourt.models.price_index import price_index
from forecourt.models.prices import fit_prices
from forecourt.models.recommendations import recommend_models
from forecourt.models.segments import segment_dealers
from forecourt.queries.dataset import SOURCE, Dataset
from forecourt.schemas import ID_COLUMNS


def dealer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve dealer IDs to business entities based on shared names."""
    return resolve_dealer_groups(Dataset(spark, folder).read(SOURCE))


def mix_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly price index from within-model comparisons to control for sales mix."""
    return price_index(Dataset(spark, folder).read(SOURCE))


def unit_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on sales at or below the watermark and predict revenue for sales above it."""
    data = Dataset(spark, folder)
    watermark = data.watermark()
    sales = (
        data.read(SOURCE)
        .filter(F.col("model_id").isNotNull() & (F.col("units_sold") > 0))
        .select(*ID_COLUMNS, "units_sold", "revenue")
    )
    return fit_prices(sales.filter(is_at_or_below_watermark(watermark))).predict(
        sales.filter(is_above_watermark(watermark))
    )


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each category's demand forecast against actual sales for the last six months."""
    return backtest_demand(Dataset(spark, folder).read(SOURCE))


def dealer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster dealers into six segments by their sales mix across model categories."""
    return segment_dealers(Dataset(spark, folder).read(SOURCE))


def dealer_model_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five additional car models per dealer, training on sales up to the watermark."""
    data = Dataset(spark, folder)
    return recommend_models(
        data.read(SOURCE).filter(is_at_or_below_watermark(data.watermark()))
    )
