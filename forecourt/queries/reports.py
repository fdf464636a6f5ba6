"""Business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries.dataset import Dataset
from forecourt.reports import categories, cohorts, dealers, sales


def branch_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue per unit and count sales by year and branch name."""
    return sales.branch_years(Dataset(spark, folder).silver())


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with a unit price above three times or below a third of their model's median."""
    return sales.price_outliers(Dataset(spark, folder).silver())


def star_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and units by year, quarter and category, with subtotals and a grand total."""
    return categories.sales_rollup(Dataset(spark, folder).star())


def category_rolling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per category, with 7-day and 28-day rolling revenue."""
    return categories.rolling_sales(Dataset(spark, folder).star())


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each category's yearly revenue change to price, volume, new and dropped models."""
    return categories.price_volume_bridge(Dataset(spark, folder).star())


def dealer_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and year-to-date revenue per dealer, with MoM and YoY growth."""
    return dealers.monthly_growth(Dataset(spark, folder).star())


def top_models_per_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dealer's top three models by revenue."""
    return dealers.top_models(Dataset(spark, folder).star())


def category_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dealer's market share and rank by units sold, per model category and year."""
    return dealers.market_shares(Dataset(spark, folder).star())


def branch_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches by revenue and assign each an ABC class."""
    return dealers.branch_pareto(Dataset(spark, folder).star())


def branch_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly branch retention, with cohorts defined by the quarter of first sale."""
    return cohorts.branch_cohorts(Dataset(spark, folder).star())
