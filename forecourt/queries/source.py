"""Data profiling queries for the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.source import profile_columns, date_ids, find_skewed_keys
from forecourt.operators.silver import to_silver
from forecourt.queries.dataset import SOURCE, Dataset
from forecourt.reports.activity import estimate_active_members, monthly_sketches
from forecourt.reports.sales import price_bands


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, empty and distinct counts and min/max values for each source column."""
    return profile_columns(Dataset(spark, folder).read(SOURCE))


def date_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each source date ID is a valid date and count rows with mismatched parts."""
    return date_ids(Dataset(spark, folder).read(SOURCE))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed branch, dealer, model and date IDs that appear in at least 1% of source rows."""
    return find_skewed_keys(Dataset(spark, folder).read(SOURCE))


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active members per month, per year and overall from stored monthly sketches."""
    data = Dataset(spark, folder)
    sketches = data.sandbox().activity_sketches
    sketches.replace(monthly_sketches(data.read(SOURCE)), "build")
    return estimate_active_members(sketches.read())


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of unit price per model category and year."""
    return price_bands(to_silver(Dataset(spark, folder).read(SOURCE)))
