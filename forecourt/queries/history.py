"""Queries for Type 2 slowly changing dimensions (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import is_above_watermark, is_at_or_below_watermark
from forecourt.operators.as_of import with_names_as_of
from forecourt.operators.history import build_name_versions
from forecourt.plans.dimensions import load_history, resync_history
from forecourt.plans.star import build_history_star
from forecourt.queries.dataset import BRONZE, SOURCE, Dataset
from forecourt.schemas import (
    BRANCH,
    BRANCH_OWNERSHIP,
    DEALER,
    ADDITIVE_MEASURES,
    ID_COLUMNS,
    STRING,
    Dimension,
)


def dealer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 dealer history, with a new version for each name change."""
    return _build_source_history(Dataset(spark, folder), DEALER)


def branch_ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 branch history, with a new version for each change of dealer."""
    return _build_source_history(Dataset(spark, folder), BRANCH_OWNERSHIP)


def branch_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build branch history from bronze, merge new source rows and return it with merge outcomes."""
    data = Dataset(spark, folder)
    watermark = data.watermark()
    table = data.sandbox().history(BRANCH)
    load_history(
        data.read(BRONZE).filter(is_at_or_below_watermark(watermark)), BRANCH, table
    )
    load_history(data.read(SOURCE).filter(is_above_watermark(watermark)), BRANCH, table)
    return table.read(outcome=STRING).drop("version_no", "is_current")


def branch_history_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Build branch history from bronze, then apply source corrections up to the watermark."""
    data = Dataset(spark, folder)
    watermark_filter = is_at_or_below_watermark(data.watermark())
    table = data.sandbox().history(BRANCH)
    load_history(data.read(BRONZE).filter(watermark_filter), BRANCH, table)
    resync_history(data.read(SOURCE).filter(watermark_filter), BRANCH, table)
    return table.read(outcome=STRING).drop("version_no", "is_current")


def sales_with_names_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each source sale to its point-in-time and current dealer names from bronze."""
    data = Dataset(spark, folder)
    sales = data.read(SOURCE).select(*ID_COLUMNS, *ADDITIVE_MEASURES)
    return with_names_as_of(
        sales, build_name_versions(data.read(BRONZE), DEALER), DEALER
    )


def fact_history_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return one fact per bronze sale, with branch and dealer version keys as of the sale date."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox()
    build_history_star(data.silver(), warehouse)
    return warehouse.history_fact.read_by_name()


def _build_source_history(data: Dataset, dimension: Dimension) -> DataFrame:
    table = data.sandbox().history(dimension)
    load_history(data.read(SOURCE), dimension, table)
    return table.read_by_name().select(
        dimension.id,
        "version_no",
        dimension.attribute,
        "valid_from",
        "valid_to",
        "is_current",
    )
