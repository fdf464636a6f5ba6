"""Transformations from raw sales to the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import calendar_date
from forecourt.functions.sales import model_category, revenue_per_unit
from forecourt.functions.values import any_of
from forecourt.schemas import BRANCH, DEALER, MODEL, SALE_COLUMNS


def to_silver(sales: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``revenue_per_unit``. No row is changed or dropped."""
    return sales.withColumns(
        {"model_category": model_category(), "revenue_per_unit": revenue_per_unit()}
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales into silver rows with a ``copies`` count and a nullable ``reject_reason``.

    The reason is the first failed check, in the order ``missing_id``, ``bad_date``,
    ``bad_figures``. Negative amounts represent returns and are valid.
    """
    has_missing_id = any_of(
        F.coalesce(d.id, F.lit("")) == "" for d in (BRANCH, DEALER, MODEL)
    )
    reject_reason = (
        F.when(has_missing_id, "missing_id")
        .when(calendar_date().isNull(), "bad_date")
        .when(F.isnull("revenue_per_unit"), "bad_figures")
    )
    deduplicated_df = sales.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("copies"))
    return to_silver(deduplicated_df).withColumn("reject_reason", reject_reason)
