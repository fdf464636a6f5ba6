"""Queries for the bronze-to-silver transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark
from forecourt.operators.frames import union_all
from forecourt.plans.load import run_load
from forecourt.plans.silver import build_silver, clean_silver, refresh_silver
from forecourt.plans.summaries import refresh_monthly_sales
from forecourt.queries.dataset import BRONZE, SOURCE, WATERMARK, Dataset
from forecourt.schemas import INT, SILVER
from forecourt.sources.catalog import select_by_path
from forecourt.sources.scratch import materialize

_YEARLY_CATEGORY_TOTALS = """
SELECT :moment AS moment, sale_year, model_category, count(*) AS row_count,
       CAST(sum(CAST(revenue AS DECIMAL(28, 0))) AS BIGINT) AS revenue,
       sum(units_sold) AS units_sold, max(revenue_per_unit) AS max_revenue_per_unit
FROM IDENTIFIER(:name) GROUP BY sale_year, model_category"""


def silver_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Preview a few rows in the silver schema, without writing."""
    return Dataset(spark, folder).silver().select(*SILVER.names).limit(rows)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from all of bronze and read it back by path."""
    data = Dataset(spark, folder)
    silver = data.sandbox().silver
    build_silver(data.read(BRONZE), silver)
    return select_by_path(spark, silver.location())


def silver_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    """Query silver by catalog name for totals per year and category, before and after a load."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox(BRONZE, WATERMARK)

    def query_totals(label: str) -> DataFrame:
        return spark.sql(
            _YEARLY_CATEGORY_TOTALS, {"moment": label, "name": warehouse.silver.name}
        )

    build_silver(warehouse.bronze.read(), warehouse.silver)
    totals_before = materialize(query_totals("before"))
    run_load(warehouse, data.sale_source(), until="silver", keep_leftovers=True)
    return totals_before.union(query_totals("after"))


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bronze sales and return both valid and quarantined rows, with reject reasons."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox()
    clean_silver(data.read(BRONZE), warehouse.clean_silver, warehouse.rejected_sales)
    return union_all(
        [warehouse.clean_silver.read_by_name(), warehouse.rejected_sales.read()]
    )


def silver_slice_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh month-partitioned silver from the source and flag refreshed rows."""
    data = Dataset(spark, folder)
    silver = data.sandbox().silver
    build_silver(data.read(BRONZE), silver)
    refresh_silver(
        data.read(SOURCE).filter(is_above_watermark(data.watermark())), silver
    )
    is_refreshed = F.col("refreshed_in").isNotNull().alias("is_refreshed")
    return silver.read(refreshed_in=INT).select(*SILVER.names, is_refreshed)


def monthly_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh monthly category totals, recomputing only months changed by an incremental batch."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox()
    silver = warehouse.silver
    summary = warehouse.monthly_sales
    build_silver(data.read(BRONZE), silver)
    refresh_monthly_sales(silver, summary)

    refresh_silver(
        data.read(SOURCE).filter(is_above_watermark(data.watermark())), silver
    )
    refresh_monthly_sales(silver, summary)
    return summary.read_by_name()
