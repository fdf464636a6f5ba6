"""Queries that audit and repair the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.audits.bronze import audit_slices, find_missing_rows
from forecourt.plans.bronze import repair_retries, resync
from forecourt.plans.by_date import compact, read_with_period
from forecourt.plans.ingest import load_timestamp
from forecourt.queries.dataset import BRONZE, SOURCE, WATERMARK, Dataset
from forecourt.schemas import ADDITIVE_MEASURES, SALE_COLUMNS


def bronze_slice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze slice's date range, overlap with earlier slices and completion status."""
    dataset = Dataset(spark, folder)
    return audit_slices(dataset.read(BRONZE), dataset.watermark())


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows missed by watermark-based ingestion, with the cause for each."""
    dataset = Dataset(spark, folder)
    return find_missing_rows(
        dataset.read(SOURCE), dataset.read(BRONZE), dataset.watermark()
    )


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact bronze and return the totals for each monthly partition."""
    bronze = Dataset(spark, folder).sandbox(BRONZE).bronze
    compact(bronze)
    return (
        read_with_period(bronze)
        .groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("slice_count"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
    )


def bronze_retry_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze after removing duplicates created by retried runs."""
    bronze = Dataset(spark, folder).sandbox(BRONZE).bronze
    repair_retries(bronze)
    return bronze.read()


def bronze_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Reload dates that drifted from the source and return bronze with reloaded rows flagged."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(BRONZE, WATERMARK)
    loaded_at = resync(dataset.sale_source(), warehouse.bronze, warehouse.watermark)
    is_recopied = F.col("loaded_at") == load_timestamp(loaded_at)
    return warehouse.bronze.read().select(
        *SALE_COLUMNS, is_recopied.alias("is_recopied")
    )
