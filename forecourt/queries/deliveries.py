"""Queries that validate delivered CSV files and load them into the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.audits.deliveries import audit_deliveries
from forecourt.operators.deliveries import validate_lines, failed_files
from forecourt.operators.frames import union_all
from forecourt.plans.deliveries import (
    load_good_lines,
    load_new_records,
    load_whole_files,
)
from forecourt.queries.dataset import DELIVERIES, SOURCE, Dataset
from forecourt.schemas import BIGINT, SALE_COLUMNS, STRING


def source_prep_load(
    spark: SparkSession,
    folder: str,
    file_name: str | None = None,
    table_name: str = "car_sales",
) -> DataFrame:
    """Load one or all delivered files, all-or-nothing per file, and return the source table."""
    dataset = Dataset(spark, folder)
    lines_df = dataset.read(DELIVERIES)
    if file_name is not None:
        lines_df = lines_df.filter(F.col("file_name") == file_name)
    warehouse = dataset.sandbox()
    source = warehouse.source_table(table_name).adopt(dataset.path(SOURCE))
    load_whole_files(lines_df, source, warehouse.failed_files)
    return source.read()


def csv_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files a whole-file load would reject, each with its first validation error."""
    return failed_files(validate_lines(Dataset(spark, folder).read(DELIVERIES)))


def csv_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered data line, either parsed as a typed sale or with its reject reason."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    source = warehouse.source_table()
    quarantine = warehouse.rejected_lines
    load_good_lines(dataset.read(DELIVERIES), source, quarantine)
    lines_df = union_all(
        [source.read(file_name=STRING, line_no=BIGINT), quarantine.read()]
    )
    return lines_df.select("file_name", "line_no", "reject_reason", *SALE_COLUMNS)


def source_load_once(spark: SparkSession, folder: str) -> DataFrame:
    """Append delivered records missing from the source and return them with their file names."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    source = warehouse.source_table().adopt(dataset.path(SOURCE))
    load_new_records(dataset.read(DELIVERIES), source, warehouse.rejected_lines)
    return source.read_paths(source.version().paths[-1:], file_name=STRING)


def csv_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered file's line count, header errors and the file it duplicates, if any."""
    return audit_deliveries(Dataset(spark, folder).read(DELIVERIES))
