"""Queries that create, upsert and inspect the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.audits.members import preview_dimension_changes, find_name_conflicts
from forecourt.operators.frames import union_all
from forecourt.plans.dimensions import load_calendar, load_dimension
from forecourt.queries.dataset import BRONZE, SOURCE, Dataset, stored
from forecourt.schemas import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    MODEL,
    SALE_DATE,
    STRING,
    Dimension,
)
from forecourt.session import run_concurrently


def dimensions_initial_load(
    spark: SparkSession, folder: str, incremental: bool = False
) -> DataFrame:
    """Run the initial load of all four dimensions from bronze and return their combined rows."""
    data = Dataset(spark, folder)
    silver = data.silver()
    tables = data.sandbox().dimensions
    run_concurrently(
        spark, lambda d: load_dimension(silver, d, tables[d], incremental), DIMENSIONS
    )
    return union_all(
        _to_common_schema(table.read_by_name(), d) for d, table in tables.items()
    )


def dim_branch_upsert(
    spark: SparkSession, folder: str, incremental: bool = True
) -> DataFrame:
    """Upsert bronze into the branch dimension and return the result."""
    return upsert_dimension(Dataset(spark, folder), BRANCH, incremental)


def dim_dealer_upsert(
    spark: SparkSession, folder: str, incremental: bool = True
) -> DataFrame:
    """Upsert bronze into the dealer dimension and return the result."""
    return upsert_dimension(Dataset(spark, folder), DEALER, incremental)


def dim_model_upsert(
    spark: SparkSession, folder: str, incremental: bool = True
) -> DataFrame:
    """Upsert bronze into the model dimension and return the result."""
    return upsert_dimension(Dataset(spark, folder), MODEL, incremental)


def dim_date_upsert(
    spark: SparkSession, folder: str, incremental: bool = True
) -> DataFrame:
    """Upsert bronze into the date dimension and return the result."""
    return upsert_dimension(Dataset(spark, folder), SALE_DATE, incremental)


def upsert_dimension(
    data: Dataset, dimension: Dimension, incremental: bool
) -> DataFrame:
    """Upsert into the stored dimension if ``incremental``, otherwise build it from scratch.

    ``previous_key`` is null for newly inserted rows.
    """
    table = (data.sandbox(dimension) if incremental else data.sandbox()).dimensions[
        dimension
    ]
    key_offset = load_dimension(data.silver(), dimension, table, incremental)
    return table.read_by_name().select("*", previous_key(dimension, key_offset))


def previous_key(dimension: Dimension, key_offset: int) -> Column:
    """Return the surrogate key for existing rows, or null for new keys above ``key_offset``."""
    return F.when(F.col(dimension.key) <= key_offset, F.col(dimension.key)).alias(
        "previous_key"
    )


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored date dimension into a calendar with no missing dates."""
    data = Dataset(spark, folder)
    table = data.sandbox().calendar
    key_offset = load_calendar(data.read(SOURCE), data.read(stored(SALE_DATE)), table)
    return table.read_by_name().select("*", previous_key(SALE_DATE, key_offset))


def dimension_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each dimension member's change type for the next merge, without writing."""
    data = Dataset(spark, folder)
    return preview_dimension_changes(data.silver(), data.dimensions())


def member_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branch and dealer IDs that have multiple names in bronze."""
    return find_name_conflicts(Dataset(spark, folder).read(BRONZE))


def dimension_version_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return three table versions of the dealer dimension.

    These are the stored table, the result of merging bronze, and the result of then merging the
    source rows with a non-null ``date_id``.
    """
    data = Dataset(spark, folder)
    table = data.sandbox(DEALER).dimensions[DEALER]
    for sales in (data.read(BRONZE), data.read(SOURCE).filter(F.isnotnull("date_id"))):
        load_dimension(sales, DEALER, table, incremental=True)
    versions = union_all(
        table.read(version.number).select(
            F.lit(version.number).alias("table_version"), "*"
        )
        for version in table.history()
    )
    first_version = F.min("table_version").over(Window.partitionBy(DEALER.key))
    return versions.withColumn("first_version", first_version)


def _to_common_schema(members: DataFrame, dimension: Dimension) -> DataFrame:
    attribute = (
        F.col(dimension.attribute) if dimension.attribute else F.lit(None).cast(STRING)
    )
    return members.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.id).alias("member_id"),
        attribute.alias("member_attribute"),
        F.col(dimension.key).alias("surrogate_key"),
    )
