"""Queries that publish, validate, repair and denormalize the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.star import (
    describe_tables,
    check_referential_integrity,
    reconcile_layers,
)
from forecourt.plans.rekey import assign_unknown_members, collapse_repeated_members
from forecourt.plans.star import build_wide, publish_star, refresh_star, rename_in_wide
from forecourt.queries.dataset import BRONZE, FACT, SOURCE, Dataset, stored
from forecourt.schemas import BOOLEAN, DIMENSIONS, FACT_KEYS, SALE_DATE
from forecourt.sources.scratch import get_shared_folder
from forecourt.warehouse import Warehouse


def catalog_setup(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the stored star schema to the ``gold`` namespace and return its column metadata.

    Tables are written under ``root``, which defaults to a fixed path in the scratch folder. Unlike
    the other queries, this one uses the non-sandboxed namespaces and rejects table names that
    belong to another owner.
    """
    warehouse = Warehouse(
        spark, root or f"{get_shared_folder(spark)}/forecourt/warehouse"
    )
    publish_star(Dataset(spark, folder).star(), warehouse)
    tables = [*warehouse.dimensions.values(), warehouse.fact]
    return describe_tables(spark, [table.name for table in tables])


def star_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema without double-counting sales and return the denormalized facts."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox()
    refresh_star(data.silver(), warehouse)
    return warehouse.read_star().wide().drop(*FACT_KEYS)


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count integrity violations per dimension in the stored star schema."""
    return check_referential_integrity(Dataset(spark, folder).star())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and revenue per date across the source, bronze and fact tables."""
    data = Dataset(spark, folder)
    return reconcile_layers(*map(data.read, (SOURCE, BRONZE, FACT, stored(SALE_DATE))))


def dimension_dedupe_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate branches and dealers with multiple surrogate keys and return the fact table."""
    warehouse = Dataset(spark, folder).sandbox(FACT, *DIMENSIONS)
    collapse_repeated_members(warehouse)
    return warehouse.fact.read(is_rekeyed=BOOLEAN)


def fact_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Map null and orphaned foreign keys to an unknown member and return the fact table."""
    warehouse = Dataset(spark, folder).sandbox(FACT, *DIMENSIONS)
    assign_unknown_members(warehouse)
    return warehouse.fact.read(is_rekeyed=BOOLEAN)


def one_big_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table by joining stored facts to all four dimensions' IDs and attributes."""
    data = Dataset(spark, folder)
    wide_table = data.sandbox().wide
    build_wide(data.star(), wide_table)
    return wide_table.read_by_name()


def one_big_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table updated with the latest branch and dealer names from bronze."""
    data = Dataset(spark, folder)
    wide_table = data.sandbox().wide
    build_wide(data.star(), wide_table)
    rename_in_wide(data.read(BRONZE), wide_table)
    return wide_table.read(is_updated=BOOLEAN).drop(*FACT_KEYS)
