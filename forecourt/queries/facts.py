"""Queries that create, merge and inspect the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.star import find_merge_conflicts
from forecourt.operators.frames import union_all
from forecourt.plans.facts import diff_versions, load_facts, sync_fact_grain
from forecourt.queries.dataset import BRONZE, FACT, Dataset
from forecourt.schemas import DIMENSIONS, STRING
from forecourt.warehouse import Warehouse


def fact_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new fact table from bronze sales and the stored dimensions' surrogate keys."""
    return _load_bronze(Dataset(spark, folder)).fact.read_by_name()


def fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bronze into the stored fact table and return each row with its merge outcome."""
    return _load_bronze(Dataset(spark, folder), FACT).fact.read(outcome=STRING)


def fact_merge_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bronze and return the rows quarantined as conflicting updates to a stored fact."""
    return _load_bronze(Dataset(spark, folder), FACT).fact_conflicts.read()


def fact_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the fact table versions before and after merging bronze."""
    return diff_versions(
        _load_bronze(Dataset(spark, folder), FACT).fact, before=0, after=1
    )


def fact_merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge keys where multiple bronze sales match the same stored fact, without writing."""
    data = Dataset(spark, folder)
    return find_merge_conflicts(data.read(BRONZE), data.star())


def fact_grain_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the fact table to one summed row per composite key; return it with the deleted keys."""
    data = Dataset(spark, folder)
    warehouse = data.sandbox(FACT)
    tables = (warehouse.fact, warehouse.fact_deletions)
    sync_fact_grain(data.read(BRONZE), data.dimensions(), *tables)
    return union_all(table.read(outcome=STRING) for table in tables)


def _load_bronze(data: Dataset, *stored_tables: str) -> Warehouse:
    warehouse = data.sandbox(*DIMENSIONS, *stored_tables)
    dimensions = warehouse.read_dimensions()
    load_facts(data.silver(), dimensions, warehouse.fact, warehouse.fact_conflicts)
    return warehouse
