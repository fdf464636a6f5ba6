"""Jobs that build or publish the full star schema and its denormalized wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.audits.star import find_invalid_foreign_keys
from forecourt.operators.as_of import build_history_facts
from forecourt.operators.dimensions import (
    Dimensions,
    distinct_members,
    build_initial_dimension,
    latest_members,
    get_min_key_per_id,
    overwrite_attributes,
)
from forecourt.operators.facts import facts_of
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import get_max_key
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.star import StarSchema
from forecourt.plans.by_date import (
    partition_by_month,
    partition_facts_by_month,
    find_folders_for_dates,
)
from forecourt.plans.dimensions import resync_history
from forecourt.schemas import (
    DIMENSIONS,
    RENAMABLE_DIMENSIONS,
    SALE_DATE,
    WIDE,
    Dimension,
    conform_to_schema,
)
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table
from forecourt.warehouse import Warehouse


def publish_star(star: StarSchema, warehouse: Warehouse) -> None:
    """Write each table of ``star`` to its gold location and register it in the catalog.

    This can also import an externally built star schema, preserving its keys. All five tables are
    staged before any is published.
    """
    dates_df = conform_to_schema(star.dimensions[SALE_DATE], SALE_DATE.schema)
    dfs_by_table = {warehouse.dimensions[d]: df for d, df in star.dimensions.items()}
    dfs_by_table[partition_facts_by_month(warehouse.fact, dates_df)] = star.facts

    def stage_table(table: Table) -> list[str]:
        return table.stage(conform_to_schema(dfs_by_table[table], table.schema))

    for table, folders in run_concurrently(
        warehouse.spark, stage_table, dfs_by_table
    ).items():
        table.publish(folders, "publish")


def adopt_catalog_star(warehouse: Warehouse) -> None:
    """Adopt gold tables that another application registered in the warehouse's namespace.

    Their names, rows and keys are preserved, and subsequent loads merge into them.
    """
    for table in (*warehouse.dimensions.values(), warehouse.fact):
        table.adopt_catalog_entry()


def refresh_star(silver: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild all gold tables with one member per id (including null) and one fact row per sale.

    Tables are published only if every foreign key matches exactly one member. New keys start above
    the old ones, so a concurrent reader joining old facts to new dimensions gets no false matches.
    """
    tables = warehouse.dimensions

    def stage_dimension(dimension: Dimension) -> list[str]:
        table = tables[dimension]
        max_key = get_max_key(dimension.key, table.read()) if table.exists() else 0
        return table.stage(
            build_initial_dimension(silver, dimension, max_key, one_per_id=True)
        )

    staged_dimensions = run_concurrently(warehouse.spark, stage_dimension, DIMENSIONS)
    dimensions = {
        d: tables[d].read_paths(folders) for d, folders in staged_dimensions.items()
    }
    fact = partition_facts_by_month(warehouse.fact, dimensions[SALE_DATE])
    staged_facts = fact.stage(facts_of(silver, dimensions, null_safe=True))

    if violation := find_invalid_foreign_keys(
        StarSchema(fact.read_paths(staged_facts), dimensions)
    ).first():
        raise RuntimeError(f"the rebuilt star was not published because of {violation}")
    for dimension, folders in staged_dimensions.items():
        tables[dimension].publish(folders, "refresh")
    fact.publish(staged_facts, "refresh")


@scratch_scope()
def build_history_star(sales: DataFrame, warehouse: Warehouse) -> None:
    """Build SCD Type 2 branch and dealer histories from all sales, and facts keyed to each version.

    Late-arriving and corrected sales are included, and retained versions keep their keys.
    Reports on these facts show the names as of each sale date, regardless of later renames.
    """
    tables = {
        dimension: warehouse.history(dimension) for dimension in RENAMABLE_DIMENSIONS
    }
    run_concurrently(
        warehouse.spark, lambda d: resync_history(sales, d, tables[d]), tables
    )
    histories = {dimension: table.read() for dimension, table in tables.items()}
    warehouse.history_fact.replace(build_history_facts(sales, histories), "build")


def build_wide(star: StarSchema, wide: Table) -> None:
    """Overwrite the denormalized wide table, which serves reports without joins."""
    wide.replace(star.wide(), "build")


@scratch_scope()
def rename_in_wide(sales: DataFrame, wide: Table) -> None:
    """Update branch and dealer names in the wide table to their latest values in ``sales``.

    Changed rows are flagged in the ``is_updated`` audit column.
    """
    wide.replace(_apply_latest_names(wide.read(), _latest_names(sales)), "rename")


@scratch_scope()
def extend_wide(sales: DataFrame, dimensions: Dimensions, wide: Table) -> None:
    """Load a new slice of sales into the wide table and apply its name changes to existing rows.

    Only monthly partitions containing one of the slice's dates or a stale name are rewritten.
    """
    dates_df = materialize(sales.select("date_id").distinct())
    changed_names = _find_changed_names(sales, wide.read())
    stale_folders = wide.folders_holding(
        lambda rows: _apply_latest_names(rows, changed_names).filter("is_updated")
    )
    folders = {*find_folders_for_dates(wide, dates_df), *stale_folders}
    retained_df = _apply_latest_names(
        lookup_join(wide.read_paths(folders), dates_df, "date_id", "anti"),
        changed_names,
    )
    key_lookups = {
        dimension: get_min_key_per_id(df, dimension)
        for dimension, df in dimensions.items()
    }
    new_df = StarSchema(
        materialize(facts_of(sales, key_lookups, null_safe=True)), dimensions
    ).wide()
    partition_by_month(wide).replace_folders(
        sorted(folders), retained_df.drop("is_updated").union(new_df), "extend"
    )


def _latest_names(sales: DataFrame) -> Dimensions:
    def get_latest_names(dimension: Dimension) -> DataFrame:
        members_df = latest_members(sales, dimension)
        return materialize_if_large(members_df.select(*dimension.member_columns))

    return run_concurrently(sales.sparkSession, get_latest_names, RENAMABLE_DIMENSIONS)


def _apply_latest_names(rows: DataFrame, latest_names: Dimensions) -> DataFrame:
    names_struct = F.struct(*(dimension.attribute for dimension in latest_names))
    renamed_df = overwrite_attributes(
        rows.withColumn("old_names", names_struct), latest_names
    )
    return renamed_df.select(
        *rows.columns, (names_struct != F.col("old_names")).alias("is_updated")
    )


def _find_changed_names(sales: DataFrame, rows: DataFrame) -> Dimensions:
    """Return the latest names in ``sales`` for members that have a different name in any wide row.

    The result is usually small enough to broadcast, which avoids a shuffle when applying the names.
    """
    latest_names = _latest_names(sales)

    def find_changed_members(dimension: Dimension) -> DataFrame:
        members_df = materialize_if_large(distinct_members(rows, dimension))
        renamed_df = _apply_latest_names(
            members_df, {dimension: latest_names[dimension]}
        ).filter("is_updated")
        return materialize(distinct_members(renamed_df, dimension))

    return run_concurrently(sales.sparkSession, find_changed_members, latest_names)
