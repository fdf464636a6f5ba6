"""Repair jobs that remap fact foreign keys and flag changes in the ``is_rekeyed`` audit column.

Each job publishes its tables in an order that preserves referential integrity, so it is safe to
rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.values import any_of
from forecourt.operators.dimensions import with_surviving_key
from forecourt.operators.facts import with_dimension_attributes
from forecourt.operators.frames import create_local_df
from forecourt.operators.keys import get_max_key
from forecourt.operators.sizes import materialize_if_large
from forecourt.plans.by_date import partition_facts_by_month
from forecourt.schemas import FACT, RENAMABLE_DIMENSIONS, SALE_DATE, Dimension
from forecourt.session import run_concurrently
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table
from forecourt.warehouse import Warehouse


@scratch_scope()
def collapse_repeated_members(warehouse: Warehouse) -> None:
    """Deduplicate branches and dealers, keeping the lowest key per id and remapping facts to it."""
    tables = warehouse.dimensions
    fact = warehouse.fact
    dimension_dfs = {
        d: with_surviving_key(tables[d].read(), d) for d in RENAMABLE_DIMENSIONS
    }
    surviving_key = F.col("surviving_key")

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        duplicates_df = dimension_dfs[dimension].filter(
            surviving_key != F.col(dimension.key)
        )
        new_key = surviving_key.alias(f"new_{dimension.key}")
        return materialize_if_large(duplicates_df.select(dimension.key, new_key))

    def deduplicate_dimension(dimension: Dimension) -> None:
        deduplicated_df = dimension_dfs[dimension].filter(
            surviving_key == F.col(dimension.key)
        )
        tables[dimension].replace(deduplicated_df.drop("surviving_key"), "collapse")

    facts_df = with_dimension_attributes(
        fact.read(), {d: build_key_mapping(d) for d in dimension_dfs}
    )
    _publish_rekeyed(
        facts_df,
        {d.key: F.coalesce(f"new_{d.key}", d.key) for d in dimension_dfs},
        warehouse,
    )
    run_concurrently(warehouse.spark, deduplicate_dimension, dimension_dfs)


def assign_unknown_members(warehouse: Warehouse) -> None:
    """Remap null or orphaned fact foreign keys to the dimension's unknown member.

    This stops reports that use inner joins from dropping those facts' revenue. The unknown member
    is the null-id row with the lowest key; one is inserted if the dimension has none.
    """
    tables = warehouse.dimensions
    fact = warehouse.fact
    unknown_keys = run_concurrently(
        warehouse.spark, lambda d: _ensure_unknown_member(d, tables[d], fact), tables
    )
    stored_keys = {
        d: table.read().select(d.key, F.col(d.key).alias(f"stored_{d.key}"))
        for d, table in tables.items()
    }
    new_keys = {
        d.key: F.coalesce(f"stored_{d.key}", F.lit(key))
        for d, key in unknown_keys.items()
    }
    _publish_rekeyed(
        with_dimension_attributes(fact.read(), stored_keys), new_keys, warehouse
    )


def _ensure_unknown_member(dimension: Dimension, table: Table, fact: Table) -> int:
    members_df = table.read()
    (key,) = members_df.filter(F.isnull(dimension.id)).agg(F.min(dimension.key)).first()
    if key is None:
        key = get_max_key(dimension.key, members_df, fact.read()) + 1
        null_values = [None] * len(dimension.member_columns)
        unknown_member_df = create_local_df(
            table.spark, [[key, *null_values]], dimension.schema
        )
        table.replace(members_df.unionByName(unknown_member_df), "add unknown member")
    return key


def _publish_rekeyed(
    facts_df: DataFrame, new_keys: Mapping[str, Column], warehouse: Warehouse
) -> None:
    fact = partition_facts_by_month(
        warehouse.fact, warehouse.dimensions[SALE_DATE].read()
    )
    is_rekeyed = any_of(
        ~new_key.eqNullSafe(F.col(name)) for name, new_key in new_keys.items()
    )
    rekeyed_df = facts_df.withColumn("is_rekeyed", is_rekeyed).withColumns(new_keys)
    fact.replace(rekeyed_df.select(*FACT.names, "is_rekeyed"), "rekey")
