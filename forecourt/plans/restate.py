"""Propagate late-arriving, corrected and deleted sales through all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.audits.bronze import find_drifted_dates
from forecourt.functions.dates import is_at_or_below_watermark
from forecourt.operators.dimensions import (
    build_initial_dimension,
    latest_members,
    overwrite_attributes,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import get_max_keys
from forecourt.plans.bronze import resync
from forecourt.plans.by_date import filter_by_dates, replace_dates
from forecourt.plans.facts import refresh_fact_dates
from forecourt.plans.ingest import read_watermark
from forecourt.plans.silver import bronze_to_silver
from forecourt.schemas import DIMENSIONS, ADDITIVE_MEASURES, ID_COLUMNS, Dimension
from forecourt.session import run_concurrently
from forecourt.sources.sales import SaleSource
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table
from forecourt.warehouse import Warehouse


@scratch_scope()
def restate(warehouse: Warehouse, source: SaleSource) -> None:
    """Reconcile bronze, silver and facts to exactly one row per source sale up to the watermark.

    Each layer is compared with its upstream layer using per-date checksums, and only the monthly
    partitions that differ are rewritten. The job is therefore idempotent and needs no checkpoint:
    after an interruption, a rerun detects the remaining differences. Existing surrogate keys and
    the watermark are preserved.
    """
    resync(source, warehouse.bronze, warehouse.watermark)
    watermark = read_watermark(warehouse.watermark)
    bronze_df = warehouse.bronze.read()
    dates_df = materialize(
        find_drifted_dates(bronze_df, warehouse.silver.read(), watermark)
    )
    replace_dates(
        warehouse.silver,
        dates_df,
        bronze_to_silver(filter_by_dates(bronze_df, dates_df)),
        "restate",
    )

    silver_df = warehouse.silver.read()
    max_keys = get_max_keys(warehouse.read_dimensions(), warehouse.fact.read())

    def restate_dimension(dimension: Dimension) -> None:
        table = warehouse.dimensions[dimension]
        _restate_members(silver_df, watermark, dimension, table, max_keys[dimension])

    run_concurrently(warehouse.spark, restate_dimension, DIMENSIONS)

    star = warehouse.read_star()
    published_df = star.facts_by(ID_COLUMNS, keep_unlabelled=True)
    dates_df = materialize(
        find_drifted_dates(
            silver_df, published_df, watermark, [*ID_COLUMNS, *ADDITIVE_MEASURES]
        )
    )
    refresh_fact_dates(
        filter_by_dates(silver_df, dates_df), star.dimensions, warehouse.fact, dates_df
    )


def _restate_members(
    silver_df: DataFrame,
    watermark: str | None,
    dimension: Dimension,
    table: Table,
    max_key: int,
) -> None:
    """Upsert members: insert missing ids up to the watermark and apply each id's latest attribute."""
    existing_df = table.read()
    restated_df = silver_df.filter(
        is_at_or_below_watermark(watermark) & F.isnotnull(dimension.id)
    )
    candidates_df = build_initial_dimension(
        restated_df, dimension, max_key, one_per_id=True
    )
    new_members_df = candidates_df.join(existing_df, dimension.id, "anti")
    members_df = existing_df.unionByName(new_members_df)
    if dimension.attribute:
        latest_df = materialize(latest_members(silver_df, dimension))
        members_df = overwrite_attributes(
            materialize(members_df), {dimension: latest_df}
        )
    members_df = materialize(members_df)
    if not lookup_join(
        members_df, existing_df, existing_df.columns, "anti", null_safe=True
    ).isEmpty():
        table.replace(members_df, "restate")
