"""Bronze-to-gold streaming jobs. Their results do not depend on arrival order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import calendar_date, week_start
from forecourt.functions.sales import model_category
from forecourt.functions.values import all_not_null
from forecourt.operators.dimensions import Dimensions, merge_newer_members
from forecourt.operators.facts import upsert_latest_facts, with_min_dimension_keys
from forecourt.operators.keys import get_max_key
from forecourt.operators.sizes import materialize_if_large
from forecourt.plans.by_date import partition_facts_by_month, find_folders_for_dates
from forecourt.schemas import (
    FACT_KEYS,
    ADDITIVE_MEASURES,
    ID_COLUMNS,
    PARKED_SALE,
    SALE_DATE,
    Dimension,
)
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import Table
from forecourt.streaming.runs import StreamRun


def upsert_members_continuously(
    bronze_df: DataFrame, dimension: Dimension, table: Table, run: StreamRun
) -> StreamingQuery:
    """Continuously upsert the branch or dealer dimension, inserting one row per new id.

    Each row stores the ``last_date_id`` its name came from, so a late-arriving sale never
    overwrites a newer name.
    """

    def upsert_batch(batch_df: DataFrame, target: Table) -> None:
        existing_df = target.read()
        max_key = get_max_key(dimension.key, existing_df)
        target.replace(
            merge_newer_members(existing_df, batch_df, dimension, max_key), "merge"
        )

    return run.each_batch(
        bronze_df.select(*dimension.member_columns, "date_id"), upsert_batch, table
    )


def upsert_facts_continuously(
    bronze_df: DataFrame,
    dimensions: Mapping[Dimension, Table],
    fact: Table,
    parked: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Continuously upsert facts, keeping only the latest delivery per combination of the four keys.

    Dimensions are re-read for each batch. Sales with a null or unknown id go to ``parked``.
    """

    def upsert_batch(batch_df: DataFrame, target: Table, parked_table: Table) -> None:
        current_dimensions = {
            dimension: table.read() for dimension, table in dimensions.items()
        }
        resolved_df, unresolved_df = _lookup_dimension_keys(
            batch_df, current_dimensions
        )
        # Write unresolved sales first: if dimension members are added before a replay, a sale ends
        # up in both tables instead of being lost.
        parked_table.append(unresolved_df, "park")
        _merge_deliveries(
            resolved_df, partition_facts_by_month(target, current_dimensions[SALE_DATE])
        )

    return run.each_batch(
        bronze_df.select(*PARKED_SALE.names), upsert_batch, fact, parked
    )


@scratch_scope()
def replay_parked(dimensions: Dimensions, fact: Table, parked: Table) -> None:
    """Merge parked sales whose ids now resolve. Run this only while the stream is stopped.

    Facts are written first and the merge is idempotent, so it is safe to rerun.
    """
    resolved_df, unresolved_df = _lookup_dimension_keys(parked.read(), dimensions)
    _merge_deliveries(
        resolved_df, partition_facts_by_month(fact, dimensions[SALE_DATE])
    )
    parked.replace(unresolved_df, "replay")


def aggregate_weekly_totals_continuously(
    bronze_df: DataFrame, totals: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain totals by sale week and model category, ignoring sales without a valid date.

    State is one row per week and category, so no watermark is needed and late data is not dropped.
    Spark keeps one state store per shuffle partition, so use a session with few shuffle partitions.
    """
    week = week_start(F.col("day")).alias("week_start")
    # Filter on the count rather than the day so that Spark does not parse each date id twice.
    weekly_totals_df = (
        bronze_df.withColumn("day", calendar_date())
        .groupBy(week, model_category().alias("model_category"))
        .agg(
            F.count("day").alias("sale_rows"),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
        .filter(F.col("sale_rows") > 0)
    )
    return run.each_batch(
        weekly_totals_df, lambda df, table: table.replace(df), totals, mode="complete"
    )


def _lookup_dimension_keys(
    sales_df: DataFrame, dimensions: Dimensions
) -> tuple[DataFrame, DataFrame]:
    """Split sales into resolved rows, with keys replacing all four ids, and unresolved rows."""
    is_resolved = all_not_null(FACT_KEYS)
    ids_if_unresolved = {name: F.when(~is_resolved, F.col(name)) for name in ID_COLUMNS}
    keyed_df = materialize(
        with_min_dimension_keys(sales_df, dimensions).withColumns(ids_if_unresolved)
    )
    return keyed_df.filter(is_resolved).drop(*ID_COLUMNS), keyed_df.filter(
        ~is_resolved
    ).drop(*FACT_KEYS)


def _merge_deliveries(updates_df: DataFrame, fact: Table) -> None:
    """Upsert ``updates_df``, rewriting only the monthly partitions that contain its dates."""
    folders = find_folders_for_dates(
        fact, materialize_if_large(updates_df.select(SALE_DATE.key).distinct())
    )
    fact.replace_folders(
        folders, upsert_latest_facts(fact.read_paths(folders), updates_df), "merge"
    )
