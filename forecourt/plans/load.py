"""Scheduled pipeline that loads the source through bronze and silver into the star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from forecourt.functions.dates import is_above_watermark
from forecourt.operators.keys import get_max_keys
from forecourt.operators.silver import to_silver
from forecourt.plans.by_date import partition_by_month, find_folders_above_watermark
from forecourt.plans.deliveries import load_whole_files
from forecourt.plans.dimensions import load_dimension, load_history, resync_history
from forecourt.plans.facts import load_facts, refresh_fact_dates, set_aside_undated
from forecourt.plans.ingest import ingest, read_watermark
from forecourt.plans.silver import build_silver, refresh_silver
from forecourt.plans.star import build_wide, extend_wide
from forecourt.schemas import DIMENSIONS, RENAMABLE_DIMENSIONS, SALE_DATE, Dimension
from forecourt.session import run_concurrently
from forecourt.sources.sales import DataFrameSource, SaleSource
from forecourt.sources.tables import Table
from forecourt.warehouse import Warehouse

JOB = "load"
SLICE_JOB = "slice load"
STAGES = (
    "bronze",
    "silver",
    *(dimension.table for dimension in DIMENSIONS),
    "fact_sales",
)


def stage_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Map each stage name to its target table."""
    tables = [
        warehouse.bronze,
        warehouse.silver,
        *warehouse.dimensions.values(),
        warehouse.fact,
    ]
    return dict(zip(STAGES, tables, strict=True))


def run_load(
    warehouse: Warehouse,
    source: SaleSource | None,
    until: str = STAGES[-1],
    keep_leftovers: bool = False,
    one_per_id: bool = False,
) -> None:
    """Ingest new sales, rebuild silver, merge the dimensions concurrently, then merge the facts.

    Each table commits the load number atomically with its new rows. If a load fails or stops after
    the ``until`` stage, the next call resumes it by skipping stages that already committed that
    number. Bronze tracks its progress with the watermark instead.

    If ``source`` is None, ingestion is skipped and the load starts from the existing bronze data.
    See ``ingest`` for ``keep_leftovers``. With ``one_per_id``, each id has one dimension member and
    joins are null-safe, which prevents double-counting revenue; see ``merge_members``.
    """
    load_number = _get_load_number(warehouse)
    tables = {
        stage: table.at_step(JOB, load_number)
        for stage, table in stage_tables(warehouse).items()
    }
    pending = [
        stage
        for stage in STAGES[: STAGES.index(until) + 1]
        if not tables[stage].step_is_done()
    ]

    if source and not tables["silver"].step_is_done():
        ingest(source, warehouse.bronze, warehouse.watermark, keep_leftovers)
    if "silver" in pending:
        build_silver(warehouse.bronze.read(), tables["silver"])
    silver_df = warehouse.silver.read()
    max_keys = _read_max_keys(warehouse, [d for d in DIMENSIONS if d.table in pending])

    def merge_dimension(d: Dimension) -> None:
        table = tables[d.table]
        load_dimension(
            silver_df,
            d,
            table,
            incremental=True,
            one_per_id=one_per_id,
            above=max_keys[d],
        )

    run_concurrently(warehouse.spark, merge_dimension, max_keys)
    if "fact_sales" in pending:
        dimensions = warehouse.read_dimensions()
        conflicts = warehouse.fact_conflicts
        load_facts(
            silver_df, dimensions, tables["fact_sales"], conflicts, null_safe=one_per_id
        )


def run_stage(
    warehouse: Warehouse, stage: str, incremental: bool = True, one_per_id: bool = False
) -> None:
    """Run one stage downstream of bronze from stored data, leaving other stages' tables unchanged.

    If ``incremental`` is False, a dimension stage refuses to modify an existing table.
    """
    if stage not in STAGES[1:]:
        raise ValueError(f"the stage must be one of {', '.join(STAGES[1:])}")
    silver, fact = warehouse.silver, warehouse.fact
    if stage == "silver":
        build_silver(warehouse.bronze.read(), silver)
    elif stage == "fact_sales":
        dimensions = warehouse.read_dimensions()
        conflicts = warehouse.fact_conflicts
        load_facts(silver.read(), dimensions, fact, conflicts, null_safe=one_per_id)
    else:
        (d,) = (dimension for dimension in DIMENSIONS if dimension.table == stage)
        load_dimension(
            silver.read(), d, warehouse.dimensions[d], incremental, fact, one_per_id
        )


def run_load_from_files(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Append delivered files to the warehouse's source table, then run a load from that table.

    The append is not idempotent, so use ``run_load`` to resume a load that was interrupted after
    that step.
    """
    source = warehouse.source_table()
    load_whole_files(lines_df, source, warehouse.failed_files)
    run_load(warehouse, DataFrameSource(source.read()))


def run_slice_load(
    warehouse: Warehouse, source: SaleSource, wide_and_history: bool = False
) -> None:
    """Run an incremental load whose cost scales with the new slice rather than the full history.

    Each table checkpoints the last watermark version it processed and reads only the bronze rows
    above that watermark. Each new id gets one dimension member and each sale one fact row. Sales
    are not shuffled for a merge, and old silver and fact partitions stay in place. Corrections to
    older rows are not picked up; use ``restate`` for those. With ``wide_and_history``, the slice is
    also loaded into the wide table and the branch and dealer name histories.

    The first slice load of an existing star schema reads all of bronze. It preserves all keys,
    overwrites the facts for the dates in bronze, and moves undated facts to ``undated_facts``.
    """
    ingest(source, warehouse.bronze, warehouse.watermark)
    spark = warehouse.spark
    watermark_version = warehouse.watermark.version().number

    @cache
    def read_sales_since(version: int) -> DataFrame:
        """Read new sales, pruning partitions once so that later scans skip the old ones."""
        watermark = read_watermark(warehouse.watermark, version)
        folders = find_folders_above_watermark(warehouse.bronze, watermark)
        return warehouse.bronze.read_paths(folders).filter(
            is_above_watermark(watermark)
        )

    def is_stale(table: Table) -> bool:
        return table.last_step(SLICE_JOB) < watermark_version

    def update_if_stale(table: Table, job: Callable[[DataFrame, Table], None]) -> None:
        if is_stale(table):
            job(
                read_sales_since(table.last_step(SLICE_JOB)),
                table.at_step(SLICE_JOB, watermark_version),
            )

    def merge_dimension(d: Dimension, sales: DataFrame, table: Table) -> None:
        load_dimension(
            to_silver(sales),
            d,
            table,
            incremental=True,
            one_per_id=True,
            above=max_keys[d],
        )

    update_if_stale(warehouse.silver, refresh_silver)
    tables = warehouse.dimensions
    max_keys = _read_max_keys(warehouse, [d for d in tables if is_stale(tables[d])])
    run_concurrently(
        spark,
        lambda d: update_if_stale(tables[d], partial(merge_dimension, d)),
        max_keys,
    )
    update_if_stale(warehouse.fact, partial(_update_facts, warehouse))
    if wide_and_history:
        jobs = {
            warehouse.history(d): partial(_update_history, d)
            for d in RENAMABLE_DIMENSIONS
        }
        jobs[warehouse.wide] = partial(_update_wide, warehouse)
        run_concurrently(spark, lambda table: update_if_stale(table, jobs[table]), jobs)


def _update_facts(warehouse: Warehouse, sales: DataFrame, fact: Table) -> None:
    dimensions = warehouse.read_dimensions()
    if fact.exists() and _is_first_slice(fact):
        set_aside_undated(
            warehouse.fact, dimensions[SALE_DATE], warehouse.undated_facts
        )
    refresh_fact_dates(sales, dimensions, fact, null_safe=True)


def _update_history(dimension: Dimension, sales: DataFrame, history: Table) -> None:
    job = (
        resync_history
        if history.exists() and _is_first_slice(history)
        else load_history
    )
    job(sales, dimension, history)


def _update_wide(warehouse: Warehouse, sales: DataFrame, wide: Table) -> None:
    if _is_first_slice(wide):
        build_wide(warehouse.read_star(), partition_by_month(wide))
    else:
        extend_wide(sales, warehouse.read_dimensions(), wide)


def _is_first_slice(table: Table) -> bool:
    return table.last_step(SLICE_JOB) < 0


def _read_max_keys(
    warehouse: Warehouse, dimensions: list[Dimension]
) -> dict[Dimension, int]:
    tables = {dimension: warehouse.dimensions[dimension] for dimension in dimensions}
    if not tables or not any(
        table.exists() for table in (*tables.values(), warehouse.fact)
    ):
        return dict.fromkeys(tables, 0)
    return get_max_keys(
        {d: table.read() for d, table in tables.items()}, warehouse.fact.read()
    )


def _get_load_number(warehouse: Warehouse) -> int:
    """Return the load number, which is the number of the silver version the load builds.

    A load is resumed if that version is still current and has not been merged into the fact table.
    """
    silver_version = warehouse.silver.version().number
    is_unfinished = (
        warehouse.fact.last_step(JOB)
        < warehouse.silver.last_step(JOB)
        == silver_version
    )
    return silver_version if is_unfinished else silver_version + 1
