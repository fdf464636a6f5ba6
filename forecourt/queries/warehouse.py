"""End-to-end warehouse loads across all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark, is_at_or_below_watermark
from forecourt.functions.values import overflow_safe_sum
from forecourt.operators.as_of import with_versions_as_of
from forecourt.operators.frames import union_all
from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import aggregate_by_keys
from forecourt.operators.star import StarSchema
from forecourt.plans.load import (
    STAGES,
    run_load,
    run_load_from_files,
    run_slice_load,
    run_stage,
    stage_tables,
)
from forecourt.plans.restate import restate
from forecourt.plans.star import adopt_catalog_star
from forecourt.queries.dataset import (
    BRONZE,
    DELIVERIES,
    FACT,
    WATERMARK,
    Dataset,
    stored,
)
from forecourt.schemas import (
    BIGINT,
    DEALER,
    DIMENSIONS,
    FACT_KEYS,
    ADDITIVE_MEASURES,
    ID_COLUMNS,
    RENAMABLE_DIMENSIONS,
    Dimension,
)
from forecourt.sources.sales import DataFrameSource
from forecourt.warehouse import Warehouse

_STORED_STATE = (WATERMARK, BRONZE, *DIMENSIONS, FACT)


def warehouse_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source into an empty warehouse and return the denormalized facts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    run_load(warehouse, dataset.sale_source())
    return warehouse.read_star().wide().drop(*FACT_KEYS)


def warehouse_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered files into an empty warehouse and return fact counts and revenue per date."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    run_load_from_files(warehouse, dataset.read(DELIVERIES))
    return (
        warehouse.read_star()
        .facts_by(["date_id"])
        .groupBy("date_id")
        .agg(
            F.count("*").alias("fact_rows"),
            overflow_safe_sum("revenue").alias("revenue"),
        )
    )


def warehouse_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run an append-only load on the stored warehouse and return all facts with natural keys."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(*_STORED_STATE)
    run_load(warehouse, dataset.sale_source(), keep_leftovers=True)
    return warehouse.read_star().facts_by(ID_COLUMNS, keep_unlabelled=True)


def warehouse_slice_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load up to the watermark, then load only newer sales, and return the denormalized facts."""
    dataset = Dataset(spark, folder)
    source = dataset.sale_source()
    warehouse = dataset.sandbox()
    run_slice_load(
        warehouse, DataFrameSource(source.between(None, dataset.watermark()))
    )
    run_slice_load(warehouse, source)
    return warehouse.read_star().wide().drop(*FACT_KEYS)


def warehouse_restart(
    spark: SparkSession, folder: str, stop_after: str = DEALER.table
) -> DataFrame:
    """Stop a load after ``stop_after``, restart it and return each table's row count."""
    dataset = Dataset(spark, folder)
    source = dataset.sale_source()
    stopped = dataset.sandbox(*_STORED_STATE)
    run_load(stopped, source, until=stop_after)

    restarted = Warehouse(spark, stopped.root, stopped.prefix)
    run_load(restarted, source)
    return union_all(
        table.read().agg(
            F.lit(stage).alias("table_name"), F.count("*").alias("row_count")
        )
        for stage, table in stage_tables(restarted).items()
    )


def warehouse_single_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stages individually and return every table's row count and revenue after each."""
    warehouse = Dataset(spark, folder).sandbox(BRONZE, *DIMENSIONS, FACT)
    tables = stage_tables(warehouse)
    stages_by_version = {}
    for stage in STAGES[1:]:
        run_stage(
            Warehouse(spark, warehouse.root, warehouse.prefix), stage, incremental=True
        )
        for name in STAGES[1:]:
            stages_by_version.setdefault(
                (name, tables[name].version().number), []
            ).append(stage)

    def compute_totals(name: str, version: int, stages: list[str]) -> DataFrame:
        df = tables[name].read(version)
        revenue = (
            overflow_safe_sum("revenue")
            if "revenue" in df.columns
            else F.lit(None).cast(BIGINT)
        )
        return df.agg(F.count("*").alias("row_count"), revenue.alias("revenue")).select(
            F.explode(F.lit(stages)).alias("stage"),
            F.lit(name).alias("table_name"),
            "*",
        )

    return union_all(
        compute_totals(*table_version, stages)
        for table_version, stages in stages_by_version.items()
    )


def warehouse_wide_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table after a slice load, with current names and names as of each sale."""
    dataset = Dataset(spark, folder)
    source = dataset.sale_source()
    watermark = dataset.watermark()
    warehouse = dataset.sandbox(WATERMARK)
    warehouse.bronze.replace(
        dataset.read(BRONZE).filter(is_at_or_below_watermark(watermark)), "create"
    )
    for snapshot in (DataFrameSource(source.between(None, watermark)), source):
        run_slice_load(warehouse, snapshot, wide_and_history=True)

    histories, name_columns = {}, []
    for d in RENAMABLE_DIMENSIONS:
        histories[d] = (
            warehouse.history(d).read().select(*d.member_columns, "valid_from")
        )
        name_columns += [
            d.attribute,
            F.col(f"{d.name}_then")[d.attribute].alias(f"{d.attribute}_then"),
        ]
    return with_versions_as_of(warehouse.wide.read_by_name(), histories).select(
        *ID_COLUMNS,
        *name_columns,
        "model_category",
        *ADDITIVE_MEASURES,
        is_above_watermark(watermark).alias("is_new"),
    )


def warehouse_adopt_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze into an externally created star schema and return each member's fact count."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(BRONZE)
    warehouse.create_namespaces()
    dataset.register_star(warehouse.namespaces["gold"])
    adopt_catalog_star(warehouse)
    run_load(warehouse, source=None)
    star = warehouse.read_star()

    def summarize_members(d: Dimension) -> DataFrame:
        previous_keys = dataset.read(stored(d)).select(
            d.key, F.col(d.key).alias("previous_key")
        )
        fact_counts = star.facts.groupBy(d.key).count()
        return (
            star.dimensions[d]
            .join(previous_keys, d.key, "left")
            .join(fact_counts, d.key, "left")
            .select(
                F.lit(d.table).alias("table_name"),
                F.col(d.id).alias("member_id"),
                F.col(d.key).alias("surrogate_key"),
                "previous_key",
                F.coalesce("count", F.lit(0)).alias("fact_rows"),
            )
        )

    return union_all(map(summarize_members, DIMENSIONS))


def warehouse_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fact counts, revenue and units by natural keys before and after a restatement."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox(*_STORED_STATE)
    run_stage(warehouse, "silver")
    restate(warehouse, dataset.sale_source())

    def select_metrics(star: StarSchema, suffix: str) -> DataFrame:
        facts = star.facts_by(ID_COLUMNS, keep_unlabelled=True).withColumn(
            "facts", F.lit(1)
        )
        return facts.toDF(
            *ID_COLUMNS, f"revenue_{suffix}", f"units_{suffix}", f"facts_{suffix}"
        )

    metric_columns = [
        f"{metric}_{suffix}"
        for metric in ("facts", "revenue", "units")
        for suffix in ("before", "after")
    ]
    combined = union_all(
        [
            select_metrics(dataset.star(), "before"),
            select_metrics(warehouse.read_star(), "after"),
        ]
    )
    sums = (
        F.coalesce(overflow_safe_sum(name), F.lit(0)).alias(name)
        for name in metric_columns
    )
    return aggregate_by_keys(materialize_if_large(combined), ID_COLUMNS, *sums)
