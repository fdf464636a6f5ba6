"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.keys import get_max_key
from forecourt.plans.dimensions import load_dimension
from forecourt.queries.dataset import BRONZE, DELIVERIES, FACT, Dataset, stored
from forecourt.queries.dimensions import previous_key
from forecourt.schemas import (
    DEALER,
    DIMENSIONS,
    SALE_COLUMNS,
    STREAMED_SILVER,
    STRING,
    Dimension,
)
from forecourt.session import run_concurrently
from forecourt.sources.files import escape_glob
from forecourt.streaming import gold, silver
from forecourt.streaming.deliveries import ingest_line_stream
from forecourt.streaming.runs import StreamRun
from forecourt.warehouse import Warehouse


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files as a stream and return the valid records."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    source = warehouse.source_table()
    quarantine = warehouse.rejected_lines
    run = StreamRun(warehouse.stream_checkpoint("deliveries"))
    ingest_line_stream(
        dataset.watch(DELIVERIES), source, quarantine, run
    ).awaitTermination()
    return source.read(file_name=STRING).select("file_name", *SALE_COLUMNS)


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Append the bronze stream to silver and return the resulting table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    target_path = f"{warehouse.root}/silver/streamed_sales"
    run = StreamRun(warehouse.stream_checkpoint("silver"))
    silver.append_silver_continuously(
        dataset.watch(BRONZE), target_path, run
    ).awaitTermination()
    return spark.read.schema(STREAMED_SILVER).parquet(escape_glob(target_path))


def stream_retry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the bronze stream and return the distinct sales."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    run = StreamRun(warehouse.stream_checkpoint("distinct_sales"))
    silver.deduplicate_sales_continuously(
        dataset.watch(BRONZE), warehouse.distinct_sales, run
    ).awaitTermination()
    return warehouse.distinct_sales.read()


def stream_dealer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bronze stream into the stored dealer dimension and return the result."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    table = warehouse.live_dimension(DEALER).adopt(dataset.path(stored(DEALER)))
    max_existing_key = get_max_key(DEALER.key, table.read())
    run = StreamRun(warehouse.stream_checkpoint("dealers"))
    gold.upsert_members_continuously(
        dataset.watch(BRONZE), DEALER, table, run
    ).awaitTermination()
    return table.read().select("*", previous_key(DEALER, max_existing_key))


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bronze stream into the stored fact table and return the result."""
    return _stream_facts(Dataset(spark, folder)).live_fact.read()


def stream_parked_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streamed facts after loading late-arriving members and replaying parked sales."""
    dataset = Dataset(spark, folder)
    warehouse = _stream_facts(dataset)
    sales = dataset.silver()
    fact = warehouse.live_fact

    def update_dimension(dimension: Dimension) -> None:
        table = warehouse.dimensions[dimension]
        load_dimension(sales, dimension, table, incremental=True, fact=fact)

    run_concurrently(spark, update_dimension, DIMENSIONS)
    gold.replay_parked(warehouse.read_dimensions(), fact, warehouse.parked_sales)
    return fact.read()


def stream_weekly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the bronze stream into totals per week and model category."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.sandbox()
    totals = warehouse.weekly_sales
    run = StreamRun(warehouse.stream_checkpoint("weekly_sales"))
    gold.aggregate_weekly_totals_continuously(
        dataset.watch(BRONZE), totals, run
    ).awaitTermination()
    return totals.read()


def _stream_facts(dataset: Dataset) -> Warehouse:
    warehouse = dataset.sandbox(*DIMENSIONS)
    gold.upsert_facts_continuously(
        dataset.watch(BRONZE),
        warehouse.dimensions,
        warehouse.live_fact.adopt(dataset.path(FACT)),
        warehouse.parked_sales,
        StreamRun(warehouse.stream_checkpoint("facts")),
    ).awaitTermination()
    return warehouse
