"""Test that large writes produce few files per monthly partition and keep task sizes bounded."""

from __future__ import annotations

from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import is_above_watermark
from forecourt.operators.dimensions import build_initial_dimension
from forecourt.operators.silver import to_silver
from forecourt.plans.by_date import find_folders_above_watermark, period_of
from forecourt.plans.facts import load_facts
from forecourt.plans.load import run_slice_load
from forecourt.schemas import DIMENSIONS, STRING
from forecourt.session import MAX_OPEN_FILES, unsorted_writes
from forecourt.sources.sales import DataFrameSource
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Table
from tests.support import NO_COALESCE_CONF, to_multiset, make_sale, sales, settings

pytestmark = pytest.mark.usefixtures("nothing_is_small")

ROW_COUNT = 30_000
MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def last_write_plan(table: Table) -> str:
    """Return the physical plan of the latest write to a table."""
    spark = table.spark
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if f"Arguments: {table.path}/data/" in plan)


def test_small_partition_is_coalesced_and_skewed_partition_is_split(spark, warehouse):
    replicated_df = spark.range(ROW_COUNT, numPartitions=16).crossJoin(
        F.broadcast(sales(spark, make_sale()))
    )
    date_id = F.when(F.col("id") % 1000 == 0, "DT20240201").otherwise("DT20240101")
    sales_df = replicated_df.withColumns(
        {"date_id": date_id, "revenue": F.xxhash64("id")}
    ).drop("id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        warehouse.bronze.replace(sales_df)
    rows_per_file = to_multiset(
        warehouse.bronze.read().select("date_id", "_metadata.file_path")
    )
    assert rows_per_file.total() == ROW_COUNT
    assert [
        count for (day, _), count in rows_per_file.items() if day == "DT20240201"
    ] == [30]
    assert max(rows_per_file.values()) < ROW_COUNT / 3


@pytest.fixture
def two_months(spark) -> DataFrame:
    """Return one sale per day for 40 days in two months, spread across several files."""
    days = [f"DT2024{month:02}{day:02}" for month in (1, 2) for day in range(1, 21)]
    return materialize(
        sales(spark, *(make_sale(date_id=day) for day in days)).repartition(4)
    )


def test_fact_merge_writes_one_file_per_month(spark, warehouse, two_months):
    dimensions = {
        d: materialize(build_initial_dimension(to_silver(two_months), d))
        for d in DIMENSIONS
    }
    load_facts(two_months, dimensions, warehouse.fact)
    with settings(spark, NO_COALESCE_CONF):
        load_facts(two_months, dimensions, warehouse.fact, warehouse.fact_conflicts)
    assert to_multiset(warehouse.fact.read(outcome=STRING), "outcome") == {
        "matched": 40
    }
    assert len(warehouse.fact.read().inputFiles()) == 2


def test_slice_load_writes_one_file_per_month_and_layer(warehouse, two_months):
    run_slice_load(warehouse, DataFrameSource(two_months.drop("loaded_at")))
    for table in (warehouse.bronze, warehouse.silver, warehouse.fact):
        assert table.read().count() == 40
        assert len(table.read().inputFiles()) == 2


def test_partitioned_writes_do_not_sort(spark, warehouse, two_months):
    dimensions = {
        d: materialize(build_initial_dimension(to_silver(two_months), d))
        for d in DIMENSIONS
    }
    with settings(
        spark,
        {MAX_WRITERS_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "10m"},
    ):
        warehouse.bronze.replace(two_months)
        load_facts(two_months, dimensions, warehouse.fact)
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "0"
    for table in (warehouse.bronze, warehouse.fact):
        assert "Sort" not in last_write_plan(table)
        assert table.read().count() == 40


def test_rows_are_partitioned_correctly_when_months_exceed_max_open_files(
    spark, warehouse
):
    years = range(1900, 1900 + MAX_OPEN_FILES + 8)
    warehouse.bronze.replace(
        sales(spark, *[make_sale(date_id=f"DT{year}0101") for year in years] * 2)
    )
    partition_value = F.regexp_extract("_metadata.file_path", "period=([^/]+)", 1)
    actual = to_multiset(warehouse.bronze.read().select("date_id", partition_value))
    assert actual == {(f"DT{year}0101", f"{year}-01"): 2 for year in years}


def test_session_conf_is_restored_after_last_overlapping_write(spark):
    original_value = spark.conf.get(MAX_WRITERS_CONF_KEY)
    with ExitStack() as stack:
        with unsorted_writes(spark):
            stack.enter_context(unsorted_writes(spark))
        assert spark.conf.get(MAX_WRITERS_CONF_KEY) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == original_value


def test_slice_load_shuffles_sales_by_month_only_once(warehouse, two_months):
    run_slice_load(warehouse, DataFrameSource(two_months.drop("loaded_at")))
    assert "Exchange" in last_write_plan(warehouse.bronze)
    assert "Exchange" not in last_write_plan(warehouse.silver)
    assert to_multiset(warehouse.silver.read(), "date_id") == to_multiset(
        two_months, "date_id"
    )


def test_only_watermark_partition_is_scanned_for_newer_sales(spark, warehouse):
    bronze = warehouse.bronze
    bronze.replace(
        sales(spark, *(make_sale(date_id=f"DT20240{month}20") for month in (1, 2, 3)))
    )
    with mock.patch.object(bronze, "read_paths", wraps=bronze.read_paths) as read_spy:
        assert list(
            map(period_of, find_folders_above_watermark(bronze, "DT20240210"))
        ) == ["2024-02", "2024-03"]
        assert find_folders_above_watermark(bronze, None) == bronze.version().paths
    assert [
        period_of(path) for call in read_spy.call_args_list for path in call.args[0]
    ] == ["2024-02"]


def test_partition_pruning_matches_row_level_filter(spark, warehouse):
    date_ids = [
        "DT20240101",
        "DT20240131",
        "DT20240201",
        "DT20240230",
        "DT202403",
        "DT20240331",
    ]
    bronze = warehouse.bronze
    bronze.replace(
        sales(spark, *(make_sale(date_id=date_id) for date_id in [None, *date_ids]))
    )
    for watermark in [None, "", "DT9", *date_ids]:
        expected = bronze.folders_holding(
            lambda df, condition=is_above_watermark(watermark): df.filter(condition)
        )
        assert find_folders_above_watermark(bronze, watermark) == expected
