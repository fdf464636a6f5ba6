"""End-to-end load tests: resuming from any stage must give the same result as an uninterrupted load."""

from __future__ import annotations

import pytest

from forecourt.plans.load import STAGES, run_load, run_slice_load, stage_tables
from forecourt.plans.restate import restate
from forecourt.plans.star import adopt_catalog_star
from forecourt.queries.dataset import BRONZE, FACT, WATERMARK, Dataset
from forecourt.schemas import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    ADDITIVE_MEASURES,
    HEADER_NAMES,
    ID_COLUMNS,
)
from forecourt.sources.sales import DataFrameSource
from forecourt.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    to_multiset,
    make_sale,
    sales,
    stopping_before_publish,
)

# Sales with null IDs expose reruns: running a stage twice would duplicate their members and facts.
INITIAL_SALES = [
    make_sale(),
    make_sale(branch_id=None),
    make_sale(dealer_id=None, model_id=None),
]
UPDATED_SALES = [
    *INITIAL_SALES,
    make_sale(date_id="DT20240102", dealer_name="Renamed", branch_id="B2"),
]


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    tables = stage_tables(warehouse)
    return {
        stage: to_multiset(table.read_by_name().drop("loaded_at"))
        for stage, table in tables.items()
    }


@pytest.mark.parametrize("load", [run_load, run_slice_load])
def test_load_resumed_after_crash_at_each_stage_matches_uninterrupted_load(
    spark, warehouse, load
):
    initial_source, updated_source = (
        DataFrameSource(sales(spark, *rows)) for rows in (INITIAL_SALES, UPDATED_SALES)
    )
    baseline = Warehouse(spark, f"{warehouse.root}_calm", f"{warehouse.prefix}calm_")
    load(baseline, initial_source)
    load(baseline, updated_source)

    load(warehouse, initial_source)
    tables = list(stage_tables(warehouse).values())
    # Dimensions load concurrently, so a simulated crash in one must block all pending tables too.
    for pending in (tables[completed_count:] for completed_count in range(len(tables))):
        rows_before = to_multiset(pending[0].read_by_name())
        with pytest.raises(SimulatedCrash), stopping_before_publish(*pending):
            load(Warehouse(spark, warehouse.root, warehouse.prefix), updated_source)
        assert to_multiset(pending[0].read_by_name()) == rows_before
        assert [table for table in tables if len(table.history()) == 1] == pending
    load(Warehouse(spark, warehouse.root, warehouse.prefix), updated_source)

    assert snapshot_warehouse(warehouse) == snapshot_warehouse(baseline)
    assert {len(table.history()) for table in stage_tables(warehouse).values()} == {2}


def test_load_stops_after_requested_stage(spark, warehouse):
    run_load(warehouse, DataFrameSource(sales(spark, make_sale())), until="dim_dealer")
    completed_stages = [
        stage for stage, table in stage_tables(warehouse).items() if table.exists()
    ]
    assert (
        completed_stages
        == list(STAGES[:4])
        == ["bronze", "silver", "dim_branch", "dim_dealer"]
    )


def test_repeated_loads_keep_one_fact_per_sale_with_one_member_per_id(spark, warehouse):
    for rows in (INITIAL_SALES, UPDATED_SALES):
        run_load(warehouse, DataFrameSource(sales(spark, *rows)), one_per_id=True)
    assert to_multiset(warehouse.read_star().wide(), "dealer_name") == {
        "Renamed": 3,
        None: 1,
    }


def test_slice_load_preserves_existing_files_and_is_noop_without_new_rows(
    spark, warehouse
):
    for rows in (INITIAL_SALES, UPDATED_SALES, UPDATED_SALES):
        run_slice_load(warehouse, DataFrameSource(sales(spark, *rows)))
    for table in (warehouse.bronze, warehouse.silver, warehouse.fact):
        assert len(table.history()) == 2
        assert set(table.read(0).inputFiles()) < set(table.read().inputFiles())
        assert table.read_by_name().count() == len(UPDATED_SALES)


@pytest.mark.parametrize("load", [run_load, run_slice_load])
def test_load_is_reapplied_after_restore(spark, warehouse, load):
    initial_source, updated_source = (
        DataFrameSource(sales(spark, *rows)) for rows in (INITIAL_SALES, UPDATED_SALES)
    )
    load(warehouse, initial_source)
    load(warehouse, updated_source)
    expected = snapshot_warehouse(warehouse)

    warehouse.fact.restore(0)
    load(warehouse, updated_source)
    assert snapshot_warehouse(warehouse) == expected


def test_partial_load_restarts_if_silver_has_changed(spark, warehouse):
    run_load(warehouse, DataFrameSource(sales(spark, make_sale())), until="dim_date")
    warehouse.silver.restore(0)
    run_load(
        warehouse,
        DataFrameSource(sales(spark, make_sale(date_id="DT9", branch_id="B2"))),
    )
    assert to_multiset(warehouse.read_star().wide(), "branch_id") == {"B1": 1, "B2": 1}


def test_slice_load_into_existing_star_yields_one_fact_per_sale_and_no_orphaned_keys(
    spark, datasets
):
    dataset = Dataset(spark, str(datasets / "sf0.01"))
    warehouse = dataset.sandbox(WATERMARK, BRONZE, *DIMENSIONS, FACT)
    run_slice_load(warehouse, dataset.sale_source())

    star = warehouse.read_star()
    sales_df = warehouse.bronze.read()
    facts_df = star.facts_by(ID_COLUMNS, keep_unlabelled=True)
    assert to_multiset(
        facts_df.join(sales_df, "date_id", "semi"), *facts_df.columns
    ) == to_multiset(sales_df, *ID_COLUMNS, *ADDITIVE_MEASURES)
    assert facts_df.filter("date_id IS NULL").isEmpty()
    undated_df = dataset.star().wide().filter("date_id IS NULL")
    assert warehouse.undated_facts.read().count() == undated_df.count()
    for dimension, existing_df in dataset.dimensions().items():
        inserted_df = star.dimensions[dimension].join(
            existing_df, dimension.key, "anti"
        )
        assert inserted_df.join(dataset.read(FACT), dimension.key).isEmpty()


def test_slice_is_applied_to_wide_and_history_tables_exactly_once(spark, warehouse):
    prior_month_sale = make_sale(date_id="DT20231201", dealer_id="D9")
    for rows in (INITIAL_SALES, UPDATED_SALES, UPDATED_SALES):
        run_slice_load(
            warehouse,
            DataFrameSource(sales(spark, prior_month_sale, *rows)),
            wide_and_history=True,
        )
    wide = warehouse.wide
    history = warehouse.history(DEALER)
    assert to_multiset(wide.read_by_name()) == to_multiset(warehouse.read_star().wide())
    assert to_multiset(
        history.read().filter("dealer_id = 'D1'"), "dealer_name", "valid_to"
    ) == {
        ("Acme", "DT20240102"): 1,
        ("Renamed", None): 1,
    }
    assert to_multiset(history.read(0), "version_key") <= to_multiset(
        history.read(), "version_key"
    )
    assert len(wide.history()) == len(history.history()) == 2
    assert len(set(wide.version(0).paths) & set(wide.version().paths)) == 1


def test_restatement_rewrites_only_affected_partition_and_recovers_from_crash(
    spark, warehouse
):
    march_sale = make_sale(date_id="DT20240301")
    run_load(
        warehouse,
        DataFrameSource(
            sales(spark, make_sale(), make_sale(date_id="DT20240102"), march_sale)
        ),
    )
    corrected_df = sales(
        spark,
        make_sale(revenue=1),
        make_sale(branch_id="late"),
        make_sale(branch_id=None),
        march_sale,
    )
    with pytest.raises(SimulatedCrash), stopping_before_publish(warehouse.fact):
        restate(warehouse, DataFrameSource(corrected_df))
    for _ in range(2):
        restate(warehouse, DataFrameSource(corrected_df))

    facts_df = warehouse.read_star().facts_by(ID_COLUMNS, keep_unlabelled=True)
    assert to_multiset(facts_df) == to_multiset(
        corrected_df, *ID_COLUMNS, *ADDITIVE_MEASURES
    )
    changed_stages = {
        stage
        for stage, table in stage_tables(warehouse).items()
        if len(table.history()) > 1
    }
    assert changed_stages == {"bronze", "silver", "dim_branch", "fact_sales"}
    for table in (warehouse.bronze, warehouse.silver, warehouse.fact):
        paths_before, paths_after = (set(version.paths) for version in table.history())
        assert [path[-7:] for path in paths_before & paths_after] == ["2024-03"]


def test_load_into_external_star_preserves_its_keys_and_table_names(
    spark, warehouse, tmp_path
):
    external_db = f"{warehouse.prefix}theirs"
    spark.sql(f"CREATE DATABASE {external_db}")
    branches_df = spark.createDataFrame(
        [(77, "B1", "Old")], BRANCH.schema
    ).withColumnsRenamed(HEADER_NAMES)
    branches_df.write.saveAsTable(
        f"{external_db}.dim_branch", path=str(tmp_path / "their branches")
    )

    target_warehouse = Warehouse(
        spark, warehouse.root, warehouse.prefix, gold=external_db
    )
    adopt_catalog_star(target_warehouse)
    run_load(target_warehouse, DataFrameSource(sales(spark, make_sale())))
    assert to_multiset(spark.table(f"{external_db}.dim_branch")) == {
        (77, "B1", "North"): 1
    }
    assert to_multiset(spark.table(f"{external_db}.fact_sales"), BRANCH.key) == {77: 1}
    assert to_multiset(spark.read.parquet(str(tmp_path / "their branches"))) == {
        (77, "B1", "Old"): 1
    }
