from __future__ import annotations

from datetime import timedelta

import pytest

from forecourt.plans.bronze import repair_retries, resync
from forecourt.plans.by_date import compact, read_with_period
from forecourt.plans.ingest import ingest
from forecourt.plans.silver import build_silver, clean_silver, refresh_silver
from forecourt.plans.summaries import refresh_monthly_sales
from forecourt.queries.silver import silver_build, silver_preview
from forecourt.schemas import HEADER_NAMES, SALE_COLUMNS
from forecourt.sources.sales import DataFrameSource
from forecourt.sources.tables import Table
from tests.support import MONDAY, to_multiset, make_sale, sales

TUESDAY = MONDAY + timedelta(days=1)
JANUARY = "DT20240101"
FEBRUARY = "DT20240201"
MARCH = "DT20240301"


def test_compaction_writes_one_file_per_month_and_preserves_rows(spark, warehouse):
    bronze = warehouse.bronze
    for date_ids in ([JANUARY, "DT9"], [JANUARY, "DT20240131", FEBRUARY]):
        bronze.append(
            sales(spark, *(make_sale(date_id=date_id) for date_id in date_ids))
        )
    original_rows = to_multiset(bronze.read())
    for _ in range(2):
        compact(bronze)
        assert to_multiset(bronze.read()) == original_rows
        assert to_multiset(read_with_period(bronze), "period") == {
            "2024-01": 3,
            "2024-02": 1,
            "other": 1,
        }
        assert len(bronze.read().inputFiles()) == 3


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    warehouse.bronze.append(sales(spark, make_sale(), make_sale()))
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda table, df: original_stage(table, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="1 of 2"):
        compact(warehouse.bronze)
    assert len(warehouse.bronze.history()) == 1


def test_repair_preserves_legitimate_duplicates_and_is_idempotent(spark, warehouse):
    bronze = warehouse.bronze
    bronze.append(sales(spark, make_sale(revenue=9, date_id=MARCH)))
    unaffected_files = set(bronze.read().inputFiles())
    bronze.append(sales(spark, *(make_sale(revenue=revenue) for revenue in (1, 1, 2))))
    retried_rows = [
        make_sale(revenue=revenue, loaded_at=TUESDAY) for revenue in (1, 1, 2, 2, 3)
    ]
    bronze.append(sales(spark, *retried_rows))
    for _ in range(2):
        repair_retries(bronze)
        assert to_multiset(bronze.read(), "revenue", "loaded_at") == {
            (9, MONDAY): 1,
            (1, MONDAY): 2,
            (2, TUESDAY): 2,
            (3, TUESDAY): 1,
        }
    assert unaffected_files <= set(bronze.read().inputFiles())


def test_resync_detects_value_moved_between_columns_and_is_idempotent(spark, warehouse):
    tables = (warehouse.bronze, warehouse.watermark)
    initial_rows = [
        make_sale(sale_day=3, sale_month=None),
        make_sale(date_id=FEBRUARY),
        make_sale(date_id=MARCH),
    ]
    ingest(DataFrameSource(sales(spark, *initial_rows)), *tables)

    corrected_source = DataFrameSource(
        sales(spark, make_sale(sale_day=None, sale_month=3), make_sale(date_id=MARCH))
    )
    resync(corrected_source, *tables)
    resync(corrected_source, *tables)
    assert to_multiset(warehouse.bronze.read(), "date_id", "sale_month") == {
        (JANUARY, 3): 1,
        (MARCH, 1): 1,
    }
    assert [len(table.history()) for table in tables] == [2, 1]


def test_build_silver_is_idempotent(spark, warehouse):
    for _ in range(2):
        bronze_df = sales(
            spark, make_sale(revenue=9, units_sold=2), make_sale(units_sold=0)
        )
        build_silver(bronze_df, warehouse.silver)
    actual = to_multiset(warehouse.silver.read(), "model_category", "revenue_per_unit")
    assert actual == {("Van", 4.5): 1, ("Van", None): 1}


def test_incremental_refresh_rewrites_only_affected_partitions(spark, warehouse):
    silver = warehouse.silver
    initial_rows = [
        make_sale(date_id=date_id) for date_id in (JANUARY, FEBRUARY, "DT20240202")
    ]
    build_silver(sales(spark, *initial_rows), silver)
    (january_file,) = (
        file for file in silver.read().inputFiles() if "period=2024-01" in file
    )
    for _ in range(2):
        updates_df = sales(
            spark,
            make_sale(date_id=FEBRUARY, revenue=5),
            make_sale(date_id=MARCH, revenue=6),
        )
        refresh_silver(updates_df, silver)
    assert sorted(to_multiset(silver.read(), "date_id", "revenue").elements()) == [
        (JANUARY, 100),
        (FEBRUARY, 5),
        ("DT20240202", 100),
        (MARCH, 6),
    ]
    assert january_file in silver.read().inputFiles()


def test_incremental_refresh_with_only_null_dates_publishes_nothing(spark, warehouse):
    build_silver(sales(spark, make_sale()), warehouse.silver)
    refresh_silver(sales(spark, make_sale(date_id=None)), warehouse.silver)
    assert len(warehouse.silver.history()) == 1


def test_build_silver_accepts_csv_header_column_names(spark, warehouse):
    bronze_df = sales(spark, make_sale())
    build_silver(bronze_df.withColumnsRenamed(HEADER_NAMES), warehouse.silver)
    assert to_multiset(warehouse.silver.read(), *SALE_COLUMNS) == to_multiset(
        bronze_df, *SALE_COLUMNS
    )


def test_monthly_totals_stay_consistent_after_refresh_compaction_and_restore(
    spark, warehouse
):
    silver = warehouse.silver
    summary = warehouse.monthly_sales

    def refresh_and_collect() -> set[tuple]:
        refresh_monthly_sales(silver, summary)
        return set(to_multiset(summary.read_by_name()))

    assert refresh_and_collect() == set()
    invalid_row = make_sale(date_id="DT9", model_id=None, revenue=None)
    build_silver(
        sales(spark, make_sale(), make_sale(), make_sale(date_id=MARCH), invalid_row),
        silver,
    )
    unaffected = {("2024-01", "Van", 2, 200, 2), ("other", None, 1, 0, 1)}
    assert refresh_and_collect() == unaffected | {("2024-03", "Van", 1, 100, 1)}

    refresh_silver(
        sales(spark, make_sale(date_id=MARCH, model_id="Bus-1", revenue=7)), silver
    )
    assert refresh_and_collect() == unaffected | {("2024-03", "Bus", 1, 7, 1)}
    compact(silver)
    silver.restore(0)
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == unaffected | {("2024-03", "Van", 1, 100, 1)}
    )
    assert len(summary.history()) == 3

    summary.restore(1)
    assert refresh_and_collect() == unaffected | {("2024-03", "Van", 1, 100, 1)}


def test_monthly_totals_read_only_changed_partitions_of_current_silver(
    spark, warehouse, monkeypatch
):
    silver = warehouse.silver
    summary = warehouse.monthly_sales
    build_silver(sales(spark, make_sale(), make_sale(date_id=MARCH)), silver)
    refresh_monthly_sales(silver, summary)
    refresh_silver(sales(spark, make_sale(date_id=MARCH, revenue=7)), silver)

    scanned_paths = []

    def spy_read_paths(paths):
        scanned_paths.extend(paths)
        return Table.read_paths(silver, scanned_paths)

    monkeypatch.setattr(silver, "read_paths", spy_read_paths)
    refresh_monthly_sales(silver, summary)
    assert scanned_paths == [
        path for path in silver.version().paths if path.endswith("2024-03")
    ]
    assert to_multiset(summary.read(), "period", "revenue") == {
        ("2024-01", 100): 1,
        ("2024-03", 7): 1,
    }


def test_clean_silver_accepts_returns_and_reports_first_reject_reason(spark, warehouse):
    return_row = make_sale(revenue=-5, units_sold=-1)
    multi_error_rows = [
        make_sale(model_id="", date_id="DT9"),
        make_sale(date_id="DT9", revenue=None),
    ]
    bronze_df = sales(
        spark, return_row, return_row, make_sale(units_sold=0), *multi_error_rows
    )
    clean_silver(bronze_df, warehouse.clean_silver, warehouse.rejected_sales)
    assert to_multiset(warehouse.clean_silver.read(), "revenue", "copies") == {
        (-5, 2): 1
    }
    assert to_multiset(warehouse.rejected_sales.read(), "reject_reason") == {
        "missing_id": 1,
        "bad_date": 1,
        "bad_figures": 1,
    }


def test_preview_returns_five_silver_rows(spark, awkward):
    preview = to_multiset(silver_preview(spark, awkward))
    assert preview.total() == 5
    assert preview <= to_multiset(silver_build(spark, awkward))
