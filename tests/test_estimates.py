"""Compare sketch-based approximate reports with exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.audits.source import find_skewed_keys
from forecourt.queries.common_sql import CATEGORY, CALENDAR_DATE, UNIT_PRICE
from forecourt.queries.source import approx_active_members, approx_unit_price_quantiles
from forecourt.reports.sales import PRICE_QUANTILES
from forecourt.schemas import ID_COLUMNS
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, datasets, awkward) -> str:
    return awkward if request.param == "awkward" else str(datasets / "sf0.1")


def test_approx_active_member_counts_are_within_five_percent(spark, folder):
    exact_rows = run_sql(
        folder,
        f"""
        SELECT period, count(*) AS sale_rows, count(DISTINCT branch_id) AS branches,
               count(DISTINCT dealer_id) AS dealers,
               count(DISTINCT branch_id || chr(0) || model_id) AS branch_models
        FROM (SELECT *, unnest([strftime(d, '%Y-%m'), strftime(d, '%Y'), 'all']) AS period
              FROM (SELECT *, {CALENDAR_DATE} AS d FROM car_sales_source) WHERE d IS NOT NULL)
        GROUP BY ALL ORDER BY period""",
    ).to_pylist()
    approx_rows = approx_active_members(spark, folder).orderBy("period").collect()
    for exact, estimate in zip(exact_rows, approx_rows, strict=True):
        assert (estimate.period, estimate.sale_rows) == (
            exact["period"],
            exact["sale_rows"],
        )
        for name in ("branches", "dealers", "branch_models"):
            assert abs(estimate[name] - exact[name]) <= 0.05 * exact[name]


def test_price_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    exact_rows = run_sql(
        folder,
        f"""
        SELECT {CATEGORY} AS category, sale_year, list({UNIT_PRICE} ORDER BY {UNIT_PRICE}) AS prices
        FROM car_sales_source WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL""",
    ).to_pylist()
    prices_by_group = {
        (group["category"], group["sale_year"]): group["prices"] for group in exact_rows
    }
    for estimate in approx_unit_price_quantiles(spark, folder).collect():
        prices = prices_by_group.pop((estimate.model_category, estimate.sale_year))
        assert estimate.sale_rows == len(prices)
        assert estimate.p10 <= estimate.p50 <= estimate.p90
        for name, quantile in PRICE_QUANTILES.items():
            ranks = [
                rank for rank, price in enumerate(prices, 1) if price == estimate[name]
            ]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )
    assert not prices_by_group


def test_detects_skewed_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, bucket = 200_000, F.col("id") % 1000
    id_expr = (
        F.when(bucket < 10, "heavy")
        .when(bucket < 14, "light")
        .when(bucket >= 300, F.col("id").cast("string"))
    )
    skewed_keys = find_skewed_keys(
        spark.range(row_count).withColumns(dict.fromkeys(ID_COLUMNS, id_expr))
    ).collect()
    assert sorted(row.column_name for row in skewed_keys) == sorted(ID_COLUMNS)
    for row in skewed_keys:
        assert (row.id_value, row.total_rows) == ("heavy", row_count)
        assert 0 <= row.estimated_rows - row_count / 100 < row_count / 2000
