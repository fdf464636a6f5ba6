"""Test report and audit queries on small datasets against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from forecourt.queries.dataset import stored
from forecourt.queries.index import all_queries
from forecourt.schemas import DIMENSIONS
from tests.support import MONDAY, to_multiset, make_sale, write_dataset

TUESDAY = MONDAY + timedelta(days=1)
WEDNESDAY = MONDAY + timedelta(days=2)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables and return a row multiset, optionally selecting columns."""

    def run_query(query: str, *columns: str, **tables: list) -> Counter:
        return to_multiset(
            all_queries()[query](spark, write_dataset(tmp_path, **tables)), *columns
        )

    return run_query


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build one sales record per tuple, overriding the defaults for the given columns."""
    return [make_sale(**dict(zip(columns.split(), row, strict=True))) for row in values]


def star(columns: str, *values: tuple) -> dict[str, list]:
    """Build a star schema with unique surrogate keys per fact, so an ID can have several keys."""
    facts = [
        row
        | {dimension.key: key for dimension in DIMENSIONS}
        | {"model_category": row["model_id"] and row["model_id"].split("-")[0]}
        for key, row in enumerate(rows(columns, *values))
    ]
    return {name: facts for name in ("stored_fact", *map(stored, DIMENSIONS))}


def test_growth_compares_calendar_months_and_requires_positive_baseline(ask):
    sales = [
        ("DT20231105", 60),
        ("DT20231130", 40),
        ("DT20231201", -50),
        ("DT20240101", 20),
    ]
    sales += [
        ("DT20240301", None),
        ("DT20240401", 8),
        ("DT20241101", 150),
        ("DT20240230", 999),
    ]
    assert ask("dealer_monthly_growth", **star("date_id revenue", *sales)) == Counter(
        [
            ("D1", 2023, 11, 100, 100, None, None),
            ("D1", 2023, 12, -50, 50, -1.5, None),
            ("D1", 2024, 1, 20, 20, None, None),
            ("D1", 2024, 3, 0, 20, None, None),
            ("D1", 2024, 4, 8, 28, None, None),
            ("D1", 2024, 11, 150, 178, None, 0.5),
        ]
    )


def test_top_models_break_ties_by_code_point_and_report_share_of_total_revenue(ask):
    sales = [
        ("D1", "a", 20),
        ("D1", "B", 20),
        ("D1", "c", 20),
        ("D1", "z", 50),
        ("D1", "z", -10),
    ]
    sales += [("D1", None, 500), (None, "a", 500), ("D2", "a", None)]
    assert ask(
        "top_models_per_dealer", **star("dealer_id model_id revenue", *sales)
    ) == Counter(
        [
            ("D1", 1, "z", 40, 2, 0.4),
            ("D1", 2, "B", 20, 1, 0.2),
            ("D1", 3, "a", 20, 1, 0.2),
            ("D2", 1, "a", 0, 1, None),
        ]
    )


def test_market_share_ranks_tied_dealers_equally_and_excludes_returns(ask):
    sales = [("A", 3), ("A", 1), ("B", 4), ("C", 2), ("C", -2), ("D", 0), (None, 9)]
    assert ask(
        "category_market_share", **star("dealer_id units_sold", *sales)
    ) == Counter(
        [
            (2024, "Van", "A", 4, 0.4, 1),
            (2024, "Van", "B", 4, 0.4, 1),
            (2024, "Van", "C", 2, 0.2, 3),
        ]
    )


def test_pareto_class_thresholds_are_inclusive_at_80_and_95_percent(ask):
    sales = [
        ("b", 40),
        ("a", 50),
        ("a", -10),
        ("c", 15),
        ("d", 5),
        ("e", 0),
        ("f", -9),
        (None, 70),
    ]
    assert ask("branch_revenue_pareto", **star("branch_id revenue", *sales)) == Counter(
        [
            ("a", 40, 1, 0.4, "A"),
            ("b", 40, 2, 0.8, "A"),
            ("c", 15, 3, 0.95, "B"),
            ("d", 5, 4, 1, "C"),
        ]
    )


def test_price_volume_bridge_decomposes_revenue_change_for_consecutive_years_only(ask):
    sales = [
        ("V-1", "DT20200101", 20, 2),
        ("V-1", "DT20210101", 60, 5),
        ("V-1", "DT20210102", -9, 1),
    ]
    sales += [
        ("V-2", "DT20200101", 7, 1),
        ("V-3", "DT20210101", 3, 1),
        ("V-1", "DT20230101", 9, 1),
    ]
    actual = ask(
        "price_volume_bridge", **star("model_id date_id revenue units_sold", *sales)
    )
    assert actual == {("V", 2021, 36, 10, 30, 3, 7): 1}


def test_rolling_revenue_windows_use_calendar_days(ask):
    sales = [
        ("DT20240101", 1),
        ("DT20240108", 10),
        ("DT20240108", None),
        ("DT20240129", 100),
    ]
    columns = ("calendar_date", "revenue", "units_sold", "revenue_7d", "revenue_28d")
    actual = ask("category_rolling_sales", *columns, **star("date_id revenue", *sales))
    by_day = {row[0].day: row[1:] for row in actual}
    assert actual.total() == len(by_day) == 29
    assert [by_day[day] for day in (7, 8, 15, 28, 29)] == [
        (0, 0, 1, 1),
        (10, 2, 10, 11),
        (0, 0, 0, 11),
        (0, 0, 0, 11),
        (100, 1, 100, 110),
    ]


def test_rollup_depth_distinguishes_subtotals_from_null_groups(ask):
    data = [
        ("DT20240331", "V-1", 1),
        ("DT20240331", "V-1", 2),
        ("DT20240401", "V-1", 4),
    ]
    actual = ask(
        "star_sales_rollup",
        **star("date_id model_id revenue", *data, ("DT9", None, None)),
    )
    assert actual == Counter(
        [
            (3, 2024, 1, "V", 2, 3, 2, 1),
            (3, 2024, 2, "V", 1, 4, 1, 1),
            (2, 2024, 1, None, 2, 3, 2, 1),
            (2, 2024, 2, None, 1, 4, 1, 1),
            (1, 2024, None, None, 3, 7, 3, 1),
            *((depth, None, None, None, 1, None, 1, 0) for depth in (1, 2, 3)),
            (0, None, None, None, 4, 7, 4, 1),
        ]
    )


def test_reconciliation_reports_first_mismatched_layer(ask):
    actual = ask(
        "layer_reconciliation",
        car_sales_source=rows(
            "date_id revenue", ("a", 5), ("b", 5), ("c", None), (None, 1)
        ),
        car_sales_bronze=rows("date_id revenue", ("a", 5), ("b", 6), ("c", None)),
        stored_dim_date=[(1, "a"), (2, "unused")],
        stored_fact=[{"dim_date_key": key, "revenue": 5} for key in (1, 9, None)],
    )
    assert actual == Counter(
        [
            ("a", 1, 1, 1, 5, 5, 5, None),
            ("b", 1, 1, 0, 5, 6, 0, "bronze"),
            ("c", 1, 1, 0, 0, 0, 0, "fact"),
            (None, 1, 0, 2, 1, 0, 10, "bronze"),
        ]
    )


def test_missed_rows_report_missing_copy_count_and_cause(ask):
    columns = "date_id branch_id revenue"
    source = [
        ("DT1", None, 2),
        *[("DT2", "B1", 1)] * 3,
        ("DT2", "B2", 1),
        (None, "B1", 1),
    ]
    actual = ask(
        "late_rows_missed",
        *columns.split(),
        "missing_copies",
        "cause",
        car_sales_source=rows(columns, *source, ("DT0", "B1", None), ("DT3", "B1", 1)),
        car_sales_bronze=rows(
            columns, ("DT1", None, 1), ("DT2", "B1", 1), *[("DT0", "B1", None)] * 2
        ),
        load_watermark=[("DT2",)],
    )
    assert actual == Counter(
        [
            ("DT1", None, 2, 1, "differs"),
            ("DT2", "B1", 1, 2, "differs"),
            ("DT2", "B2", 1, 1, "late"),
            (None, "B1", 1, 1, "undated"),
        ]
    )


def test_bronze_audit_compares_each_batch_with_all_earlier_batches(ask):
    batches = {
        MONDAY: ["DT1", "DT1", "DT5"],
        TUESDAY: ["DT1", "DT1", "DT2"],
        WEDNESDAY: ["DT5", "DT6"],
    }
    bronze = [
        make_sale(loaded_at=ts, date_id=d, revenue=None)
        for ts, ids in batches.items()
        for d in ids
    ]
    assert ask(
        "bronze_slice_audit", car_sales_bronze=bronze, load_watermark=[("DT5",)]
    ) == Counter(
        [
            (MONDAY, 3, "DT1", "DT5", 0, False, False),
            (TUESDAY, 3, "DT1", "DT2", 2, True, False),
            (WEDNESDAY, 2, "DT5", "DT6", 1, True, True),
        ]
    )


def test_column_profile_orders_numbers_numerically_and_strings_by_code_point(ask):
    source = rows(
        "branch_id revenue sale_day", ("", 9, None), ("🚗é", 10, None), ("z", -1, None)
    )
    actual = ask("source_column_profile", car_sales_source=[*source, source[0], {}])
    by_column = {row[0]: row[1:] for row in actual}
    assert len(by_column) == 11
    assert by_column["branch_id"] == (5, 1, 2, 3, "", "🚗é", 2)
    assert by_column["revenue"] == (5, 1, 0, 3, "-1", "10", None)
    assert by_column["sale_day"] == (5, 5, 0, 0, None, None, None)


def test_date_audit_counts_mismatches_only_for_complete_rows_with_valid_ids(ask):
    leap_day = [("DT20240229", 29, 2), ("DT20240229", 2, 29), ("DT20240229", None, 3)]
    invalid = [("DT20230229", 29, 2), ("dt20240101", 1, 1), (None, None, 1)]
    source = rows("date_id sale_day sale_month", *leap_day, *invalid)
    assert ask("date_id_audit", car_sales_source=source) == Counter(
        [
            ("DT20240229", date(2024, 2, 29), 3, 1, 1),
            ("DT20230229", None, 1, 0, None),
            ("dt20240101", None, 1, 0, None),
            (None, None, 1, 1, None),
        ]
    )


def test_dimension_member_is_marked_changed_if_any_stored_row_is_stale(ask):
    sales = [
        ("same", None, "DT2"),
        ("same", "Old", "DT1"),
        ("twice", "B", "DT1"),
        ("twice", "A", "DT1"),
    ]
    actual = ask(
        "dimension_change_preview",
        car_sales_bronze=rows(
            "dealer_id dealer_name date_id",
            *sales,
            ("new", "N", "DT1"),
            (None, "", "DT1"),
        ),
        stored_dim_dealer=[
            (1, "same", None),
            (3, "twice", "A"),
            (2, "twice", "B"),
            (4, "gone", "G"),
        ],
        stored_dim_date=[(5, "DT1")],
    )
    assert actual == Counter(
        [
            ("dealer", "same", "unchanged", None, 1, 2),
            ("dealer", "twice", "changed", "B", 2, 2),
            ("dealer", "new", "new", "N", None, 1),
            ("dealer", "gone", "absent", None, 4, 0),
            ("branch", "B1", "new", "North", None, 6),
            ("model", "Van-1", "new", "Van", None, 6),
            ("date", "DT1", "unchanged", None, 5, 5),
            ("date", "DT2", "new", None, None, 1),
        ]
    )


def test_name_conflicts_treat_null_and_trailing_space_variants_as_distinct(ask):
    data = [
        ("B1", "A", "DT9"),
        ("B1", "A", "DT20240101"),
        ("B1", "A ", "DT1"),
        ("B1", None, "DT2"),
    ]
    non_conflicting = [("B2", "A", "DT1"), (None, "A", "DT1"), (None, "B", "DT1")]
    bronze = rows("branch_id branch_name date_id", *data, *non_conflicting)
    assert ask("member_name_conflicts", car_sales_bronze=bronze) == Counter(
        [
            ("branch", "B1", "A", 3, 2, "DT20240101", "DT9"),
            ("branch", "B1", "A ", 3, 1, "DT1", "DT1"),
            ("branch", "B1", None, 3, 1, "DT2", "DT2"),
        ]
    )


def test_merge_conflict_requires_multiple_source_rows_matching_a_stored_fact(ask):
    sales = [
        ("copies", 1),
        ("copies", 1),
        ("rivals", 1),
        ("rivals", None),
        ("single", 1),
    ]
    unmatched = [("unstored", 1), ("unstored", 2), (None, 1), (None, 2)]
    actual = ask(
        "fact_merge_conflicts",
        car_sales_bronze=rows("branch_id revenue", *sales, *unmatched),
        stored_dim_branch=[
            (key, branch, "")
            for key, branch in enumerate(["copies", "rivals", "single", "unstored"])
        ],
        stored_dim_dealer=[(7, "D1", "")],
        stored_dim_date=[(8, "DT20240101")],
        stored_dim_model=[(9, "Van-1", "")],
        stored_fact=[(key, 7, 8, 9, 1, 1, 1.0) for key in (0, 0, 0, 1, 2, None)],
    )
    assert actual == {(0, 7, 8, 9, 2, 3, 1): 1, (1, 7, 8, 9, 2, 1, 2): 1}


def test_branch_returning_to_previous_dealer_starts_new_version(ask):
    sales = [
        ("DT1", "A"),
        ("DT2", "A"),
        ("DT3", "A"),
        ("DT3", "B"),
        ("DT4", None),
        ("DT5", "A"),
    ]
    source = rows("date_id dealer_id", *sales, (None, "C"))
    assert ask("branch_ownership_history", car_sales_source=source) == Counter(
        [
            ("B1", 1, "A", "DT1", "DT3", False),
            ("B1", 2, "B", "DT3", "DT5", False),
            ("B1", 3, "A", "DT5", None, True),
        ]
    )
