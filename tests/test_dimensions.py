from __future__ import annotations

import pytest

from forecourt.operators.as_of import with_names_as_of
from forecourt.operators.history import build_name_versions
from forecourt.operators.silver import to_silver
from forecourt.plans.dimensions import (
    load_calendar,
    load_dimension,
    load_history,
    resync_history,
)
from forecourt.plans.star import build_history_star
from forecourt.schemas import DEALER, FACT, SALE_DATE, STRING
from tests.support import to_multiset, make_df, make_sale, sales

VERSION_COLUMNS = ("version_no", "dealer_name", "valid_from", "valid_to", "is_current")


def make_dealer_sales(spark, *rows):
    """Build a silver sales DataFrame from (dealer_id, dealer_name, date_id) tuples."""
    records = (
        make_sale(dealer_id=dealer_id, dealer_name=name, date_id=date_id)
        for dealer_id, name, date_id in rows
    )
    return to_silver(sales(spark, *records))


@pytest.fixture
def dealers(spark, warehouse):
    table = warehouse.dimensions[DEALER]
    existing_rows = [
        (5, "D1", "Old"),
        (9, "D1", "Older"),
        (2, "gone", "Gone"),
        (3, None, "Nobody"),
    ]
    table.replace(make_df(spark, existing_rows, DEALER.schema))
    return table


def test_merge_updates_matched_members_retains_unmatched_and_inserts_each_new_name(
    spark, dealers
):
    sales_df = make_dealer_sales(
        spark,
        *[("D1", "Zed", "DT1"), ("D1", "New", "DT2"), ("D1", None, "DT2")],
        *[("D2", "A", "DT1"), ("D2", "B", "DT2"), (None, "Nobody", "DT1")],
    )
    load_dimension(sales_df, DEALER, dealers, incremental=True)

    dealers_df = dealers.read_by_name()
    assert set(to_multiset(dealers_df.filter("dim_dealer_key <= 9"))) == {
        (5, "D1", "New"),
        (9, "D1", "New"),
        (2, "gone", "Gone"),
        (3, None, "Nobody"),
    }
    inserted = to_multiset(
        dealers_df.filter("dim_dealer_key > 9"), *DEALER.member_columns
    )
    assert inserted == {("D2", "A"): 1, ("D2", "B"): 1, (None, "Nobody"): 1}


def test_merge_applies_latest_name_even_if_null(spark, dealers):
    sales_df = make_dealer_sales(spark, ("D1", "A", "DT1"), ("D1", None, "DT2"))
    load_dimension(sales_df, DEALER, dealers, incremental=True)
    assert to_multiset(dealers.read().filter("dealer_id = 'D1'"), "dealer_name") == {
        None: 2
    }


def test_merge_is_idempotent_with_one_member_per_id(spark, dealers):
    sales_df = make_dealer_sales(
        spark, ("D2", "A", "DT1"), ("D2", "B", "DT2"), (None, "X", "DT1")
    )
    for _ in range(2):
        load_dimension(sales_df, DEALER, dealers, incremental=True, one_per_id=True)
    assert to_multiset(dealers.read(1)) == to_multiset(dealers.read(2))
    inserted = to_multiset(
        dealers.read().filter("dim_dealer_key > 9"), *DEALER.member_columns
    )
    assert inserted == {("D2", "B"): 1}


def test_initial_load_fails_if_table_exists(spark, dealers):
    with pytest.raises(FileExistsError):
        load_dimension(make_dealer_sales(spark), DEALER, dealers)


def test_incremental_load_handles_missing_or_empty_table(spark, warehouse):
    table = warehouse.dimensions[SALE_DATE]
    for rows in ([], [make_sale()], [make_sale()]):
        load_dimension(sales(spark, *rows), SALE_DATE, table, incremental=True)
    ((key, _),) = table.read().collect()
    assert key >= 1
    assert to_multiset(table.read(1)) == to_multiset(table.read(2))


def test_new_members_do_not_reuse_orphaned_foreign_keys(spark, warehouse, dealers):
    warehouse.fact.replace(make_df(spark, [{DEALER.key: 10**6}], FACT))
    load_dimension(
        make_dealer_sales(spark, ("D2", "A", "DT1")),
        DEALER,
        dealers,
        True,
        warehouse.fact,
    )
    assert dealers.read().filter("dealer_id = 'D2'").first()[DEALER.key] > 10**6


def test_incremental_scd2_history_matches_full_rebuild(spark, warehouse):
    rows = [("D1", name, f"DT{day}") for day, name in enumerate([*"AABB", None, *"AC"])]
    table = warehouse.history(DEALER)
    for batch in (rows[:3], rows[3:6], rows[6:]):
        load_history(make_dealer_sales(spark, *batch), DEALER, table)

    assert sorted(to_multiset(table.read(), *VERSION_COLUMNS).elements()) == [
        (1, "A", "DT0", "DT2", False),
        (2, "B", "DT2", "DT5", False),
        (3, "A", "DT5", "DT6", False),
        (4, "C", "DT6", None, True),
    ]
    rebuilt_df = build_name_versions(make_dealer_sales(spark, *rows), DEALER)
    assert to_multiset(table.read(), *VERSION_COLUMNS) == to_multiset(
        rebuilt_df, *VERSION_COLUMNS
    )
    first_keys, last_keys = (
        to_multiset(table.read(n), "version_key", "valid_from") for n in (0, 2)
    )
    assert first_keys <= last_keys
    assert to_multiset(table.read(outcome=STRING), "outcome") == {
        "kept": 2,
        "closed": 1,
        "inserted": 1,
    }

    load_history(make_dealer_sales(spark, *rows), DEALER, table)
    assert to_multiset(table.read()) == to_multiset(table.read(2))


def test_resync_splits_and_merges_versions_without_reusing_keys(spark, warehouse):
    initial_rows = [("D1", "A", "DT1"), ("D1", "A", "DT3")]
    late_rows = [("D1", "B", "DT2")]
    table = warehouse.history(DEALER)
    for rows in (initial_rows, initial_rows + late_rows, initial_rows, initial_rows):
        resync_history(make_dealer_sales(spark, *rows), DEALER, table)
    load_history(make_dealer_sales(spark, *late_rows), DEALER, table)

    assert sorted(
        to_multiset(table.read(1, outcome=STRING), *VERSION_COLUMNS, "outcome")
    ) == [
        (1, "A", "DT1", "DT2", False, "corrected"),
        (2, "B", "DT2", "DT3", False, "inserted"),
        (3, "A", "DT3", None, True, "inserted"),
    ]
    assert (
        to_multiset(table.read(0))
        == to_multiset(table.read(2))
        == to_multiset(table.read(3))
    )
    assert to_multiset(table.read(3, outcome=STRING), "outcome") == {"kept": 1}
    assert max(to_multiset(table.read(), "version_key")) > max(
        to_multiset(table.read(1), "version_key")
    )


def test_as_of_join_returns_name_effective_on_sale_date(spark):
    versions_df = build_name_versions(
        make_dealer_sales(spark, ("D1", "A", "DT2"), ("D1", "B", "DT4")), DEALER
    )
    sales_df = sales(
        spark,
        *(
            make_sale(date_id=date_id)
            for date_id in (None, "DT1", "DT2", "DT3", "DT4", "DT5")
        ),
    )
    joined_rows = (
        with_names_as_of(sales_df, versions_df, DEALER).orderBy("date_id").collect()
    )
    assert [row.name_then for row in joined_rows] == [None, None, "A", "A", "B", "B"]
    assert {row.name_now for row in joined_rows} == {"B"}


def test_as_of_join_handles_varying_history_lengths(spark):
    lengths = range(1, 10)
    renames = [
        (f"D{n}", f"name {day}", f"DT{2 * day + 1:02}")
        for n in lengths
        for day in range(n)
    ]
    sale_rows = [
        (f"D{n}", None, f"DT{day:02}") for n in (0, *lengths) for day in range(20)
    ]
    versions_df = build_name_versions(make_dealer_sales(spark, *renames), DEALER)

    def get_name_as_of(dealer_id: str, date_id: str) -> str | None:
        names = [
            name
            for renamed_id, name, valid_from in renames
            if renamed_id == dealer_id and valid_from <= date_id
        ]
        return names[-1] if names else None

    joined_df = with_names_as_of(
        make_dealer_sales(spark, *sale_rows), versions_df, DEALER
    )
    assert to_multiset(joined_df, "dealer_id", "date_id", "name_then", "name_now") == {
        (dealer, day, get_name_as_of(dealer, day), get_name_as_of(dealer, "DT99")): 1
        for dealer, _, day in sale_rows
    }


def test_facts_keep_historical_dimension_version_after_rename(spark, warehouse):
    initial_rows = [("D1", "Old", "DT1")]
    new_rows = [("D1", "New", "DT2"), (None, "Nobody", "DT2")]
    for rows in (initial_rows, initial_rows + new_rows):
        build_history_star(make_dealer_sales(spark, *rows), warehouse)

    facts_df = warehouse.history_fact.read()
    dealers_df = warehouse.history(DEALER).read()
    joined_df = facts_df.join(
        dealers_df, facts_df.dealer_version_key == dealers_df.version_key, "left"
    )
    assert to_multiset(joined_df, "date_id", "dealer_name") == {
        ("DT1", "Old"): 1,
        ("DT2", "New"): 1,
        ("DT2", None): 1,
    }
    assert to_multiset(warehouse.history_fact.read(0)) <= to_multiset(facts_df)


def test_calendar_fills_gaps_and_preserves_existing_keys(spark, warehouse):
    existing_df = make_df(
        spark, [(7, "DT20240301"), (9, "DT20240230")], SALE_DATE.schema
    )
    sales_df = sales(
        spark,
        make_sale(date_id="DT20240228"),
        make_sale(date_id="DT202411"),
        make_sale(date_id=None),
    )
    load_calendar(sales_df, existing_df, warehouse.calendar)
    days = warehouse.calendar.read_by_name().orderBy("calendar_date").collect()
    assert [(day.date_id, day.iso_weekday) for day in days] == [
        ("DT20240228", 3),
        ("DT20240229", 4),
        ("DT20240301", 5),
    ]
    assert [day.dim_date_key for day in days] == [10, 11, 7]


def test_late_arriving_sale_gets_version_keys_without_rekeying_other_members(
    spark, warehouse
):
    initial_rows = [("D1", "Acme", "DT20240201"), ("D2", "Other", "DT20240201")]
    for rows in (initial_rows, [*initial_rows, ("D1", "Acme", "DT20240115")]):
        build_history_star(make_dealer_sales(spark, *rows), warehouse)
    assert warehouse.history_fact.read().dropna().count() == 3
    before_df, after_df = (
        warehouse.history(DEALER).read(n).filter("dealer_id = 'D2'") for n in (0, 1)
    )
    assert to_multiset(before_df) == to_multiset(after_df)
