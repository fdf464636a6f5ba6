from __future__ import annotations

from collections import Counter

import pytest

from forecourt.audits.star import find_invalid_foreign_keys
from forecourt.operators.merge import merge_rows
from forecourt.operators.silver import to_silver
from forecourt.operators.star import StarSchema
from forecourt.plans import star as star_jobs
from forecourt.plans.facts import (
    MergeConflictError,
    diff_versions,
    load_facts,
    sync_fact_grain,
    version_totals,
)
from forecourt.plans.rekey import assign_unknown_members, collapse_repeated_members
from forecourt.plans.star import build_wide, publish_star, refresh_star, rename_in_wide
from forecourt.queries.star import catalog_setup
from forecourt.schemas import (
    BOOLEAN,
    BRANCH,
    DEALER,
    FACT,
    FACT_KEYS,
    ADDITIVE_MEASURES,
    HEADER_NAMES,
    MODEL,
    SALE_DATE,
    STRING,
)
from forecourt.sources.catalog import drop_namespace
from tests.support import (
    SimulatedCrash,
    to_multiset,
    make_df,
    make_sale,
    sales,
    stopping_before_publish,
)


def facts(spark, *rows):
    """Build a fact DataFrame from (branch key, revenue) pairs, with other keys and units set to 1."""
    return make_df(
        spark, [(key, 1, 1, 1, revenue, 1, revenue) for key, revenue in rows], FACT
    )


@pytest.fixture
def gold(spark, warehouse):
    """Return a warehouse in which branch B1 has two surrogate keys."""
    members = {
        BRANCH: [(1, "B1", "North"), (2, "B1", "Nord"), (3, "B2", "South")],
        DEALER: [(1, "D1", "Acme")],
        MODEL: [(1, "Van-1", "Van")],
        SALE_DATE: [(1, "DT20240101")],
    }
    dimensions = {
        dim: make_df(spark, rows, dim.schema) for dim, rows in members.items()
    }
    publish_star(
        StarSchema(facts(spark, (2, 10), (3, 20), (3, 20)), dimensions), warehouse
    )
    return warehouse


def test_merge_labels_each_row_with_its_outcome(spark):
    target_df = facts(spark, (1, 10), (1, 11), (2, 20), (3, 30), (None, 40), (6, 60))
    updates = [(1, 15), (1, 15), (2, 25), (2, None), (6, None)]
    source_df = facts(spark, *updates, (None, 40), (5, 50), (5, 51))
    assert to_multiset(
        merge_rows(target_df, source_df, FACT_KEYS), BRANCH.key, "revenue", "outcome"
    ) == {
        (1, 15, "matched"): 2,
        (2, 20, "conflict"): 1,
        (2, 25, "set_aside"): 1,
        (2, None, "set_aside"): 1,
        (3, 30, "untouched"): 1,
        (None, 40, "untouched"): 1,
        (None, 40, "inserted"): 1,
        (5, 50, "inserted"): 1,
        (5, 51, "inserted"): 1,
        (6, None, "matched"): 1,
    }


def test_null_safe_merge_matches_null_keys(spark):
    merged_df = merge_rows(
        facts(spark, (None, 1)), facts(spark, (None, 2)), FACT_KEYS, null_safe=True
    )
    assert to_multiset(merged_df, "revenue_per_unit", "outcome") == {
        (2.0, "matched"): 1
    }


def test_merge_without_conflict_table_rejects_conflicts_but_accepts_exact_duplicates(
    spark, gold
):
    sale, conflicting_sale = (
        make_sale(branch_id="B2", revenue=revenue) for revenue in (21, 22)
    )
    with pytest.raises(MergeConflictError, match="'dim_branch_key': 3"):
        load_facts(
            sales(spark, sale, conflicting_sale), gold.read_dimensions(), gold.fact
        )
    assert len(gold.fact.history()) == 1

    load_facts(sales(spark, sale, sale), gold.read_dimensions(), gold.fact)
    assert to_multiset(gold.fact.read_by_name(), "revenue") == {10: 1, 21: 2}


def test_applying_change_feed_reproduces_next_version(spark, gold):
    sales_df = sales(
        spark,
        make_sale(),
        make_sale(branch_id="B2", revenue=21),
        make_sale(branch_id="unknown"),
    )
    load_facts(sales_df, gold.read_dimensions(), gold.fact, gold.fact_conflicts)

    row_counts = to_multiset(gold.fact.read(0), *FACT_KEYS, *ADDITIVE_MEASURES)
    for *fact, count_before, count_after in diff_versions(gold.fact, 0, 1).collect():
        row_counts[tuple(fact)] += count_after - count_before
    assert row_counts == to_multiset(gold.fact.read(1), *FACT_KEYS, *ADDITIVE_MEASURES)


def test_restore_rolls_back_bad_load_and_keeps_its_version_readable(spark, gold):
    gold.fact.append(facts(spark, (1, 1000)))
    gold.fact.restore(0)
    assert to_multiset(gold.fact.read_by_name()) == to_multiset(gold.fact.read(0))
    assert sorted(to_multiset(version_totals(gold.fact))) == [
        (0, "publish", False, 3, 50, 3),
        (1, "append", False, 4, 1050, 4),
        (2, "restore", True, 3, 50, 3),
    ]


def test_fact_grain_sync_is_idempotent(spark, gold):
    tables = (gold.fact, gold.fact_deletions)
    outcomes = []
    for _ in range(2):
        sync_fact_grain(
            sales(spark, make_sale(), make_sale()), gold.read_dimensions(), *tables
        )
        assert to_multiset(gold.fact.read(), BRANCH.key, *ADDITIVE_MEASURES) == {
            (1, 200, 2): 1
        }
        outcome_counts = (
            to_multiset(table.read(outcome=STRING), "outcome") for table in tables
        )
        outcomes.append(sum(outcome_counts, Counter()))
    assert outcomes == [{"inserted": 1, "deleted": 2}, {"unchanged": 1}]


def test_member_deduplication_preserves_referential_integrity(gold):
    for table in (gold.fact, gold.dimensions[BRANCH]):
        with pytest.raises(SimulatedCrash), stopping_before_publish(table):
            collapse_repeated_members(gold)
        assert find_invalid_foreign_keys(gold.read_star()).isEmpty()

    collapse_repeated_members(gold)
    assert to_multiset(gold.dimensions[BRANCH].read(), BRANCH.key) == {1: 1, 3: 1}
    repaired_df = gold.fact.read(is_rekeyed=BOOLEAN)
    assert to_multiset(repaired_df, BRANCH.key, "is_rekeyed") == {
        (1, False): 1,
        (3, False): 2,
    }


def test_null_and_orphaned_keys_map_to_one_unknown_member_after_crash(spark, gold):
    gold.fact.replace(facts(spark, (1, 10), (None, 20), (4, 30)))
    with pytest.raises(SimulatedCrash), stopping_before_publish(gold.fact):
        assign_unknown_members(gold)
    assign_unknown_members(gold)

    assert find_invalid_foreign_keys(gold.read_star()).isEmpty()
    assert to_multiset(gold.dimensions[BRANCH].read().filter("branch_id IS NULL")) == {
        (5, None, None): 1
    }
    repaired = to_multiset(
        gold.fact.read(is_rekeyed=BOOLEAN), BRANCH.key, "revenue", "is_rekeyed"
    )
    assert repaired == {(1, 10, False): 1, (5, 20, True): 1, (5, 30, True): 1}


def test_publishing_star_with_column_aliases_is_all_or_nothing(gold):
    aliases = HEADER_NAMES | {"revenue_per_unit": "RevenuePerUnit"}
    star = gold.read_star()
    dimensions = {
        dim: df.withColumnsRenamed(aliases) for dim, df in star.dimensions.items()
    }
    aliased_facts_df = star.facts.withColumnsRenamed(aliases)
    expected = to_multiset(star.wide())

    with pytest.raises(ValueError, match="units_sold"):
        publish_star(StarSchema(aliased_facts_df.drop("Units_Sold"), dimensions), gold)
    publish_star(StarSchema(aliased_facts_df, dimensions), gold)
    assert to_multiset(gold.read_star().wide()) == expected
    assert {
        len(table.history()) for table in (gold.fact, *gold.dimensions.values())
    } == {2}


def test_wide_table_rename_is_idempotent(spark, gold):
    build_wide(gold.read_star(), gold.wide)
    for is_first_run in (True, False):
        rename_in_wide(sales(spark, make_sale(branch_name=None)), gold.wide)
        actual = to_multiset(
            gold.wide.read(is_updated=BOOLEAN), "branch_name", "is_updated"
        )
        assert actual == {(None, is_first_run): 1, ("South", False): 2}


def test_refresh_does_not_duplicate_renamed_sales_or_reuse_keys(spark, gold):
    sales_df = sales(
        spark, make_sale(), make_sale(branch_name="Nord"), make_sale(branch_id=None)
    )
    refresh_star(to_silver(sales_df), gold)
    branches = to_multiset(gold.read_star().wide(), "branch_id", "branch_name")
    assert branches == {("B1", "North"): 2, (None, None): 1}
    assert min(to_multiset(gold.fact.read(), BRANCH.key)) > 3


def test_refresh_publishes_nothing_when_validation_fails(spark, gold, monkeypatch):
    monkeypatch.setattr(star_jobs, "facts_of", lambda *_, **__: facts(spark, (-1, 10)))
    with pytest.raises(RuntimeError, match="not published"):
        refresh_star(to_silver(sales(spark, make_sale())), gold)
    assert {
        len(table.history()) for table in (gold.fact, *gold.dimensions.values())
    } == {1}


@pytest.fixture
def plain_namespaces(spark):
    """Drop the unprefixed namespaces on teardown, since all tests share one catalog."""
    yield
    for name in ("silver", "gold"):
        drop_namespace(spark, name)


def test_catalog_setup_is_idempotent(spark, datasets, tmp_path, plain_namespaces):
    dataset_dir = str(datasets / "sf0.001")
    first, second = (
        to_multiset(catalog_setup(spark, dataset_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second
    assert spark.catalog.databaseExists("silver")
    assert all(
        str(tmp_path) in file for file in spark.table("gold.fact_sales").inputFiles()
    )
