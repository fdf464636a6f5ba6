"""Test physical plans for scalability: column pruning, predicate pushdown and few shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from forecourt.operators.as_of import with_versions_as_of
from forecourt.operators.deliveries import validate_lines
from forecourt.operators.facts import facts_of, upsert_latest_facts
from forecourt.operators.keys import get_max_keys
from forecourt.operators.merge import merge_rows
from forecourt.plans.by_date import filter_by_dates, period_of
from forecourt.plans.facts import load_facts
from forecourt.queries.dataset import BRONZE, DELIVERIES, FACT, Dataset
from forecourt.reports.dealers import branch_pareto
from forecourt.reports.sales import branch_years
from forecourt.schemas import FACT_KEYS, RENAMABLE_DIMENSIONS, STRING, build_schema
from tests.support import MONDAY, make_df, get_physical_plan, make_sale, sales


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, str(datasets / "sf0.001"))


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan: str) -> list[set[str]]:
    """Return the columns read by each scan, excluding Spark-generated ones (prefixed with ``_``)."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"\b([a-z]\w*):", schema)) for schema in schemas]


def with_read_counter(df, column: str):
    """Return an instrumented DataFrame and an accumulator that counts its row reads."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(
        lambda _: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.filter(count_udf(column)), read_count


def test_fact_merge_scans_sales_at_most_twice(spark, awkward, nothing_is_small):
    data = Dataset(spark, awkward)
    warehouse, (sales_df, read_count) = data.sandbox(FACT), with_read_counter(
        data.read(BRONZE), "date_id"
    )
    load_facts(sales_df, data.dimensions(), warehouse.fact, warehouse.fact_conflicts)
    assert read_count.value == 2 * data.read(BRONZE).count()


def test_get_max_keys_scans_facts_once_for_all_dimensions(data):
    facts_df, read_count = with_read_counter(data.read(FACT), "revenue")
    max_keys = get_max_keys(data.dimensions(), facts_df)
    assert read_count.value == data.read(FACT).count()
    for dimension, members_df in data.dimensions().items():
        keys_df = members_df.select(dimension.key).union(
            data.read(FACT).select(dimension.key)
        )
        assert max_keys[dimension] == keys_df.agg(F.max(dimension.key)).first()[0]


def test_micro_batch_upsert_shuffles_once(data, nothing_is_small):
    batch_df = data.read(FACT).withColumn("loaded_at", F.lit(MONDAY))
    assert (
        steps(get_physical_plan(upsert_latest_facts(batch_df, batch_df))).count(
            "Exchange"
        )
        == 1
    )


def test_both_slice_bounds_are_pushed_down_to_parquet(data):
    plan = get_physical_plan(data.sale_source().between("DT1", "DT9"))
    assert "GreaterThan(date_id,DT1), LessThanOrEqual(date_id,DT9)" in plan


def test_date_filter_range_is_pushed_down_to_parquet(spark, data):
    dates_df = make_df(
        spark, [("DT3",), ("DT1",), ("DT2",)], build_schema(date_id=STRING)
    )
    plan = get_physical_plan(filter_by_dates(data.read(BRONZE), dates_df))
    assert "GreaterThanOrEqual(date_id,DT1), LessThanOrEqual(date_id,DT3)" in plan


def test_silver_and_facts_with_small_dimensions_need_no_shuffle(data):
    assert "Exchange" not in steps(
        get_physical_plan(facts_of(data.silver(), data.dimensions()))
    )


def test_fact_merge_shuffles_once(data):
    merged_df = merge_rows(
        data.read(FACT), facts_of(data.silver(), data.dimensions()), FACT_KEYS
    )
    assert steps(get_physical_plan(merged_df)).count("Exchange") == 1


def test_line_validation_splits_each_line_once_and_shuffles_only_headers(data):
    plan = get_physical_plan(validate_lines(data.read(DELIVERIES)))
    assert plan.count("split(line_text") == 1
    assert steps(plan).count("Exchange") == 1


def test_branch_report_reads_only_required_columns(data):
    assert columns_read(get_physical_plan(branch_years(data.silver()))) == [
        {"sale_year", "branch_name", "revenue", "units_sold"}
    ]


def test_salted_join_preserves_column_pruning(spark, awkward, nothing_is_small):
    plan = get_physical_plan(Dataset(spark, awkward).star().facts_by(["dealer_id"]))
    assert "_salt" in plan
    assert "BroadcastExchange" not in steps(plan)
    assert columns_read(plan) == [
        {"dim_dealer_key", "revenue", "units_sold"},
        {"dim_dealer_key", "dealer_id"},
    ]


def test_branch_ranking_avoids_single_partition_shuffle(data):
    assert "SinglePartition" not in get_physical_plan(branch_pareto(data.star()))


def test_partition_lookup_avoids_per_row_regex(spark, warehouse):
    warehouse.bronze.replace(sales(spark, make_sale(), make_sale(date_id="DT20240201")))
    plans = []

    def capture_plan_and_filter(df):
        plans.append(get_physical_plan(df))
        return df.filter("date_id = 'DT20240201'")

    assert list(
        map(period_of, warehouse.bronze.folders_holding(capture_plan_and_filter))
    ) == ["2024-02"]
    assert "regexp" not in plans[0]


def test_as_of_join_does_not_shuffle_full_version_history_with_each_sale(
    spark, nothing_is_small
):
    sales_df = sales(
        spark, make_sale(), make_sale(date_id="DT20240201", branch_name="South")
    )
    valid_from = F.col("date_id").alias("valid_from")
    joined_df = with_versions_as_of(
        sales_df,
        {
            d: sales_df.select(*d.member_columns, valid_from)
            for d in RENAMABLE_DIMENSIONS
        },
    )
    shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput.*revenue.*",
        get_physical_plan(joined_df),
        re.MULTILINE,
    )
    assert len(shuffles) == 2
    assert not any("_timeline" in columns for columns in shuffles)
    assert sorted(row.branch_then.branch_name for row in joined_df.collect()) == [
        "North",
        "South",
    ]
