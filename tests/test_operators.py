"""Test the generic operators against brute-force implementations in plain Python."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import HealthCheck, example, given, strategies
from hypothesis import settings as search
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.operators.keys import NUM_KEY_BUCKETS, generate_surrogate_key
from forecourt.operators.medians import exact_medians
from forecourt.operators.merge import merge_rows
from forecourt.operators.running import running_max, running_sum, with_running_totals
from forecourt.schemas import BIGINT, DOUBLE, STRING, build_schema
from tests.support import NO_COALESCE_CONF, to_multiset, make_df, settings

nodes = strategies.integers(0, 25)
few_examples = search(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


def test_surrogate_keys_are_unique_compact_and_independent_of_partitioning(spark):
    members_df = spark.range(100_000).select(F.col("id").cast("string"))
    keys, repartitioned_keys = (
        dict(df.select("id", generate_surrogate_key(["id"], 2**40)).collect())
        for df in (members_df, members_df.repartition(3))
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 100_000
    assert (
        2**40
        < min(keys.values())
        <= max(keys.values())
        < 2**40 + 200_000 + NUM_KEY_BUCKETS
    )


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    colliding_rows = [
        ("a", None),
        (None, "a"),
        ("a|b", None),
        ("a", "b"),
        (None, None),
        ("", None),
    ]
    members_df = make_df(spark, colliding_rows, build_schema(id=STRING, name=STRING))
    assert members_df.select(
        generate_surrogate_key(["id", "name"], 0)
    ).distinct().count() == len(colliding_rows)


def test_running_aggregates_carry_across_range_partitions(spark):
    rng = random.Random(1)
    values = [None] * 200 + [
        rng.choice([None, rng.randrange(-50, 99)]) for _ in range(800)
    ]
    texts = [None if value is None else f"é{value}" for value in values]
    schema = build_schema(at=BIGINT, value=BIGINT, text=STRING)
    df = make_df(
        spark, zip(range(1000), values, texts, strict=True), schema
    ).repartition(5)

    result_df, totals = with_running_totals(
        df, ["at"], sum=running_sum("value"), top=running_max("text")
    )

    *prefix_sums, overall_sum = accumulate([0, *(value or 0 for value in values)])
    cumulative_max = accumulate(["", *(text or "" for text in texts)], max)
    *prefix_maxima, overall_max = (text or None for text in cumulative_max)
    actual = [(row.sum, row.top) for row in result_df.orderBy("at").collect()]
    assert actual == list(zip(prefix_sums, prefix_maxima, strict=True))
    assert totals == {"sum": overall_sum, "top": overall_max}


def test_medians_are_exact_for_narrow_and_wide_value_ranges(spark):
    rng = random.Random(2)
    groups = {
        "one": [5.0],
        "two": [1e-18, 9e18],
        "equal": [3.0] * 10,
        "odd": [rng.lognormvariate(0, 3) for _ in range(501)],
        "narrow": [1000 + rng.random() * 1e-6 for _ in range(500)],
        "neighbours": [1.0 + step * math.ulp(1.0) for step in range(9)]
        + [1.005, 1.00000001],
    }
    rows = [
        (None, 1.0),
        *((key, value) for key, values in groups.items() for value in values),
    ]
    medians_df = exact_medians(
        make_df(spark, rows, build_schema(key=STRING, price=DOUBLE)), "key", "price"
    )
    assert {row.key: (row.row_count, row.median) for row in medians_df.collect()} == {
        key: (len(values), statistics.median(values)) for key, values in groups.items()
    }


@few_examples
@given(strategies.lists(strategies.tuples(nodes, nodes), min_size=8, max_size=25))
@example(list(pairwise(random.Random(3).sample(range(300), 300))))
def test_connected_components_match_brute_force_set_union(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        make_df(spark, edges, build_schema(a=BIGINT, b=BIGINT))
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def reference_merge(target_rows: list[tuple], source_rows: list[tuple]) -> Counter:
    def get_matching_values(key) -> set:
        in_target = key is not None and any(
            key == target_key for target_key, _ in target_rows
        )
        return {
            value
            for source_key, value in source_rows
            if in_target and source_key == key
        }

    merged = Counter()
    for key, value in target_rows:
        if len(get_matching_values(key)) == 1:
            merged[key, get_matching_values(key).pop(), "matched"] += 1
        else:
            merged[
                key, value, "conflict" if get_matching_values(key) else "untouched"
            ] += 1
    for key, value in source_rows:
        if len(get_matching_values(key)) != 1:
            merged[
                key, value, "set_aside" if get_matching_values(key) else "inserted"
            ] += 1
    return merged


def test_merge_matches_reference_implementation(spark):
    rng = random.Random(4)
    target_rows, source_rows = (
        [
            (rng.randrange(100) or None, rng.choice([None, "", "a", "a"]))
            for _ in range(200)
        ]
        for _ in range(2)
    )
    target_rows.append((None, "a"))
    source_rows.append((None, "a"))
    input_dfs = (
        make_df(spark, rows, build_schema(key=BIGINT, value=STRING))
        for rows in (target_rows, source_rows)
    )
    assert to_multiset(merge_rows(*input_dfs, on=["key"])) == reference_merge(
        target_rows, source_rows
    )
