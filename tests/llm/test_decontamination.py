from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_contamination,
)
from forecourt.llm.edit_distance import (
    min_edit_distance,
    min_edit_distances,
    build_match_masks,
)
from forecourt.llm.runtime import stored
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import NO_BROADCAST_CONF, to_multiset, get_physical_plan
from tests.support import settings as session_settings

# The benchmark items and their deliberately corrupted copies are synthetic.
ITEM = generate_text(1, 30)
OTHER_ITEM = generate_text(2, 25, "de")


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_char != text_char),
                )
            )
    return min(row)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    short_pattern = (pattern * 64)[:64] if len(pattern) % 2 else pattern[:64]
    masks = (
        np.array([build_match_masks(short_pattern)[char]], np.uint64) for char in text
    )
    assert min_edit_distances(np.array([len(short_pattern)]), masks) == [
        reference_edit_distance(short_pattern, text)
    ]


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.3])
def test_matcher_finds_exactly_the_matches_within_error_rate(error_rate):
    rng = random.Random(0)
    items = [generate_text(seed, n_words) for seed, n_words in enumerate([5, 12, 26])]
    texts = []
    for seed in range(45):
        item = items[seed % 3]
        edited_item = apply_random_edits(
            item, max(int(len(item) * error_rate) + rng.randint(-1, 2), 0), rng
        )
        texts.append(
            generate_text(seed + 9, seed % 4)
            + edited_item
            + generate_text(seed + 99, seed % 2)
        )
    expected = [
        [
            {"item_id": item_id, "distance": distance}
            for item_id, item in enumerate(items)
            if (distance := reference_edit_distance(item, re.sub(" +", " ", text)))
            <= len(item) * error_rate
        ]
        for text in texts
    ]
    assert any(expected) and not all(expected)
    assert (
        ItemMatcher([0, 1, 2], items, error_rate).matches(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("block_length", [10**6, 120])
def test_finds_contamination_among_edge_cases_in_single_or_multiple_passes(
    spark, block_length
):
    rows = [
        (1, f"{generate_text(3, 20_000)} {ITEM}"),
        (2, ITEM.upper().replace(" ", ",\n ")),
        (3, f"{OTHER_ITEM} {ITEM[:40]}qq{ITEM[40:]}"),
        (4, ITEM[:80]),
        (5, ITEM[80:]),
        *make_edge_case_rows(),
    ]
    items_df = benchmark(
        spark, [(7, ITEM), (7, ITEM), (None, OTHER_ITEM), (8, None), (9, ""), (6, "th")]
    )
    results = find_contamination(
        documents(spark, rows), items_df, block_length=block_length
    ).collect()
    assert len(results) == len(rows)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in results if row.matches
    } == {
        1: [(7, 0)],
        2: [(7, 0)],
        3: [(None, 0), (7, 2)],
    }


def test_drop_contaminated_preserves_clean_rows_and_evaluates_udf_once(spark):
    clean_df = documents(spark, make_edge_case_rows(100))
    result_df = drop_contaminated(
        clean_df.union(documents(spark, [(1, ITEM)])), benchmark(spark, [(1, ITEM)])
    )
    assert to_multiset(result_df) == to_multiset(clean_df)
    plan = get_physical_plan(drop_contaminated(clean_df, benchmark(spark, [(1, ITEM)])))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("sizes", [{}, NO_BROADCAST_CONF])
def test_multiple_passes_materialize_matches_but_not_documents(
    spark, monkeypatch, sizes
):
    materialized_dfs = []

    def spy_on_stored(df):
        materialized_dfs.append(stored(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("forecourt.llm.decontamination.stored", spy_on_stored)
    clean_df = documents(spark, make_edge_case_rows(100))
    contaminated_df = documents(
        spark, [(1, ITEM), (906, OTHER_ITEM), *[(None, OTHER_ITEM)] * 50]
    )
    items_df = benchmark(spark, [(1, ITEM), (2, OTHER_ITEM)])
    with session_settings(spark, sizes):
        assert to_multiset(
            drop_contaminated(
                clean_df.union(contaminated_df), items_df, block_length=100
            )
        ) == to_multiset(clean_df)
    assert [df.count() for df in materialized_dfs] == [2, 2]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, ITEM)])
    items_df = benchmark(spark, [(1, ITEM)])
    assert find_contamination(documents(spark, []), items_df).collect() == []
    assert (
        collect_by_doc_id(find_contamination(docs_df, benchmark(spark, [])))[1].matches
        == []
    )
