from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.queries import suffix_array_dedup
from forecourt.llm.suffix_array import build_suffix_array
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import documents, make_edge_case_rows, generate_text


def brute_force(rows: list[tuple], length: int) -> Counter:
    """Return each row's ID, size, removed spans and kept bytes, using a set of seen substrings."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
            seen.add(data[start : start + length])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results[doc_id, text] = (doc_id, len(data), tuple(spans), kept_bytes)
    return Counter(results[row] for row in rows)


def run_deduplication(spark, rows: list[tuple], *options: int) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_duplicate_substrings(
            documents(spark, rows), *options
        ).collect()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes))
def test_suffixes_are_sorted(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_sorts_large_shard_when_index_does_not_fit_in_sort_key():
    random_bytes = random.Random(0).randbytes(90_000)
    text = random_bytes + random_bytes[:3000]
    actual = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert actual == sorted(
        range(len(text)), key=lambda start: text[start : start + 3001]
    )


def test_matches_brute_force_on_duplicates_periodic_text_and_edge_cases(spark):
    passage = generate_text(1, 60)
    rows = [
        (5, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (3, f"{passage}!{generate_text(4, 20)}{passage}"),
        (7, passage[:99]),
        (8, passage[:100]),
        (9, passage[99:160]),
        (10, "ab" * 51),
        (11, "é" * 300),
        (12, generate_text(908, 30_000)[40_000:90_000]),
        (None, passage),
        *make_edge_case_rows(),
    ]
    assert run_deduplication(spark, rows) == brute_force(rows, 100)


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(1, 2**20), (13, 2**20), (13, 60)]
)
def test_dense_overlaps_match_brute_force_regardless_of_anchor_skew(
    spark, length, anchor_bytes
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(150)]
    assert run_deduplication(spark, rows, length, anchor_bytes) == brute_force(
        rows, length
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_deduplication(spark, [])


def test_query_digests_match_brute_force(spark, datasets):
    rows = pq.read_table(datasets / "sf0.001" / "documents.parquet").to_pylist()
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(
            [(r["doc_id"], r["text"]) for r in rows], 100
        )
    }
    actual = suffix_array_dedup(spark, str(datasets / "sf0.001")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
