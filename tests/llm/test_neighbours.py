from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.dimension_scan import DimensionScan, TopKCandidates
from forecourt.llm.neighbours import measure_recall, find_nearest_neighbours
from forecourt.llm.queries import embedding_neighbours
from tests.llm.support import table


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def recall(results: list, matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Assert that scores and ranks are correct, then return recall@k against exact search."""
    hits = 0
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        scores[query_id] = -math.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(query_ids)


def test_scan_prunes_most_candidates_with_high_recall(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(4000, 64))
    scan = DimensionScan.random(64, 16, 3.0)
    top_k = TopKCandidates(50, 10)
    offered = []
    vectors = scan.prepare(
        pa.table({"vec_id": range(4000), "embedding": matrix.tolist()})
    )
    original_offer = top_k.offer
    monkeypatch.setattr(
        top_k, "offer", lambda *args: (offered.extend(args[0]), original_offer(*args))
    )
    scan.search(vectors, np.arange(50), vectors, np.arange(50, 4000), top_k)

    ground_truth = np.argsort(-matrix[:50] @ matrix[50:].T)[:, :10] + 50
    assert (
        sum(
            len({*actual} & {*expected})
            for actual, expected in zip(top_k.ids, ground_truth)
        )
        >= 490
    )
    assert len(offered) < 0.1 * 50 * 3950
    assert scan.shares[0] < 0.6


def test_finds_neighbours_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, size=(1500, 1))
    matrix[::3] = np.arange(24) % 4 - 1.5
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = find_nearest_neighbours(
        vectors_df,
        queries_df,
        k=8,
        sample_rows=400,
        sample_queries=64,
        shard_rows=200,
        block_queries=40,
    )
    expected = recall(result_df.collect(), matrix, range(0, 1500, 10), 8)
    assert expected >= 0.9
    assert measure_recall(result_df, vectors_df, queries_df, k=8) == pytest.approx(
        expected, abs=0.01
    )


def test_query_in_small_inverted_list_returns_k_neighbours(spark):
    basis_vectors = np.eye(12).tolist()
    vectors_df = embeddings(
        spark, enumerate([basis_vectors[0]] * 9 + basis_vectors[1:] * 36)
    )
    result_df = find_nearest_neighbours(vectors_df, vectors_df, k=12, recall=0.9)
    assert result_df.count() == 12 * vectors_df.count()


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (13, [2.0, 5.0]),
        (12, [2.0]),
        (14, [-1e-200, 0.0]),
    ]
    vectors_df = embeddings(
        spark,
        [*enumerate(invalid_vectors), (None, [9.0, 9.0]), (13, [1.0]), *valid_rows],
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 10")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (10, 1, 12, 2.0),
        (10, 2, 13, 2.0),
        (10, 3, 14, -1e-200),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_query_meets_recall_target_on_full_table(spark, datasets):
    source_table = pq.read_table(datasets / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(source_table["embedding"].to_pylist())
    result_df = embedding_neighbours(spark, str(datasets / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result_df.collect(), matrix, range(0, len(matrix), 20), 20) >= 0.93
