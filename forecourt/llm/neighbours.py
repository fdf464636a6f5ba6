"""Approximate maximum inner product search using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid, and the lists are partitioned
into bounded-size shards. Each query is routed to the shards of its nearest lists, where a
``DimensionScan`` prunes most candidates early. The number of lists to probe is calibrated to reach
the target recall against brute-force results for a sample of queries.

Both inputs have the columns ``vec_id`` and ``embedding``. A row is dropped if its id is null, or if
its vector is null, zero, or contains a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically greatest vector. Short vectors are zero-padded. Other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.corpus import with_shard
from forecourt.llm.dimension_scan import (
    DimensionScan,
    TopKCandidates,
    normalize_rows,
    to_matrix,
)
from forecourt.llm.runtime import map_batches, stored
from forecourt.operators.joins import lookup_join

SAMPLES_PER_LIST = 16
KMEANS_ITERATIONS = 10
MAX_SCORES_PER_BATCH = 2**21
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    sample_queries: int = 256,
    shard_rows: int = 16_384,
    block_queries: int = 2048,
    block_dimensions: int = 16,
    deviations: float = 3.0,
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``score`` for the approximate top ``k`` per ``query_id``.

    Scores are exact double-precision inner products, ties are broken by the smaller id, and a
    query's own id is excluded. Centroids are fitted on at most ``sample_rows`` vectors, and the
    probe count is calibrated to reach ``recall`` on at most ``sample_queries`` queries. Each task
    processes about ``shard_rows`` vectors and ``block_queries`` queries. The result is empty if
    there are no valid vectors or no valid queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need k >= 1 and 0 < recall <= 1")
    spark = vectors.sparkSession
    vectors = stored(_clean_vectors(vectors))
    queries = stored(_clean_vectors(queries))
    (n_vectors, vector_dims), (n_queries, query_dims) = _get_shape(vectors), _get_shape(
        queries
    )
    if not n_vectors or not n_queries:
        return _select_top_k(spark.createDataFrame([], _CANDIDATE_SCHEMA), k)
    dimensions = max(vector_dims, query_dims)

    sample = to_matrix(
        _sample_vectors(vectors, n_vectors, sample_rows)["embedding"], dimensions
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // SAMPLES_PER_LIST))
    centroids = spark.sparkContext.broadcast(
        _fit_centroids(normalize_rows(sample)[0], n_lists)
    )
    schema = f"{vectors.schema.toDDL()}, list long"
    indexed_df = stored(map_batches(vectors, partial(_assign_lists, centroids), schema))
    list_sizes = np.zeros(n_lists, np.int64)
    for list_id, size in indexed_df.groupBy("list").count().collect():
        list_sizes[list_id] = size

    query_sample = _sample_vectors(queries, n_queries, sample_queries)
    n_probes = _estimate_n_probes(indexed_df, query_sample, centroids.value, k, recall)
    route = partial(_route_queries, centroids, list_sizes, n_probes, k, shard_rows)
    routed_df = stored(
        map_batches(
            queries, route, f"{queries.schema.toDDL()}, shard long, lists array<long>"
        )
    )
    sharded_df = with_shard(
        indexed_df, "list", list_sizes, F.xxhash64("vec_id"), shard_rows
    )
    scan = DimensionScan.random(dimensions, block_dimensions, deviations)
    return _select_top_k(
        _search_shards(sharded_df, routed_df, scan, k, block_queries), k
    )


def measure_recall(
    results_df: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_queries: int = 1024,
) -> float:
    """Compute recall@k of ``results_df`` on a sample of up to ``sample_queries`` queries."""
    vectors = stored(_clean_vectors(vectors))
    queries = stored(_clean_vectors(queries))
    (n_vectors, vector_dims), (n_queries, query_dims) = _get_shape(vectors), _get_shape(
        queries
    )
    if not n_vectors or not n_queries:
        return 1.0
    query_sample = _sample_vectors(queries, n_queries, sample_queries, seed=1)
    exact_df = stored(
        _brute_force_search(vectors, query_sample, max(vector_dims, query_dims), k)
    )
    return 1 - exact_df.join(results_df, ["query_id", "vec_id"], "anti").count() / max(
        exact_df.count(), 1
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    grouped_by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return grouped_by_id.agg(F.max("embedding").alias("embedding"))


def _get_shape(df: DataFrame) -> tuple[int, int | None]:
    return tuple(df.agg(F.count("*"), F.max(F.size("embedding"))).first())


def _sample_vectors(
    df: DataFrame, n_rows: int, sample_size: int, seed: int = 0
) -> pa.Table:
    sample_key = F.xxhash64("vec_id", F.lit(seed)) / 2.0**64 + 0.5
    return (
        df.filter(sample_key * n_rows <= 1.1 * sample_size + 30)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def _fit_centroids(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means. Empty clusters keep their previous centroid."""
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = 1e-9 * centroids
        for batch in np.array_split(
            unit_vectors, len(unit_vectors) * n_lists // MAX_SCORES_PER_BATCH + 1
        ):
            assignments = (batch @ centroids.T).argmax(axis=1)
            sums += np.array(
                [np.bincount(assignments, column, n_lists) for column in batch.T]
            ).T
        centroids = normalize_rows(sums)[0]
    return centroids


def _split_batches(
    batches: Iterator[pa.RecordBatch], scores_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, MAX_SCORES_PER_BATCH // scores_per_row)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _centroid_similarities(
    batch: pa.RecordBatch | pa.Table, centroids: np.ndarray
) -> np.ndarray:
    return (
        normalize_rows(to_matrix(batch["embedding"], centroids.shape[1]))[0]
        @ centroids.T
    )


def _assign_lists(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, len(centroids.value)):
        yield batch.append_column(
            "list",
            pa.array(_centroid_similarities(batch, centroids.value).argmax(axis=1)),
        )


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, dimensions: int, k: int
) -> DataFrame:
    """Scan all vectors for the exact top ``k`` neighbours of a bounded set of queries."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["embedding"], dimensions)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(len(query_matrix), k)
        for batch in _split_batches(batches, len(query_matrix)):
            vec_ids = batch["vec_id"].to_numpy()
            scores = query_matrix @ to_matrix(batch["embedding"], dimensions).T
            scores[query_ids[:, None] == vec_ids] = -np.inf
            kth = -min(k, len(vec_ids))
            query_idx, row_idx = np.nonzero(
                scores >= np.partition(scores, kth, axis=1)[:, kth, None]
            )
            top_k.offer(query_idx, vec_ids[row_idx], scores[query_idx, row_idx])
        yield from top_k.table(query_ids).to_batches()

    return _select_top_k(map_batches(vectors, search_partition, _CANDIDATE_SCHEMA), k)


def _estimate_n_probes(
    indexed_df: DataFrame,
    queries: pa.Table,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many of the nearest lists to probe to reach ``recall`` on ``queries``."""
    exact_df = F.broadcast(
        _brute_force_search(indexed_df, queries, centroids.shape[1], k)
    )
    neighbours = indexed_df.select("vec_id", "list").join(exact_df, "vec_id").collect()
    list_ranks = np.argsort(
        np.argsort(-_centroid_similarities(queries, centroids), kind="stable")
    )
    ranks_by_query = dict(zip(queries["vec_id"].to_pylist(), list_ranks, strict=True))
    required_probes = [ranks_by_query[row.query_id][row.list] + 1 for row in neighbours]
    return int(
        np.quantile(required_probes or [len(centroids)], recall, method="higher")
    )


def _route_queries(
    centroids: Broadcast,
    sizes: np.ndarray,
    n_probes: int,
    k: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with the lists to probe in that shard.

    A query probes more than ``n_probes`` lists if needed to cover ``k`` rows other than its own.
    """
    list_offsets = arrays.lengths_to_offsets(sizes)
    first_shard = list_offsets[:-1] // shard_rows
    last_shard = (list_offsets[1:] - 1) // shard_rows
    n_shards = (last_shard - first_shard + 1) * (sizes > 0)
    for batch in _split_batches(batches, max(len(centroids.value), n_shards.sum())):
        ranked_lists = np.argsort(
            -_centroid_similarities(batch, centroids.value), kind="stable"
        )
        needs_more_rows = sizes[ranked_lists].cumsum(axis=1) - sizes[ranked_lists] <= k
        query_idx, list_rank = np.nonzero(
            needs_more_rows | (np.arange(len(sizes)) < n_probes)
        )
        list_ids = ranked_lists[query_idx, list_rank]
        probe_idx = arrays.parent_indices(n_shards[list_ids])
        route_keys = (
            arrays.concat_ranges(first_shard[list_ids], n_shards[list_ids]) * len(batch)
            + query_idx[probe_idx]
        )
        order = np.argsort(route_keys)
        unique_keys, route_idx = np.unique(route_keys[order], return_inverse=True)
        lists = arrays.list_column(
            route_idx, len(unique_keys), list_ids[probe_idx[order]]
        )
        shard_ids, row_idx = np.divmod(unique_keys, len(batch))
        yield batch.take(row_idx).append_column(
            "shard", pa.array(shard_ids)
        ).append_column("lists", lists)


def _search_shards(
    sharded_df: DataFrame,
    routed_df: DataFrame,
    scan: DimensionScan,
    k: int,
    block_queries: int,
) -> DataFrame:
    """Find each query's top ``k`` per shard, replicating the shard for each block of queries."""

    def search_shard(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        top_k = TopKCandidates(len(queries), k)
        if len(vectors) and len(queries):
            candidates = scan.prepare(vectors)
            prepared_queries = scan.prepare(queries)
            list_ids = vectors["list"].to_numpy()
            query_lists = queries["lists"].combine_chunks()
            query_idx = arrays.parent_indices(query_lists.value_lengths().to_numpy())
            probed_lists = query_lists.flatten().to_numpy()
            for list_id in np.intersect1d(list_ids, probed_lists):
                row_idx = np.flatnonzero(list_ids == list_id)
                scan.search(
                    prepared_queries,
                    query_idx[probed_lists == list_id],
                    candidates,
                    row_idx,
                    top_k,
                )
        return top_k.table(queries["vec_id"].to_numpy())

    block_counts_df = stored(
        routed_df.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    query_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    vector_groups, query_groups = (
        lookup_join(df, block_counts_df, "shard", "inner")
        .select(*df.columns, block.alias("block"))
        .groupBy("shard", "block")
        for df, block in ((sharded_df, all_blocks), (routed_df, query_block))
    )
    return vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, _CANDIDATE_SCHEMA
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
