"""Maximum inner product search with adaptive dimension sampling.

After a random rotation, the squared distance between two unit vectors over their leading dimensions
gives an unbiased estimate of the full squared distance. Dimensions are therefore scanned in blocks,
and a candidate is pruned once a hypothesis test shows it cannot enter the query's top k. See
Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations" (2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm import arrays

TILE_SIZE = 256
MAX_PRODUCTS_PER_BATCH = 2**18
# Allow for float32 rounding error in distances, so that ties are resolved by exact scores.
TOLERANCE = 1e-5


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of non-zero rows, avoiding underflow and overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return matrix / max_abs / scaled_norms, (max_abs * scaled_norms)[:, 0]


class TopKCandidates:
    """Running top ``k`` candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.flatnonzero(arrays.run_start_mask(query_idx[order]))[:, None]
            + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_idx], scores[top_idx]

    def table(self, query_ids: np.ndarray) -> pa.Table:
        is_filled = self.scores > -np.inf
        query_id = np.repeat(query_ids, is_filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_id,
                "vec_id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )


@dataclass(frozen=True)
class Vectors:
    """Original vectors, their L2 norms, and their rotated unit vectors in column blocks."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]


@dataclass(frozen=True)
class DimensionScan:
    """A rotation, block end offsets, and an upper confidence bound on the distance fraction at each."""

    rotation: np.ndarray
    ends: np.ndarray
    shares: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, block_dimensions: int, deviations: float
    ) -> DimensionScan:
        """Create a scan that prunes candidates beyond ``deviations`` standard deviations."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )
        ends = np.append(
            np.arange(block_dimensions, dimensions, block_dimensions), dimensions
        )
        scanned_fraction = ends / dimensions
        bounds = (
            scanned_fraction
            * (1 + deviations * np.sqrt((1 - scanned_fraction) / (2 * ends))) ** 2
        )
        return cls(rotation, ends, np.minimum(bounds, 1).astype(np.float32))

    def prepare(self, table: pa.Table) -> Vectors:
        matrix = to_matrix(table["embedding"], len(self.rotation))
        unit_vectors, norms = normalize_rows(matrix)
        blocks = np.split(unit_vectors @ self.rotation, self.ends[:-1], axis=1)
        blocks = [np.ascontiguousarray(block, np.float32) for block in blocks]
        return Vectors(table["vec_id"].to_numpy(), matrix, norms, blocks)

    def search(
        self,
        queries: Vectors,
        query_rows: np.ndarray,
        vectors: Vectors,
        rows: np.ndarray,
        top_k: TopKCandidates,
    ) -> None:
        """Search the ``rows`` of one inverted list for each of ``query_rows``, updating ``top_k``."""
        for row_tile in np.split(rows, np.arange(TILE_SIZE, len(rows), TILE_SIZE)):
            for query_tile in np.split(
                query_rows, np.arange(TILE_SIZE, len(query_rows), TILE_SIZE)
            ):
                threshold = top_k.scores[query_tile, -1]
                query, row = self._survivors(
                    queries, query_tile, vectors, row_tile, threshold
                )
                n_batches = len(row) * len(self.rotation) // MAX_PRODUCTS_PER_BATCH + 1
                scores = [
                    (queries.matrix[query_batch] * vectors.matrix[row_batch]).sum(
                        axis=1
                    )
                    for query_batch, row_batch in np.array_split(
                        np.stack([query, row]), n_batches, axis=1
                    )
                ]
                top_k.offer(query, vectors.ids[row], np.concatenate(scores))

    def _survivors(
        self,
        queries: Vectors,
        query: np.ndarray,
        vectors: Vectors,
        row: np.ndarray,
        threshold: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs whose inner product may reach the query's ``threshold``."""
        with np.errstate(over="ignore"):
            min_cosine = (
                threshold[:, None] / queries.lengths[query, None] / vectors.lengths[row]
            )
            limit = (2 - 2 * min_cosine).astype(np.float32)
        left = queries.blocks[0][query]
        right = vectors.blocks[0][row]
        distance = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        is_candidate = distance <= limit * self.shares[0] + TOLERANCE
        keep = np.flatnonzero(
            is_candidate & (queries.ids[query, None] != vectors.ids[row])
        )
        query = query[keep // len(row)]
        row = row[keep % len(row)]
        distance = distance.take(keep)
        limit = limit.take(keep)
        for fraction, query_block, vector_block in zip(
            self.shares[1:], queries.blocks[1:], vectors.blocks[1:]
        ):
            difference = query_block.take(query, axis=0) - vector_block.take(
                row, axis=0
            )
            distance += np.einsum("ij,ij->i", difference, difference)
            keep = np.flatnonzero(distance <= limit * fraction + TOLERANCE)
            query = query[keep]
            row = row[keep]
            distance = distance[keep]
            limit = limit[keep]
        return query, row
