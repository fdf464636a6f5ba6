"""Hierarchical index for finding 64-bit fingerprints within a small Hamming distance.

Neighbours in Gray code order differ in few bits. Each node of a binary tree over that order stores
the bits common to all fingerprints in its subtree, as a mask and a pattern. A child's mask is a
superset of its parent's, so the distance between two nodes is a lower bound for their descendants,
and a pair of subtrees can be pruned once it exceeds the threshold. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIR_BATCH_SIZE = 2**15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """An index of distinct unsigned fingerprints. Results are indices into ``self.fingerprints``."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = pattern = fingerprints[np.argsort(gray_rank(fingerprints))]
        mask = ~np.zeros_like(pattern)
        self._levels = [(mask, pattern)]
        while len(mask) > 1:
            left = np.arange(0, len(mask), 2)
            right = np.minimum(left + 1, len(mask) - 1)
            mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
            pattern = pattern[left] & mask
            self._levels.append((mask, pattern))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair within Hamming distance ``max_distance`` once, in bounded batches."""
        # Any two fingerprints descend from exactly one pair of sibling nodes.
        stack = [
            (level, np.arange(0, len(mask) - 1, 2), np.arange(1, len(mask), 2))
            for level, (mask, _) in enumerate(self._levels)
        ]
        while stack:
            level, left, right = stack.pop()
            mask, pattern = self._levels[level]
            distances = np.bitwise_count(
                (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
            )
            candidates = np.flatnonzero(distances <= max_distance)
            for start in range(0, len(candidates), PAIR_BATCH_SIZE):
                batch = candidates[start : start + PAIR_BATCH_SIZE]
                if level == 0:
                    yield left[batch], right[batch]
                else:
                    stack.append(
                        (level - 1, *self._children(level, left[batch], right[batch]))
                    )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component."""
        root = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (needs_merge := root[left] != root[right]).any():
                left = root[left[needs_merge]]
                right = root[right[needs_merge]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := root[root], root):
                    root = grandparent
        return root

    def _children(
        self, level: int, left: np.ndarray, right: np.ndarray
    ) -> list[np.ndarray]:
        left_children = (2 * left + [[0], [0], [1], [1]]).ravel()
        right_children = (2 * right + [[0], [1], [0], [1]]).ravel()
        in_bounds = right_children < len(self._levels[level - 1][0])
        return [left_children[in_bounds], right_children[in_bounds]]
