"""Bit-parallel minimum edit distance between a pattern and any substring of a text.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (1999). Bit ``i`` of ``v_pos`` or ``v_neg`` marks a vertical delta of +1 or -1 from row
``i`` to the next in the current DP column; ``h_pos`` and ``h_neg`` mark the horizontal deltas.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def build_match_masks(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each symbol to a bitmask of its positions in the pattern."""
    masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    if not pattern:
        return 0
    masks = build_match_masks(pattern)
    last_bit = len(pattern) - 1
    pattern_mask = v_pos = 2 ** len(pattern) - 1
    v_neg, min_distance = 0, len(pattern)
    distance = min_distance
    for symbol in text:
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            masks[symbol], v_pos & pattern_mask, v_neg
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        if distance < min_distance:
            min_distance = distance
            if not min_distance:
                break
    return min_distance


def min_edit_distances(
    lengths: np.ndarray, columns: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute a vectorized ``min_edit_distance`` for patterns of 1 to 64 symbols.

    Each array in ``columns`` holds every pattern's match mask for the next symbol of its own text.
    """
    min_distance = distance = lengths.astype(np.uint64)
    last_bit = distance - 1
    v_pos = ~np.zeros_like(distance)
    v_neg = np.zeros_like(distance)
    for matches in columns:
        v_pos, v_neg, h_pos, h_neg = _advance_column(matches, v_pos, v_neg)
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance.astype(np.int64)


def _advance_column(
    matches: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the vertical and horizontal delta bit vectors for the next DP column."""
    diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos << 1
    return (
        h_neg << 1 | ~(diag_zero | h_pos_shifted),
        h_pos_shifted & diag_zero,
        h_pos,
        h_neg,
    )
