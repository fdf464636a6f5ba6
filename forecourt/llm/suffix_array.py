"""Suffix array construction using the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from __future__ import annotations

import numpy as np

from forecourt.llm.arrays import run_start_mask

# Three ranks must fit in a single 64-bit sort key.
MAX_LENGTH = 3_000_000


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte string's suffixes in lexicographic order."""
    if len(text) > MAX_LENGTH:
        raise ValueError(f"a shard may hold {MAX_LENGTH} bytes, not {len(text)}")
    return _sort_suffixes(text.astype(np.int64) + 1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(symbols.max()) + 1
    pairs = text[:-1] * base + text[1:]

    # Sort and rank the sampled triples. The mod-1 half always ends in padding, which stops suffix
    # comparisons from crossing into the mod-2 half during the recursive sort.
    mod1_positions = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[2:][sample]
    order = _fast_argsort(triples)
    is_new_triple = run_start_mask(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = _sort_suffixes(triple_ranks)
    if mod1_positions[-1] == size:
        order = order[1:]
    sorted_sample = sample[order]
    is_mod1 = order < len(mod1_positions)
    n_ranks = len(sorted_sample) + 1
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, n_ranks)

    # Merge by rank: advancing a mod-0 suffix and a sampled suffix by one or two symbols puts both
    # at sampled positions.
    shift1_keys = text[:size] * n_ranks + rank[1 : size + 1]
    shift2_keys = pairs[:size] * n_ranks + rank[2 : size + 2]
    sorted_mod0 = 3 * _fast_argsort(shift1_keys[::3])
    merge_positions = (
        np.arange(len(sorted_mod0))
        + np.searchsorted(
            shift1_keys[sorted_sample.compress(is_mod1)], shift1_keys[sorted_mod0]
        )
        + np.searchsorted(
            shift2_keys[sorted_sample.compress(~is_mod1)], shift2_keys[sorted_mod0]
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = sorted_mod0
    merged[np.flatnonzero(merged < 0)] = sorted_sample
    return merged


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using the much faster ``np.sort`` if key and index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
