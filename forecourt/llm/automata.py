"""Infer probabilistic automata from example strings by merging prefix tree states.

This follows ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State
Merging Method", 1994). A character-level tree of random strings would have one example per state,
so transitions are keyed by character class (digit, lowercase, uppercase, or any other single byte),
while each state counts the exact bytes it emits. This learns both fixed prefixes and alphabets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from forecourt.llm import arrays

END_SYMBOL = 256
MAX_STRING_LENGTH = 256
SIGNIFICANCE = 0.05

# Map each symbol to the smallest byte in its character class.
_SYMBOL_CLASS = np.arange(END_SYMBOL + 1)
for _first, _last in (b"09", b"az", b"AZ"):
    _SYMBOL_CLASS[_first : _last + 1] = _first
_CLASS_STARTS = np.unique(_SYMBOL_CLASS)


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(
        default_factory=lambda: np.zeros(END_SYMBOL + 1, np.int32)
    )
    following: dict[int, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transition and cost (in bits) tables indexed by state and symbol. The start state is 0."""

    following: np.ndarray
    cost: np.ndarray

    @classmethod
    def infer(cls, examples: Iterable[bytes]) -> Automaton:
        """Learn an automaton from examples. Long examples are split into chunks, as in ``bits``."""
        states = [_build_prefix_tree(examples)]
        while frontier := _get_frontier(states):
            parent, symbol = max(
                frontier, key=lambda edge: edge[0].following[edge[1]].counts.sum()
            )
            state = parent.following[symbol]
            if compatible := [
                other for other in states if _are_compatible(other, state)
            ]:
                parent.following[symbol] = max(
                    compatible, key=lambda other: _log_likelihood(other, state)
                )
                _merge_states(parent.following[symbol], state)
            else:
                states.append(state)
        return cls._from_states(states)

    @classmethod
    def _from_states(cls, states: list[_State]) -> Automaton:
        """Build the tables, routing unseen transitions to an extra unigram fallback state."""
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = np.full((len(states) + 1, END_SYMBOL + 1), len(states))
        for state, state_id in state_ids.items():
            for symbol, target in state.following.items():
                transitions[state_id, _SYMBOL_CLASS == symbol] = state_ids[target]
        counts = np.array(
            [*(state.counts for state in states), np.zeros(END_SYMBOL + 1)]
        )
        unigram_probs = _normalize_counts(counts.sum(axis=0) + 1 / END_SYMBOL)
        # Witten-Bell smoothing: states with more distinct symbols are likelier to emit a new one.
        n_distinct = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        return cls(
            transitions,
            -np.log2(_normalize_counts(counts + n_distinct * unigram_probs)),
        )

    def bits(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the negative log2 probability of each non-empty run of ``data``."""
        run_ids, starts, sizes = arrays.split_runs(starts, lengths, MAX_STRING_LENGTH)
        order = np.argsort(-sizes.astype(np.int16), kind="stable")
        run_ids = run_ids[order]
        starts = starts[order]
        sizes = sizes[order]
        state = np.zeros(len(run_ids), np.int64)
        bits = np.zeros(len(run_ids))
        for pos, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            flat_idx = (
                state[:n_active] * (END_SYMBOL + 1) + data[starts[:n_active] + pos]
            )
            bits[:n_active] += self.cost.take(flat_idx)
            state[:n_active] = self.following.take(flat_idx)
        return np.bincount(run_ids, bits + self.cost[state, END_SYMBOL], len(lengths))


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        for start in range(0, len(example), MAX_STRING_LENGTH):
            state = root
            for byte in example[start : start + MAX_STRING_LENGTH]:
                state.counts[byte] += 1
                if (symbol := int(_SYMBOL_CLASS[byte])) not in state.following:
                    state.following[symbol] = _State()
                state = state.following[symbol]
            state.counts[END_SYMBOL] += 1
    return root


def _get_frontier(states: list[_State]) -> list[tuple[_State, int]]:
    known = set(states)
    return [
        (state, symbol)
        for state in states
        for symbol, target in state.following.items()
        if target not in known
    ]


def _are_compatible(state: _State, subtree: _State) -> bool:
    """Check recursively that symbol and class frequencies agree within the Hoeffding bound."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        error_scale = left.counts.sum() ** -0.5 + right.counts.sum() ** -0.5
        bound = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * error_scale
        if bound >= 1:
            continue
        symbol_diff = _normalize_counts(left.counts) - _normalize_counts(right.counts)
        class_diff = np.add.reduceat(symbol_diff, _CLASS_STARTS)
        if max(abs(symbol_diff).max(), abs(class_diff).max()) > bound:
            return False
        shared_symbols = left.following.keys() & right.following.keys()
        stack += [
            (left.following[symbol], right.following[symbol])
            for symbol in shared_symbols
        ]
    return True


def _log_likelihood(start_state: _State, subtree: _State) -> float:
    """Return the log-likelihood of the subtree's most frequent path from ``start_state``."""
    total, state, node = 0.0, start_state, subtree
    while node:
        counts = state.counts if state else np.zeros(END_SYMBOL + 1)
        total += node.counts @ np.log(_normalize_counts(counts + 1 / END_SYMBOL))
        symbol = int(_SYMBOL_CLASS[node.counts.argmax()])
        state = state and state.following.get(symbol)
        node = node.following.get(symbol)
    return total


def _merge_states(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for symbol, child in source.following.items():
            if symbol in target.following:
                stack.append((target.following[symbol], child))
            else:
                target.following[symbol] = child


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
