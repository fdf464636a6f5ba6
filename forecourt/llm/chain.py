"""Vectorized forward-backward algorithm for linear-chain models with millions of steps.

A sequential Python loop would be far too slow. A chain of n steps is split into about sqrt(n)
contiguous lanes, which are processed in parallel from a uniform initial state. Each lane is then
recomputed from the previous lane's final state until the boundaries converge. The effect of the
initial state decays quickly, so this usually takes a few steps; at worst, one sweep per lane.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Probabilities within this relative tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-12
CONVERGENCE_CHECK_INTERVAL = 8


@dataclass(frozen=True)
class LinearChain:
    """Non-negative potentials and the forward and backward messages for each step."""

    emissions: np.ndarray
    transitions: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def solve(cls, emissions: np.ndarray, transitions: np.ndarray) -> LinearChain:
        """Run forward-backward on ``emissions[step, state]`` and ``transitions[from, to]``."""
        backward = _compute_messages(emissions[::-1], transitions.T)[::-1]
        return cls(
            emissions, transitions, _compute_messages(emissions, transitions), backward
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each state at each step."""
        weights = self.forward * self.emissions * self.backward
        return weights / np.einsum("ij->i", weights)[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each transition."""
        alpha = (self.forward * self.emissions)[:-1]
        beta = (self.backward * self.emissions)[1:]
        normalizers = np.einsum("ij,ij->i", alpha @ self.transitions, beta)
        return alpha.T @ (beta / normalizers[:, None]) * self.transitions


def _compute_messages(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    lane_emissions = _split_into_lanes(emissions)
    n_steps, n_states, n_lanes = lane_emissions.shape
    messages = np.zeros((n_steps + 1, n_states, n_lanes))
    _propagate_messages(
        lane_emissions, transitions, np.ones((n_states, n_lanes)), messages
    )
    starts, ends = messages[0], messages[-1]
    while len(
        unconverged := np.flatnonzero(_exceeds_tolerance(ends[:, :-1], starts[:, 1:]))
    ):
        src = slice(unconverged[0], unconverged[-1] + 1)
        dst = slice(unconverged[0] + 1, unconverged[-1] + 2)
        _propagate_messages(
            lane_emissions[..., dst], transitions, ends[:, src], messages[..., dst]
        )
    return messages[:-1].transpose(2, 0, 1).reshape(-1, n_states)[: len(emissions)]


def _split_into_lanes(emissions: np.ndarray) -> np.ndarray:
    """Reshape emissions to ``(n_steps, n_states, n_lanes)``, padding the last lane with ones."""
    length, n_states = emissions.shape
    n_steps = math.isqrt(length) + 1
    padded = np.concatenate([emissions, np.ones((-length % n_steps, n_states))])
    return np.ascontiguousarray(
        padded.reshape(-1, n_steps, n_states).transpose(1, 2, 0)
    )


def _propagate_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    state: np.ndarray,
    messages: np.ndarray,
) -> None:
    """Update ``messages`` in place from a new initial ``state``, stopping early on convergence."""
    for step, emission in enumerate(emissions):
        if (
            step % CONVERGENCE_CHECK_INTERVAL == 0
            and not _exceeds_tolerance(state, messages[step]).any()
        ):
            return
        messages[step] = state
        next_state = transitions.T @ (state * emission)
        state = next_state / next_state.sum(axis=0)
    messages[-1] = state


def _exceeds_tolerance(state: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (abs(state - reference) > RELATIVE_TOLERANCE * reference).any(axis=0)
