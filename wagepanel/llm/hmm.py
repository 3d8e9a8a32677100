"""Discrete hidden Markov model with the scaled forward algorithm and Baum-Welch expected counts.

Sequences are processed in batches, with one matrix product per time step. They are sorted by
descending length, so the active sequences always form a prefix and no padding is needed.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wagepanel.llm.batches import lengths_to_offsets, concat_ranges

# States are initialised in groups with a low probability of switching between groups. In training,
# the groups learn to represent languages and topics, and within-group transitions learn word order.
_STATES_PER_GROUP = 3
_STAY_IN_GROUP_PROB = 0.95


class _PackedSequences(NamedTuple):
    """Sequences packed in time-major order. ``places`` maps input positions to packed positions."""

    symbols: np.ndarray
    bounds: list[tuple[int, int]]
    places: np.ndarray


class Hmm(NamedTuple):
    """HMM where ``transitions[i, j]`` is P(j | i) and ``emissions[s, j]`` is P(symbol s | state j)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialise a model whose emissions are random perturbations of the symbol frequencies."""
        rng = np.random.default_rng(seed)
        group_ids = np.arange(n_states) // _STATES_PER_GROUP
        group_noise, state_noise = rng.exponential(size=(2, len(frequencies), n_states))
        noise = group_noise[:, group_ids] * state_noise
        in_group_probs = (group_ids[:, None] == group_ids) * rng.exponential(
            size=(n_states, n_states)
        )
        in_group_probs /= in_group_probs.sum(axis=1, keepdims=True)
        transitions = (
            _STAY_IN_GROUP_PROB * in_group_probs + (1 - _STAY_IN_GROUP_PROB) / n_states
        )
        return cls.from_counts(
            np.vstack([np.ones(n_states), transitions, frequencies[:, None] * noise])
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Hmm":
        """Build a model by normalising positive counts in the ``expected_counts`` layout."""
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + counts.shape[1]]
        )
        return cls(
            start_counts[0] / start_counts.sum(),
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            emission_counts / emission_counts.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each concatenated sequence. None may be empty."""
        packed = _pack_sequences(symbols, lengths)
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.start))
        state_probs = self.start[None, :]
        for start, stop in packed.bounds:
            joint = state_probs[: stop - start] * self.emissions.take(
                packed.symbols[start:stop], axis=0
            )
            joint /= np.dot(joint, ones, out=scales[start:stop])[:, None]
            state_probs = np.dot(joint, self.transitions)
        return np.add.reduceat(
            np.log10(scales)[packed.places], lengths_to_offsets(lengths)[:-1]
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected start, transition and emission counts using forward-backward.

        The result has one column per state. It stacks one row of start counts, one row of
        transition counts per source state and one row of emission counts per symbol.
        """
        start_probs, transitions, emissions = (
            param.astype(np.float32) for param in self
        )
        packed = _pack_sequences(symbols, lengths)
        scaled = emissions.take(packed.symbols, axis=0)
        posterior = np.empty_like(scaled)
        ones = np.ones(len(start_probs), np.float32)
        state_probs = start_probs[None, :]
        for start, stop in packed.bounds:
            joint = np.multiply(
                state_probs[: stop - start], scaled[start:stop], posterior[start:stop]
            )
            inv_scale = (1 / np.dot(joint, ones))[:, None]
            joint *= inv_scale
            scaled[start:stop] *= inv_scale
            state_probs = np.dot(joint, transitions)

        transition_counts = np.zeros(transitions.shape)
        next_scaled = scaled[:0]
        for start, stop in reversed(packed.bounds):
            non_final = slice(start, start + len(next_scaled))
            transition_counts += np.dot(posterior[non_final].T, next_scaled)
            backward = np.dot(next_scaled, transitions.T)
            posterior[non_final] *= backward
            scaled[non_final] *= backward
            next_scaled = scaled[start:stop]

        emission_counts = [
            np.bincount(packed.symbols, weights, len(emissions))
            for weights in posterior.T
        ]
        start_counts = posterior[: len(lengths)].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                start_counts,
                transition_counts * transitions,
                np.transpose(emission_counts),
            ]
        )


def _pack_sequences(symbols: np.ndarray, lengths: np.ndarray) -> _PackedSequences:
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(batch_sizes)
    positions = offsets[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        rank, lengths
    )
    packed_symbols = np.empty(len(symbols), np.intp)
    packed_symbols[positions] = symbols
    return _PackedSequences(packed_symbols, list(pairwise(offsets.tolist())), positions)
