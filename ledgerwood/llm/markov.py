"""The forward-backward algorithm for hidden Markov models, vectorized over a task's sequences.

A long sequence would outlast the rest of its batch, so it is split into chunks that are also
processed together. The result is exact: each chunk's effect on the state distribution is a small
transfer matrix, and their products give the forward and backward messages at each chunk boundary.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerwood.llm.blocks import sizes_to_offsets, ranges

_PIECE_STEPS = 2048
# At this average number of symbols per step, transfer matrices cost more than chunking saves.
_WIDE_STEP = 32


class Sequences:
    """Non-empty sequences packed in time-major order: all first symbols, then all second, etc.

    Sequences are split into chunks of at most ``max_steps``, by default only when that is faster.
    Each step orders chunks longest first, so the active chunks always form a prefix. ``cut`` holds
    only the chunks of split sequences, and ``sequels`` indexes the continuation chunks among them.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, max_steps: int | None = None
    ):
        max_length = lengths.max(initial=1)
        max_steps = max_steps or (
            max_length if len(symbols) >= _WIDE_STEP * max_length else _PIECE_STEPS
        )
        n_chunks = -(-lengths // max_steps)
        chunk_offsets = max_steps * ranges(0, n_chunks)
        chunk_sizes = np.minimum(
            np.repeat(lengths, n_chunks) - chunk_offsets, max_steps
        )

        active_counts = len(chunk_sizes) - np.cumsum(np.bincount(chunk_sizes))[:-1]
        step_starts = sizes_to_offsets(active_counts)
        chunk_ranks = np.argsort(np.argsort(-chunk_sizes, kind="stable"))
        self.firsts = sizes_to_offsets(lengths)[:-1]
        self.steps = list(pairwise(step_starts.tolist()))
        self.places = step_starts[ranges(0, chunk_sizes)] + np.repeat(
            chunk_ranks, chunk_sizes
        )
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols

        boundaries = sizes_to_offsets(chunk_sizes)[:-1][chunk_offsets > 0]
        self.before_cuts, self.after_cuts = (
            self.places[boundaries - 1],
            self.places[boundaries],
        )
        is_split = np.repeat(n_chunks > 1, n_chunks)
        self.sequels = np.flatnonzero(chunk_offsets[is_split])
        self.cut = None
        if len(boundaries):
            self.cut = Sequences(
                symbols[np.repeat(is_split, chunk_sizes)],
                chunk_sizes[is_split],
                max_steps,
            )

    def sum_each(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per sequence. They must use the same packed layout as ``symbols``."""
        return np.add.reduceat(values[self.places], self.firsts)


@dataclass(frozen=True)
class Chain:
    """An HMM: ``start[state]``, ``transitions[state, next state]``, ``emissions[symbol, state]``.

    Smoothing ensures that all of these probabilities are positive.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def forward(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's filtered state distribution and its probability given its prefix.

        Distributions are normalized at every step to prevent underflow at any length. The product
        of the scaling factors is the exact sequence likelihood.
        """
        return self._forward(sequences, self._across_cuts(sequences)[0])

    def expected_counts(self, sequences: Sequences) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked in that order."""
        boundary_priors, boundary_likelihoods = self._across_cuts(sequences)
        state_probs, scales = self._forward(sequences, boundary_priors)
        likelihoods = self.emissions.take(sequences.symbols, axis=0)
        likelihoods /= scales[:, None]
        transposed_transitions = np.ascontiguousarray(self.transitions.T)

        transition_weights = np.dot(
            state_probs[sequences.before_cuts].T, boundary_likelihoods
        )
        beta = np.dot(boundary_likelihoods, transposed_transitions)
        state_probs[sequences.before_cuts] *= beta
        likelihoods[sequences.before_cuts] *= beta
        next_likelihoods = likelihoods[:0]
        for start, end in reversed(sequences.steps):
            active_slice = slice(start, start + len(next_likelihoods))
            step_probs = state_probs[active_slice]
            transition_weights += np.dot(step_probs.T, next_likelihoods)
            beta = np.dot(next_likelihoods, transposed_transitions)
            step_probs *= beta
            likelihoods[active_slice] *= beta
            next_likelihoods = likelihoods[start:end]
        emission_counts = [
            np.bincount(sequences.symbols, posteriors, len(self.emissions))
            for posteriors in state_probs.T
        ]
        start_counts = state_probs[sequences.places[sequences.firsts]].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self, sequences: Sequences, boundary_priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        state_probs = self.emissions.take(sequences.symbols, axis=0)
        scales = np.empty((len(state_probs), 1))
        ones = np.ones((len(self.start), 1))
        predicted_probs = np.tile(
            self.start, (len(sequences.firsts) + len(boundary_priors), 1)
        )
        predicted_probs[sequences.after_cuts] = boundary_priors
        for start, end in sequences.steps:
            step_probs = state_probs[start:end]
            step_probs *= predicted_probs[: end - start]
            step_probs /= np.dot(step_probs, ones, out=scales[start:end])
            predicted_probs = np.dot(step_probs, self.transitions)
        return state_probs, scales[:, 0]

    def _across_cuts(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return each state's prior and the likelihood of the remaining symbols at each boundary.

        The likelihoods are scaled so that the product of the two is the state's posterior.
        """
        if sequences.cut is None:
            return tuple(np.empty((2, 0, len(self.start))))
        transfer_matrices = self._transfers(sequences.cut)
        continuation_chunks = sequences.sequels
        priors = np.tile(self.start, (len(transfer_matrices), 1))
        likelihoods = transfer_matrices.sum(axis=2)
        for chunk in continuation_chunks:
            unnormalized_prior = priors[chunk - 1] @ transfer_matrices[chunk - 1]
            priors[chunk] = unnormalized_prior / unnormalized_prior.sum()
        for chunk in continuation_chunks[::-1]:
            likelihoods[chunk] /= priors[chunk] @ likelihoods[chunk]
            likelihoods[chunk - 1] = transfer_matrices[chunk - 1] @ likelihoods[chunk]
        return priors[continuation_chunks], likelihoods[continuation_chunks]

    def _transfers(self, chunks: Sequences) -> np.ndarray:
        """Return each chunk's transfer matrix, P(chunk, next state | first state), up to scale."""
        states = len(self.start)
        transfer_matrices = np.tile(np.eye(states), (len(chunks.firsts), 1, 1))
        for start, end in chunks.steps:
            active_matrices = transfer_matrices[: end - start]
            scaled_emissions = (
                self.emissions.take(chunks.symbols[start:end], axis=0)
                / active_matrices[:, 0, :1]
            )
            weighted = (active_matrices * scaled_emissions[:, None, :]).reshape(
                -1, states
            )
            np.dot(weighted, self.transitions, out=active_matrices.reshape(-1, states))
        return transfer_matrices[chunks.places[chunks.firsts]]
