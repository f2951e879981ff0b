"""The forward-backward algorithm for a linear-chain conditional random field, vectorized across sequences."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from feedmill.llm.texts import lengths_to_offsets
from feedmill.plans.arrow_groups import run_element_indices


class Lattice:
    """Computes label probabilities for a batch of concatenated sequences.

    ``potentials`` has a row per item and a column per label, and ``transitions[a, b]`` is the potential of label ``b``
    after label ``a``. Items are packed in time-major order, longest sequence first, so each step works on one slice.
    Messages are normalized at every step, and sequences may have any length.
    """

    def __init__(
        self, potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        sequence_ids, positions = run_element_indices(lengths)
        step_offsets = lengths_to_offsets(np.bincount(positions))
        self._slots = (
            step_offsets[positions] + np.argsort(np.argsort(-lengths))[sequence_ids]
        )
        self._follows = positions > 0
        self._transitions = transitions
        self._potentials = np.empty_like(potentials)
        self._potentials[self._slots] = potentials

        # Each step pairs the slice of items at one position with the slice of their predecessors.
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]
        row_sum_matrix = np.ones_like(transitions)
        self._forward = self._potentials.copy()
        self._backward = np.ones_like(potentials)
        for previous, current in steps:
            message = self._forward[current]
            message *= self._forward[previous].dot(transitions)
            message /= message.dot(row_sum_matrix)
        for previous, current in reversed(steps):
            message = (self._potentials[current] * self._backward[current]).dot(
                transitions.T
            )
            np.divide(
                message, message.dot(row_sum_matrix), out=self._backward[previous]
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item."""
        probs = self._forward * self._backward
        probs /= probs.dot(np.ones((probs.shape[1], 1)))
        return probs.take(self._slots, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        successor_indices = np.flatnonzero(self._follows)
        alpha = self._forward.take(self._slots[successor_indices - 1], axis=0)
        weighted_beta = (self._potentials * self._backward).take(
            self._slots[successor_indices], axis=0
        )
        normalizers = np.einsum("ij,ij->i", alpha.dot(self._transitions), weighted_beta)
        return self._transitions * alpha.T.dot(weighted_beta / normalizers[:, None])
