"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each time step is vectorised across all sequences in a batch, so the inner loops run in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tallygrid.llm.arrays import concat_ranges


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated sequences. Items with identical features share a *kind* id.

    `kinds` maps each item to its kind, and kind `owners[i]` has feature `features[i]`.
    """

    lengths: np.ndarray
    kinds: np.ndarray
    n_kinds: int
    features: np.ndarray
    owners: np.ndarray

    @cached_property
    def _step_starts(self) -> np.ndarray:
        active_counts = len(self.lengths) - np.cumsum(np.bincount(self.lengths))[:-1]
        return np.concatenate([[0], np.cumsum(active_counts)])

    @cached_property
    def slots(self) -> np.ndarray:
        """Each item's index in time-major order: by position, then longest sequence first."""
        ranks = np.argsort(np.argsort(-self.lengths, kind="stable"))
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        return self._step_starts[positions] + np.repeat(ranks, self.lengths)

    @cached_property
    def slot_kinds(self) -> np.ndarray:
        """`kinds` in slot (time-major) order."""
        kinds = np.empty_like(self.kinds)
        kinds[self.slots] = self.kinds
        return kinds

    def steps(self, backwards: bool = False):
        """Yield aligned (previous, current) slot slices for each time step after the first."""
        starts = self._step_starts.tolist()
        for step in range(len(starts) - 2)[:: -1 if backwards else 1]:
            prev_start, start, end = starts[step : step + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with log-potentials `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        shape: tuple[int, int],
        passes: int,
        penalty: float = 1.0,
        learning_rate: float = 0.1,
    ) -> ChainCrf:
        """Maximise the L2-penalised likelihood with Adam. `shape` is (n_labels, n_features)."""
        n_labels, n_features = shape
        params = np.zeros((n_labels, n_features + n_labels), np.float32)
        model = cls(params[:, :n_features], params[:, n_features:])
        successor_indices = np.flatnonzero(
            concat_ranges(np.zeros_like(batch.lengths), batch.lengths)
        )
        transition_counts = np.zeros((n_labels, n_labels))
        np.add.at(
            transition_counts,
            (labels[successor_indices - 1], labels[successor_indices]),
            1,
        )

        first_moment = np.zeros(params.shape)
        second_moment = np.zeros(params.shape)
        for epoch in range(1, passes + 1):
            potentials, forward, backward = model._forward_backward(batch)
            errors = _normalise_rows(forward * backward)[batch.slots]
            errors[np.arange(len(labels)), labels] -= 1
            errors_by_kind = (
                np.bincount(batch.kinds, error, batch.n_kinds) for error in errors.T
            )
            weight_grad = [
                np.bincount(batch.features, e[batch.owners], n_features)
                for e in errors_by_kind
            ]

            exp_transitions = np.exp(model.transitions)
            source_messages = forward[batch.slots[successor_indices - 1]]
            target_messages = (potentials * backward)[batch.slots[successor_indices]]
            source_messages /= (
                (source_messages @ exp_transitions) * target_messages
            ).sum(axis=1, keepdims=True)
            transition_grad = (
                exp_transitions * (source_messages.T @ target_messages)
                - transition_counts
            )

            gradient = np.hstack([weight_grad, transition_grad]) + penalty * params
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            params -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment * (1 - 0.9**epoch)) + 1e-8)
            )
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute each item's posterior label probabilities with the forward-backward algorithm."""
        _, forward, backward = self._forward_backward(batch)
        return _normalise_rows(forward * backward)[batch.slots]

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Decode the most likely path for each sequence and return one label per item."""
        path_scores = self._scores(batch)[batch.slot_kinds]
        for prev, curr in batch.steps():
            path_scores[curr] += (path_scores[prev, :, None] + self.transitions).max(
                axis=1
            )
            path_scores[curr] -= path_scores[curr].max(axis=1, keepdims=True)
        labels = path_scores.argmax(axis=1)
        for prev, curr in batch.steps(backwards=True):
            labels[prev] = (
                path_scores[prev] + self.transitions.T[labels[curr]]
            ).argmax(axis=1)
        return labels[batch.slots]

    def _scores(self, batch: SequenceBatch) -> np.ndarray:
        scores = [
            np.bincount(batch.owners, w[batch.features], batch.n_kinds)
            for w in self.weights
        ]
        return np.ascontiguousarray((scores - np.max(scores, axis=0)).T, np.float32)

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the potentials, forward messages and backward messages in slot order.

        Messages are normalised at each step to avoid underflow and overflow on long sequences.
        """
        potentials = np.exp(np.maximum(self._scores(batch), -30))[batch.slot_kinds]
        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in batch.steps():
            message = forward[prev].dot(exp_transitions) * potentials[curr]
            forward[curr] = message / message.dot(ones)
        for prev, curr in batch.steps(backwards=True):
            message = (potentials[curr] * backward[curr]).dot(exp_transitions.T)
            backward[prev] = message / message.dot(ones)
        return potentials, forward, backward


def split_by_sequence(batch: SequenceBatch, values: np.ndarray) -> list[np.ndarray]:
    """Split per-item values into one array per sequence."""
    return [
        values[start:end] for start, end in pairwise([0, *np.cumsum(batch.lengths)])
    ]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.dot(np.ones((rows.shape[1], 1), rows.dtype))
