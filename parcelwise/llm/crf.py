"""Forward-backward inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, and the recursion is vectorised over many starting points: the start of every sequence and,
with a uniform initial guess, every chunk boundary within a long one. Each pass continues into the next chunk and
updates its messages until they converge. The result matches one pass per sequence up to rounding error, and a batch
costs about the same whether it contains many short sequences or one very long one.
"""

from __future__ import annotations

import numpy as np

CHUNK_LENGTH = 256

_MIN_LOG_POTENTIAL = -50.0
_ROUNDING_TOLERANCE = 1e-14


class Posterior:
    """Label probabilities given `scores` (position by label), the sequence-start mask `first` and transition scores."""

    def __init__(self, scores: np.ndarray, first: np.ndarray, transitions: np.ndarray):
        max_scores = np.asfortranarray(scores).max(axis=1, keepdims=True)
        self._potentials = np.exp(np.maximum(scores - max_scores, _MIN_LOG_POTENTIAL))
        self._moves = np.exp(transitions)
        self._first = first
        self._from_left = _compute_forward_messages(
            self._potentials, first, self._moves
        )
        self._from_right = _compute_forward_messages(
            self._potentials[::-1].copy(), np.roll(first, -1)[::-1], self._moves.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalise_rows(self._from_left * self._potentials * self._from_right)

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition within sequences."""
        positions = np.flatnonzero(~self._first)
        forward = (self._from_left * self._potentials)[positions - 1]
        backward = (self._from_right * self._potentials)[positions]
        return self._moves * (
            forward.T
            @ (backward / _row_sums(forward @ self._moves * backward)[:, None])
        )


def _compute_forward_messages(
    potentials: np.ndarray, first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute normalised forward messages: each position's label distribution given the preceding positions."""
    n_positions, n_labels = potentials.shape
    has_next = np.append(~first[1:], False)
    messages = np.zeros_like(potentials)
    active = np.flatnonzero(first | (np.arange(n_positions) % CHUNK_LENGTH == 0))
    messages[active] = 1 / n_labels
    while len(active := active[has_next[active]]):
        next_messages = _normalise_rows(
            (messages.take(active, axis=0) * potentials.take(active, axis=0))
            @ transitions
        )
        change = _row_sums(
            np.abs(messages.take(active + 1, axis=0) / next_messages - 1)
        )
        messages[active + 1] = next_messages
        active = active[change > n_labels * _ROUNDING_TOLERANCE] + 1
    return messages


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / _row_sums(rows)[:, None]


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is several times faster than summing along a short axis."""
    return rows @ np.ones(rows.shape[1])
