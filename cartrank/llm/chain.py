"""Forward-backward algorithm for linear chains, vectorised over a batch of variable-length sequences."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np

_MIN_LOG_PROB = -60.0


@dataclass(frozen=True)
class ChainPosterior:
    """Posterior over concatenated chains. Arrays have one row per label and one column per position."""

    likelihood: np.ndarray
    moves: np.ndarray
    is_first: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> ChainPosterior:
        """Compute the posterior from log potentials. Chain ``c`` spans positions ``offsets[c]:offsets[c + 1]``."""
        likelihood = np.exp(
            np.maximum(emissions - emissions.max(axis=0), _MIN_LOG_PROB), dtype=float
        )
        transition_weights = np.exp(transitions - transitions.max(), dtype=float)
        is_boundary = np.zeros(likelihood.shape[1] + 1, bool)
        is_boundary[offsets] = True
        forward = _compute_messages(likelihood, transition_weights, is_boundary[1:])
        backward = _compute_messages(
            likelihood[:, ::-1], transition_weights.T, is_boundary[:-1][::-1]
        )[:, ::-1]
        return cls(likelihood, transition_weights, is_boundary[:-1], forward, backward)

    def marginals(self) -> np.ndarray:
        joint = self.forward * self.likelihood * self.backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all chains."""
        alpha = (self.forward * self.likelihood)[:, :-1]
        beta = (self.likelihood * self.backward)[:, 1:]
        normalisers = (alpha * (self.moves @ beta)).sum(axis=0)
        return (alpha * (~self.is_first[1:] / normalisers)) @ beta.T * self.moves


def _compute_messages(
    likelihood: np.ndarray, transition_weights: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from the preceding positions.

    Positions are split into chunks processed in lockstep, so one very long chain takes no more steps than many
    short ones. A first pass computes each chunk's transfer matrix, which gives the next chunk's exact incoming message.
    """
    n_labels, length = likelihood.shape
    n_steps = isqrt(length // 4) + 1
    n_chunks = -(-length // n_steps)
    padding = -length % n_steps
    chunks = np.pad(likelihood, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_chunks, n_steps
    )
    chunks, end_mask = (
        chunks.transpose(2, 0, 1).copy(),
        np.pad(is_last, (0, padding)).reshape(n_chunks, n_steps).T,
    )

    def propagate(messages: np.ndarray, step: int) -> np.ndarray:
        weighted = messages * chunks[step]
        end_indices = np.flatnonzero(end_mask[step])
        outgoing = transition_weights.T @ weighted
        outgoing[..., end_indices] = weighted[..., end_indices].sum(
            axis=-2, keepdims=True
        )
        return outgoing / outgoing.sum(axis=tuple(range(outgoing.ndim - 1)))

    transfer_matrices = np.eye(n_labels)[:, :, None]
    for step in range(n_steps):
        transfer_matrices = propagate(transfer_matrices, step)
    incoming = np.ones((n_labels, n_chunks))
    for chunk in range(1, n_chunks):
        message = incoming[:, chunk - 1] @ transfer_matrices[:, :, chunk - 1]
        incoming[:, chunk] = message / message.sum()
    messages = np.empty_like(chunks)
    for step in range(n_steps):
        messages[step], incoming = incoming, propagate(incoming, step)
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
