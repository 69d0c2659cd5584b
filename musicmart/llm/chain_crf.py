"""Forward-backward algorithm for a linear-chain conditional random field (CRF) over concatenated sequences."""

import numpy as np

_STEPS_PER_CHUNK = 64


class Posterior:
    """CRF posterior given ``emissions`` (one row per label) and ``transitions`` (indexed ``[from, to]``).

    Both are scores in log space. ``is_start`` marks the first position of each sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        potentials = np.exp(emissions - emissions.max(axis=0))
        self._transitions = np.exp(transitions - transitions.max())
        self._first = is_start
        self._from_left = (
            _compute_forward_messages(potentials, self._transitions.T, is_start)
            * potentials
        )
        beta = _compute_forward_messages(
            potentials[:, ::-1], self._transitions, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        self._from_right = beta * potentials
        beliefs = self._from_left * beta
        self.marginals = beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_start_indices = np.flatnonzero(~self._first)
        left = self._from_left[:, non_start_indices - 1]
        right = self._from_right[:, non_start_indices]
        normalizers = (left * (self._transitions @ right)).sum(axis=0)
        return (left / normalizers) @ right.T * self._transitions


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the normalized forward message into each position from all earlier positions in its sequence.

    The computation is vectorized across short chunks, so one long sequence is as fast as many short ones. A chunk is
    recomputed whenever its incoming message changes. This converges to the sequential result, usually in two passes.
    """
    n_labels, n_positions = potentials.shape
    n_chunks = -(-n_positions // _STEPS_PER_CHUNK)
    padding = -n_positions % _STEPS_PER_CHUNK
    chunks = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1).reshape(
        n_labels, n_chunks, _STEPS_PER_CHUNK
    )
    start_masks = np.pad(is_start, (0, padding)).reshape(n_chunks, _STEPS_PER_CHUNK)
    messages = np.empty_like(chunks)
    incoming = np.full((n_labels, n_chunks + 1), 1 / n_labels)
    stale_ids = np.arange(n_chunks)
    while len(stale_ids):
        message = incoming.take(stale_ids, axis=1)
        buffer = chunks.take(stale_ids, axis=1).transpose(2, 0, 1).copy()
        for potential, start_mask in zip(buffer, start_masks[stale_ids].T):
            message[:, start_mask] = 1 / n_labels
            next_message = transitions @ (message * potential)
            potential[:] = message
            message = next_message / next_message.sum(axis=0)
        messages[:, stale_ids] = buffer.transpose(1, 2, 0)
        changed = ~np.isclose(
            message, incoming[:, stale_ids + 1], rtol=1e-12, atol=0
        ).all(axis=0)
        incoming[:, stale_ids + 1] = message
        stale_ids = stale_ids[changed & (stale_ids + 1 < n_chunks)] + 1
    return messages.reshape(n_labels, -1)[:, :n_positions]
