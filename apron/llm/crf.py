"""Batched forward-backward algorithm for linear-chain conditional random fields.

Sequences are concatenated. ``potentials`` is positive, with one row per token and one column per
label; ``transitions[a, b]`` is the potential of label b following label a.
"""

import numpy as np

from apron.llm.batches import lengths_to_offsets, segment_ids

# Chunk size in tokens. Each step is vectorised across chunks, so a long sequence needs no more
# array operations than a short one. Chunks are chained exactly using their transfer matrices.
_STRETCH = 256
# Minimum log potential relative to a token's best label, to prevent underflow in products.
_FLOOR = -30.0


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Convert rows of log-linear label scores to potentials."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), _FLOOR))


def compute_marginals(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's marginal label probabilities, given its whole sequence."""
    forward, backward = _forward_backward(potentials, lengths, transitions)
    return _normalize_rows(forward * potentials * backward)


def compute_expectations(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the token marginals and the expected transition counts summed over all sequences."""
    forward, backward = _forward_backward(potentials, lengths, transitions)
    non_final = non_final_tokens(lengths)
    left = (forward * potentials)[non_final]
    right = (potentials * backward)[non_final + 1]
    left /= ((left @ transitions) * right).sum(axis=1, keepdims=True)
    return _normalize_rows(forward * potentials * backward), transitions * (
        left.T @ right
    )


def non_final_tokens(lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all tokens except the last in each sequence."""
    return np.flatnonzero(np.diff(segment_ids(lengths)) == 0)


def _forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward_messages(
        potentials[::-1].copy(), lengths[::-1], transitions.T.copy()
    )
    return _forward_messages(potentials, lengths, transitions), backward[::-1]


def _forward_messages(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message for each token, up to a scale factor."""
    chunk_counts = -(-lengths // _STRETCH)
    offsets = lengths_to_offsets(lengths)
    sequence_ids = segment_ids(chunk_counts)
    chunk_positions = (
        np.arange(len(sequence_ids)) - lengths_to_offsets(chunk_counts)[sequence_ids]
    )
    starts = offsets[sequence_ids] + _STRETCH * chunk_positions
    remaining = offsets[sequence_ids + 1] - starts

    initial_messages = np.ones((len(starts), len(transitions)))
    non_final_chunks = np.flatnonzero(remaining > _STRETCH)
    if len(non_final_chunks):
        transfers = _transfer_matrices(
            potentials, starts[non_final_chunks], transitions
        )
        for chunk, transfer in zip(non_final_chunks, transfers, strict=True):
            outgoing = initial_messages[chunk] @ transfer
            initial_messages[chunk + 1] = outgoing / outgoing.sum()

    longest_first = np.argsort(-remaining)
    starts = starts[longest_first]
    current = initial_messages[longest_first]
    steps = np.arange(min(_STRETCH, remaining.max(initial=0)))
    messages = np.empty_like(potentials)
    for step, n_active in enumerate(np.searchsorted(-remaining[longest_first], -steps)):
        token_indices = starts[:n_active] + step
        current = current[:n_active]
        messages[token_indices] = current
        current = (
            _normalize_rows(current * potentials.take(token_indices, axis=0))
            @ transitions
        )
    return messages


def _transfer_matrices(
    potentials: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the matrix that maps each full chunk's incoming message to its outgoing message."""
    n_labels = len(transitions)
    transfers = np.tile(np.eye(n_labels), (len(starts), 1, 1))
    for step in range(_STRETCH):
        transfers *= potentials.take(starts + step, axis=0)[:, None, :]
        propagated = (transfers.reshape(-1, n_labels) @ transitions).reshape(
            len(starts), -1
        )
        transfers = _normalize_rows(propagated).reshape(transfers.shape)
    return transfers


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
