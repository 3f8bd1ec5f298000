"""An array-backed SentencePiece vocabulary with piece probabilities and an Aho-Corasick matcher."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1
_SPACE_MARK = "▁"
# Log-probability penalty (natural log) for a fallback byte, relative to the rarest piece.
_FALLBACK_PENALTY = 30.0


class PieceMatcher(NamedTuple):
    """An Aho-Corasick automaton over the pieces' bytes.

    ``edges`` holds sorted transitions encoded as 256 * state + byte, and edge i leads to state
    i + 1. ``fallbacks`` holds the failure links, and ``longest`` the longest piece ending at each
    state.
    """

    edges: np.ndarray
    fallbacks: np.ndarray
    longest: np.ndarray

    def advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each of ``states`` given the corresponding byte of ``data``."""
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states * 256 + data[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            next_states[pending] = edge_indices + 1
            missing = self.edges.take(edge_indices, mode="clip") != edge_keys
            pending = pending[missing]
            states = self.fallbacks[states[missing]]
        return next_states


class PieceVocabulary(NamedTuple):
    """Piece bytes, lengths and log probabilities, indexed by piece id.

    ``shorter`` maps each piece to its longest proper suffix that is also a piece.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    log_probabilities: np.ndarray
    is_fallback: np.ndarray
    shorter: np.ndarray
    matcher: PieceMatcher

    def log_weights(self, alpha: float) -> np.ndarray:
        """Scale log probabilities by ``alpha`` and give fallback bytes the lowest weight."""
        weights = alpha * self.log_probabilities
        return np.where(self.is_fallback, weights.min() - _FALLBACK_PENALTY, weights)


def load_pieces(model_file: str | None = None) -> PieceVocabulary:
    """Read a model that has byte fallback; by default the one in the folder ``TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model has only whole numbers that rank
    its merges, so its pieces get the probabilities of Zipf's law for their place in the vocabulary.
    The model's normaliser is not applied, since that would lose characters.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())

    def get_surface(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return b"" if is_special else piece.replace(_SPACE_MARK, " ").encode()

    surfaces = [get_surface(piece_id) for piece_id in ids]
    is_fallback = np.array([model.is_byte(piece_id) for piece_id in ids])
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.all(scores == np.round(scores)):
        is_normal = np.array([bool(data) for data in surfaces]) & ~is_fallback
        zipf_weights = 1 / np.maximum(np.cumsum(is_normal), 1)
        scores = np.log(zipf_weights / zipf_weights[is_normal].sum())
    return build_pieces(surfaces, scores, is_fallback)


def build_pieces(
    surfaces: list[bytes], log_probabilities: np.ndarray, is_fallback: np.ndarray
) -> PieceVocabulary:
    """Build a vocabulary from each id's surface bytes, which are empty for control symbols."""
    # A normal piece takes precedence over the fallback piece for the same byte.
    piece_to_id = {
        surfaces[i]: i for i in np.argsort(~is_fallback, kind="stable") if surfaces[i]
    }
    if any(bytes([byte]) not in piece_to_id for byte in range(256)):
        raise ValueError(
            "The model has no byte fallback, so it can't encode without loss"
        )
    prefixes = {data[:end] for data in piece_to_id for end in range(len(data) + 1)}
    states = sorted(prefixes, key=lambda data: (len(data), data))
    prefix_to_state = {data: state for state, data in enumerate(states)}

    def find_longest_suffix(data: bytes, lookup: dict[bytes, int]) -> int:
        suffixes = (data[start:] for start in range(len(data) + 1))
        return next(
            (lookup[suffix] for suffix in suffixes if suffix in lookup), NO_PIECE
        )

    matcher = PieceMatcher(
        np.array(
            [prefix_to_state[data[:-1]] * 256 + data[-1] for data in states[1:]],
            np.int32,
        ),
        np.array(
            [find_longest_suffix(data[1:], prefix_to_state) for data in states],
            np.int32,
        ),
        np.array([find_longest_suffix(data, piece_to_id) for data in states], np.int32),
    )
    lengths = np.array([len(data) for data in surfaces], np.int32)
    suffix_ids = np.array(
        [find_longest_suffix(data[1:], piece_to_id) for data in surfaces], np.int32
    )
    return PieceVocabulary(
        pa.array(surfaces), lengths, log_probabilities, is_fallback, suffix_ids, matcher
    )
