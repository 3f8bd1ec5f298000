"""Subword segmentation lattice, shared across texts through a trie of their pre-tokens.

The forward score at a position depends only on the pre-token's bytes up to that position. Each
distinct prefix is therefore one node, regardless of how many pre-tokens share it or how often they
occur.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apron.llm.batches import (
    Tokens,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_ids,
)
from apron.llm.pieces import NO_PIECE, PieceVocabulary

# Longer runs without spaces are split at character boundaries to bound the depth of the trie.
MAX_PRE_TOKEN_BYTES = 256
ROOT = 0


class Edges(NamedTuple):
    """A batch of edges from ``sources`` to unique ``targets``, labelled with ``pieces``."""

    sources: np.ndarray
    pieces: np.ndarray
    targets: np.ndarray


class Trie(NamedTuple):
    """A trie of pre-tokens. Nodes are numbered by depth, and ``levels`` holds each depth's offset.

    ``paths`` lists each pre-token's nodes starting from the root, and ``ends`` holds the index of
    each path's last node. For each node, ``visits`` is an index at which it appears in ``paths``,
    and ``longest`` is the longest piece that ends at it.
    """

    paths: np.ndarray
    ends: np.ndarray
    levels: np.ndarray
    visits: np.ndarray
    longest: np.ndarray

    def edges(self, vocabulary: PieceVocabulary) -> Iterator[Edges]:
        """Yield all lattice edges in topological order (a node's incoming before its outgoing)."""
        for start, stop in pairwise(self.levels[1:]):
            targets = np.arange(start, stop)
            piece_ids = self.longest[start:stop]
            while len(targets):
                sources = self.paths[
                    self.visits[targets] - vocabulary.lengths[piece_ids]
                ]
                yield Edges(sources, piece_ids, targets)
                piece_ids = vocabulary.shorter[piece_ids]
                targets = targets[piece_ids != NO_PIECE]
                piece_ids = piece_ids[piece_ids != NO_PIECE]


def pre_tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words as bytes, keeping leading spaces; non-empty texts get one prepended."""
    texts = texts.fill_null("").cast(pa.binary())
    prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
    data, offsets = get_bytes_and_offsets(
        pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    )
    is_start = np.append(data == ord(" "), True)
    is_start[1:-1] &= data[:-1] != ord(" ")
    is_start[offsets] = True

    starts = np.flatnonzero(is_start)
    split_counts = (np.diff(starts) - 1) // MAX_PRE_TOKEN_BYTES
    if split_counts.any():
        word_indices = segment_ids(split_counts)
        split_numbers = (
            np.arange(len(word_indices))
            - lengths_to_offsets(split_counts)[word_indices]
            + 1
        )
        split_offsets = starts[word_indices] + split_numbers * MAX_PRE_TOKEN_BYTES
        while (is_continuation_byte := data[split_offsets] >> 6 == 2).any():
            split_offsets -= is_continuation_byte
        starts = np.sort(np.concatenate([starts, split_offsets]))

    encoded = to_binary_array(data, starts).dictionary_encode()
    lengths = np.diff(np.searchsorted(starts, offsets))
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def build_trie(pre_tokens: pa.Array, vocabulary: PieceVocabulary) -> Trie:
    """Build a trie by inserting all pre-tokens at once, one level at a time."""
    data, offsets = get_bytes_and_offsets(pre_tokens)
    token_indices = np.arange(len(pre_tokens))
    paths = np.full(len(data) + len(pre_tokens), ROOT, np.int32)
    path_indices = [np.zeros(1, np.int64)]
    states = [np.zeros(1, np.int32)]
    levels = [0, 1]

    active, byte_pos = token_indices, offsets[:-1]
    while len(active):
        # Each path has one entry per byte of its pre-token, plus one for the root.
        path_pos = byte_pos + active
        children = pa.array(
            paths[path_pos].astype(np.int64) * 256 + data[byte_pos]
        ).dictionary_encode()
        (parents, edge_bytes), child_indices = (
            np.divmod(children.dictionary, 256),
            children.indices.to_numpy(),
        )
        paths[path_pos + 1] = levels[-1] + child_indices
        path_indices.append(np.empty(len(parents), np.int64))
        path_indices[-1][child_indices] = path_pos + 1
        states.append(
            vocabulary.matcher.advance(
                states[-1][parents - levels[-2]], edge_bytes.astype("u1")
            )
        )
        levels.append(levels[-1] + len(parents))
        has_next = byte_pos + 1 < offsets[active + 1]
        active = active[has_next]
        byte_pos = byte_pos[has_next] + 1

    longest = vocabulary.matcher.longest[np.concatenate(states)]
    return Trie(
        paths,
        offsets[1:] + token_indices,
        np.array(levels),
        np.concatenate(path_indices),
        longest,
    )


def forward_scores(
    trie: Trie, vocabulary: PieceVocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Compute, for each node, the log of the total weight of all segmentations of its prefix."""
    forward = np.full(len(trie.visits), -np.inf)
    forward[ROOT] = 0
    for sources, piece_ids, targets in trie.edges(vocabulary):
        forward[targets] = np.logaddexp(
            forward[targets], forward[sources] + log_weights[piece_ids]
        )
    return forward
