"""Reproducible sampling of SentencePiece segmentations, with lossless decoding.

Forward filtering sums the weights of all segmentations of every prefix. Backward sampling then
draws a pre-token's pieces from last to first, each in proportion to the total weight of the lattice
paths ending in it. Each segmentation is thus sampled in proportion to its probability raised to the
power alpha (Kudo, "Subword regularization").
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from apron.functions.columns import ColumnOrName
from apron.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    extend_hashes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    segment_sums,
    splitmix64_finalize,
    text_udf,
)
from apron.llm.expressions import with_struct_fields
from apron.llm.lattice import ROOT, Trie, build_trie, forward_scores, pre_tokenize
from apron.llm.pieces import NO_PIECE, PieceVocabulary
from apron.schemas import INT, build_schema

_ENCODED_SCHEMA = build_schema(piece_ids=ArrayType(INT), lossless=BooleanType())


def encode(
    docs: DataFrame,
    vocab: PieceVocabulary,
    key: ColumnOrName = "doc_id",
    text_col: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add sampled ``piece_ids`` for each full text and a ``lossless`` round-trip flag to ``docs``.

    Existing columns with these names are replaced.

    Sampling depends only on the row's ``key`` (null is a valid key), its text and the ``seed``, so
    task retries and duplicate rows produce the same pieces. Change the seed to resample for another
    epoch. A larger ``alpha`` favours the best segmentation; tied segmentations are equally likely.
    An empty text gives an empty array, and a null text gives null.
    """
    weights = vocab.log_weights(alpha)

    def encode_and_verify(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        ids = _sample_segmentations(vocab, weights, texts, seeds)
        return [ids, pc.equal(_spell(vocab.surfaces, ids), texts).fill_null(True)]

    encoded = text_udf(encode_and_verify, _ENCODED_SCHEMA)(
        F.make_valid_utf8(text_col), F.xxhash64(key, F.lit(seed))
    )
    return with_struct_fields(docs, encoded, _ENCODED_SCHEMA.names)


def decode(piece_ids: ColumnOrName, vocab: PieceVocabulary) -> Column:
    """Decode piece ids to the exact text that was encoded. Null input returns null.

    Null ids and control symbols are skipped, and invalid UTF-8 bytes become U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    surfaces = vocab.surfaces

    @F.arrow_udf("binary")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(
            ids.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
        )
        return pa.concat_arrays([_spell(surfaces, ids[chunk]) for chunk in chunks])

    return F.make_valid_utf8(decode_pieces(piece_ids).cast("string"))


def _spell(surfaces: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
    data, offsets = get_bytes_and_offsets(surfaces.take(ids.flatten()).fill_null(b""))
    joined = to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
    )
    texts = pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )
    return pc.if_else(ids.is_valid(), texts, None)


def _sample_segmentations(
    vocab: PieceVocabulary, weights: np.ndarray, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Sample piece ids for each text, vectorizing the backward pass across all pre-tokens."""
    words = pre_tokenize(texts)
    trie = build_trie(words.distinct, vocab)
    forward = forward_scores(trie, vocab, weights)

    word_offsets = lengths_to_offsets(
        pc.binary_length(words.distinct).to_numpy()[words.codes]
    )
    text_offsets = word_offsets[lengths_to_offsets(words.lengths)]
    # Each random draw depends only on the row's seed and the byte offset within that row's text.
    text_seeds = extend_hashes(
        (-text_offsets[:-1]).view(np.uint64), seeds.to_numpy().view(np.uint64)
    )
    word_seeds, ends, positions = (
        np.repeat(text_seeds, words.lengths),
        word_offsets[1:],
        trie.ends[words.codes],
    )

    piece_by_end = np.full(word_offsets[-1], NO_PIECE, np.int32)
    while len(positions):
        draws = (
            splitmix64_finalize(extend_hashes(ends.view(np.uint64), word_seeds)) >> 11
        ) / 2.0**53
        piece_ids = _sample_last_pieces(vocab, weights, trie, forward, positions, draws)
        piece_by_end[ends - 1] = piece_ids
        lengths = vocab.lengths[piece_ids]
        pending = np.flatnonzero(trie.paths[positions - lengths] != ROOT)
        word_seeds, ends, positions = (
            values[pending]
            for values in (word_seeds, ends - lengths, positions - lengths)
        )

    is_end = piece_by_end != NO_PIECE
    ids = to_list_array(
        piece_by_end[is_end], segment_sums(is_end, np.diff(text_offsets))
    )
    return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids


def _sample_last_pieces(
    vocab: PieceVocabulary,
    weights: np.ndarray,
    trie: Trie,
    forward: np.ndarray,
    positions: np.ndarray,
    draws: np.ndarray,
) -> np.ndarray:
    """Select a piece ending at each position by inverse CDF sampling with uniform ``draws``."""
    nodes = trie.paths[positions]
    sampled, log_totals, pending = (
        trie.longest[nodes],
        forward[nodes],
        np.arange(len(positions)),
    )
    candidates = sampled
    while len(pending):
        scores = (
            forward[trie.paths[positions - vocab.lengths[candidates]]]
            + weights[candidates]
        )
        draws, candidates = (
            draws - np.exp(scores - log_totals),
            vocab.shorter[candidates],
        )
        remaining = np.flatnonzero((draws >= 0) & (candidates != NO_PIECE))
        pending, positions, log_totals, draws, candidates = (
            values[remaining]
            for values in (pending, positions, log_totals, draws, candidates)
        )
        sampled[pending] = candidates
    return sampled
