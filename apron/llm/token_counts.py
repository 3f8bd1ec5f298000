"""Token counts under a unigram model, computed without materializing the tokens.

Each batch's distinct pre-tokens are inserted into a trie, and the forward pass runs once per node.
Each terminal node then holds the counts for its pre-token, so a text costs one lookup per word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.llm.batches import segment_sums, text_udf
from apron.llm.expressions import with_struct_fields
from apron.llm.lattice import ROOT, Trie, build_trie, forward_scores, pre_tokenize
from apron.llm.pieces import PieceVocabulary
from apron.schemas import DOUBLE, LONG, build_schema

TOKEN_COUNTS_SCHEMA = build_schema(
    n_pre_tokens=LONG, n_tokens=LONG, expected_tokens=DOUBLE, log_likelihood=DOUBLE
)


def count_tokens(
    docs: DataFrame, pieces: PieceVocabulary, text: str = "text", alpha: float = 1.0
) -> DataFrame:
    """Add the ``TOKEN_COUNTS_SCHEMA`` columns for each full text, replacing any of the same name.

    ``n_tokens`` is the length of the Viterbi segmentation, with ties broken by the longer last
    piece. ``expected_tokens`` is the mean length of segmentations sampled with ``alpha``, and
    ``log_likelihood`` is the natural log of their total weight. All are 0 for null or empty text.
    Rows are processed independently, so duplicates are preserved and no shuffle is needed.
    """
    weights = pieces.log_weights(alpha)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = pre_tokenize(texts)
        word_stats = _terminal_counts(
            build_trie(words.distinct, pieces), pieces, weights
        )
        return [
            words.lengths,
            *(segment_sums(x[words.codes], words.lengths) for x in word_stats),
        ]

    return with_struct_fields(
        docs,
        text_udf(count_batch, TOKEN_COUNTS_SCHEMA)(F.make_valid_utf8(text)),
        TOKEN_COUNTS_SCHEMA.names,
    )


def _terminal_counts(
    trie: Trie, pieces: PieceVocabulary, weights: np.ndarray
) -> list[np.ndarray]:
    """Return each pre-token's Viterbi path length, expected token count and forward score."""
    forward = forward_scores(trie, pieces, weights)
    best_scores = np.full_like(forward, -np.inf)
    expected_lengths = np.zeros_like(forward)
    best_lengths = np.zeros(len(forward), np.int64)
    best_scores[ROOT] = 0
    for sources, piece, targets in trie.edges(pieces):
        edge_prob = np.exp(forward[sources] + weights[piece] - forward[targets])
        expected_lengths[targets] += edge_prob * (expected_lengths[sources] + 1)
        score = best_scores[sources] + weights[piece]
        improved = score > best_scores[targets]
        best_scores[targets[improved]] = score[improved]
        best_lengths[targets[improved]] = best_lengths[sources[improved]] + 1
    terminals = trie.paths[trie.ends]
    return [best_lengths[terminals], expected_lengths[terminals], forward[terminals]]
