"""Shingle sets, bottom-k sketches, and pairwise similarity checks within a bounded group."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from apron.llm.batches import (
    extend_hashes,
    lengths_to_offsets,
    segment_ids,
    splitmix64_finalize,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent``. A sketch holds the ``sketch_size`` smallest hashes of a set. The sketch
    filter's false negative rate is below ``miss_chance`` for pairs exactly at the threshold, and
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-6

    @cached_property
    def least_agreement(self) -> int:
        """Minimum shared hashes required among the ``sketch_size`` smallest of a pair's union."""
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)
        )
        return max(1, next(i for i, prob in enumerate(cdf) if prob > self.miss_chance))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words, codes, lengths = split_words(texts)
    word_bytes = words.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))[
        codes
    ]
    # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
    padded = np.insert(hashes, np.repeat(lengths_to_offsets(lengths)[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        shingles = extend_hashes(shingles, padded[shift : shift + len(shingles)])
    shingles = splitmix64_finalize(shingles).view(np.int64)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    for start, count in zip(
        lengths_to_offsets(lengths + width - 1)[:-1], counts, strict=True
    ):
        values = np.sort(shingles[start : start + count])
        yield np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def candidate_pair_mask(
    sketches: pa.ListArray,
    sizes: np.ndarray,
    pair_mask: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the pairs in ``pair_mask`` that pass the size and sketch filters.

    The k smallest values of two sketches are a uniform sample of the union of their sets, so the
    fraction present in both estimates the Jaccard similarity. The result is exact when both
    sketches contain their full sets.
    """
    lengths = sketches.value_lengths().to_numpy()
    k = config.sketch_size
    sketch_ids = segment_ids(lengths)
    offsets = lengths_to_offsets(lengths)
    ranks = np.arange(len(sketch_ids)) - offsets[sketch_ids]
    _, codes, doc_freqs = np.unique(
        sketches.flatten(), return_inverse=True, return_counts=True
    )
    # Inverted index of each shared hash's rank in each sketch. Unshared hashes map to an empty row.
    posting_ids = np.where(doc_freqs > 1, np.cumsum(doc_freqs > 1), 0)[codes]
    postings = np.full((posting_ids.max(initial=0) + 1, len(sizes)), -1, np.int16)
    postings[posting_ids, sketch_ids] = ranks
    postings[0] = -1

    size_mask = 100 * sizes[:, None] >= config.percent * sizes
    candidates = pair_mask & size_mask & size_mask.T
    for i in np.flatnonzero(candidates.any(axis=1)):
        neighbours = np.flatnonzero(candidates[i])
        neighbour_ranks = postings[posting_ids[offsets[i] : offsets[i + 1]]][
            :, neighbours
        ]
        running_overlap = np.cumsum(neighbour_ranks >= 0, axis=0, dtype=np.int16)
        rank_in_union = (
            np.arange(lengths[i])[:, None] + neighbour_ranks + 1 - running_overlap
        )
        n_matches = ((neighbour_ranks >= 0) & (rank_in_union < k)).sum(axis=0)
        overlap = running_overlap[-1].astype(np.int64)
        is_similar = 100 * overlap >= config.percent * (
            sizes[i] + sizes[neighbours] - overlap
        )
        is_exact = np.maximum(sizes[i], sizes[neighbours]) <= k
        candidates[i, neighbours] = np.where(
            is_exact, is_similar, n_matches >= config.least_agreement
        )
    return candidates


def merge_verified_pairs(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    candidates: Sequence[np.ndarray],
    percent: int,
) -> np.ndarray:
    """Return component labels after merging the ``candidates`` that pass an exact Jaccard check.

    Merged components take the smallest label. Pairs already in the same component are skipped.
    """
    labels = labels.copy()
    for i, (shingles, neighbours) in enumerate(zip(sets, candidates, strict=True)):
        for j in neighbours[labels[neighbours] != labels[i]]:
            if labels[j] == labels[i]:
                continue
            combined = np.sort(np.concatenate([shingles, sets[j]]), kind="stable")
            overlap = np.count_nonzero(combined[1:] == combined[:-1])
            if 100 * overlap >= percent * (len(combined) - overlap):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels
