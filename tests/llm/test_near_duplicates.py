"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apron.llm import near_duplicates, sql
from apron.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from apron.llm.sketches import SimilarityConfig, candidate_pair_mask
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)


def brute_force_clusters(texts):
    """Return each text's shingle count and the smallest index in its connected component."""
    shingles = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels, strict=True))


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts():
    base = generate_text(1, 300)
    passage = generate_text(2, 150)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("one two", "ONE\ttwo", "one two three", "É", "é"),
        *(make_numbered_words("at", 0, stop) for stop in (404, 304)),
        *(make_numbered_words("below", 0, stop) for stop in (404, 303)),
        *(make_numbered_words("short", 0, stop) for stop in (8, 7)),
        *(
            make_numbered_words("chain", start, start + 200)
            for start in range(0, 600, 24)
        ),
        *[base] * 30,
        *(apply_random_edits(base, seed % 14, seed) for seed in range(150)),
        *(f"{passage} {generate_text(100 + n, 20 + n)}" for n in range(80)),
        *(
            long_text,
            apply_random_edits(long_text, 500, 1),
            long_text[: len(long_text) // 2] + generate_text(4, 15_000),
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_nodes", [4, 256])
def test_clusters_match_brute_force(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", block_nodes)
    texts = make_edge_case_texts()
    rows = collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    assert [(row.n_shingles, row.component_id) for row in rows] == brute_force_clusters(
        texts
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_candidate_filter_counts_matches_in_bottom_k_of_union():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    hashes = rng.integers(-(2**62), 2**62, 1500)
    sets = [set(hashes[start : start + 1000].tolist()) for start in range(0, 500, 20)]
    sketches = pa.array([sorted(values)[:128] for values in sets])
    pair_mask = np.triu(np.ones((25, 25), bool), 1)
    candidates = candidate_pair_mask(sketches, np.full(25, 1000), pair_mask, config)
    assert 0 < candidates.sum() < pair_mask.sum()
    for a, b in combinations(range(25), 2):
        n_matches = len(set(sorted(sets[a] | sets[b])[:128]) & sets[a] & sets[b])
        assert candidates[a, b] == (n_matches >= config.least_agreement)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, f"{a} more"),
        (None, a),
        (None, b),
        (5, c),
        (6, None),
        (7, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"row_key": F.lit("x"), "copy": F.lit(2), "row": F.lit(3)})
    expected = [(None, b), (5, a), (5, c), (6, None), (7, None)]
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted(
        [(*row, "x", 2, 3) for row in expected], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
