"""Tests for lossless round trips, and for sampling and token counts against full enumeration."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from apron.llm.piece_sampling import decode, encode
from apron.llm.pieces import DEFAULT_MODEL, build_pieces, load_pieces
from apron.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 3000,
    " " * 700,
    "梦😀é" * 500,
    generate_text(0, 400_000),
]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def segmentations(pieces):
    """Return a function that maps each non-fallback segmentation of a text to its weight."""
    surfaces = enumerate(pieces.surfaces.to_pylist())
    piece_to_id = {
        data: i for i, data in surfaces if data and not pieces.is_fallback[i]
    }

    def enumerate_paths(data):
        ends = [end for end in range(1, len(data) + 1) if data[:end] in piece_to_id]
        paths = [
            (piece_to_id[data[:end]], *rest)
            for end in ends
            for rest in enumerate_paths(data[end:])
        ]
        return paths if data else [()]

    def compute_weights(text, alpha):
        paths = enumerate_paths(f" {text}".encode())
        return {
            path: math.exp(alpha * pieces.log_probabilities[list(path)].sum())
            for path in paths
        }

    return compute_weights


def test_round_trip_is_lossless_with_spark_and_sentencepiece_decoders(spark, pieces):
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    encoded = encode(documents(spark, TEXTS), pieces, alpha=0.1)
    rows = (
        encoded.withColumn("decoded", decode("piece_ids", pieces))
        .toArrow()
        .sort_by("doc_id")
    )
    assert rows["decoded"].to_pylist() == TEXTS and all(rows["lossless"].to_pylist())
    null_encoding, *encodings = rows["piece_ids"].to_pylist()
    assert (null_encoding, encodings[0]) == (None, [])
    assert [processor.decode(ids) for ids in encodings] == TEXTS[1:]


def test_decode_skips_control_symbols_and_replaces_invalid_utf8(spark, pieces):
    ids = F.array(*map(F.lit, [1, 261, None, 3 + 0xFF, 2]))
    assert spark.range(1).select(decode(ids, pieces)).first()[0] == "t�"


def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, pieces, segmentations
):
    n_samples = 40_000
    weights = segmentations("on tint", 0.15)
    docs = spark.range(n_samples).selectExpr("id AS doc_id", "'on tint' AS text")
    counts = Counter(
        map(tuple, encode(docs, pieces, alpha=0.15).toArrow()["piece_ids"].to_pylist())
    )
    assert set(counts) <= set(weights) and len(counts) > 30
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 4.5 * math.sqrt(expected) + 2


def test_sampling_depends_only_on_key_text_and_seed(spark, pieces):
    def sample_ids(docs, seed=0):
        return [
            row.piece_ids
            for row in collect_sorted_by_id(encode(docs, pieces, seed=seed))
        ]

    docs = documents(spark, [generate_text(seed // 2, 200) for seed in range(12)])
    baseline = sample_ids(docs.coalesce(1))
    assert (
        sample_ids(docs.repartition(3).withColumn("piece_ids", F.lit("clash")))
        == baseline
    )
    assert sample_ids(docs.union(docs).filter("doc_id = 5")) == [baseline[5]] * 2
    assert baseline[0] != baseline[1] and sample_ids(docs, seed=1)[0] != baseline[0]
    assert len(sample_ids(docs.withColumn("doc_id", F.lit(None).cast("long")))) == 12


def test_token_counts_match_full_enumeration(spark, pieces, segmentations):
    texts = ["the then there", "unrelated", "a  b   ", "été étés", "the"]
    for row in collect_sorted_by_id(
        count_tokens(documents(spark, texts).coalesce(1), pieces, alpha=0.3)
    ):
        weights = segmentations(row.text, 0.3)
        total = sum(weights.values())
        assert row.n_tokens == len(max(weights, key=weights.get))
        assert row.log_likelihood == pytest.approx(math.log(total))
        mean = sum(len(path) * weight for path, weight in weights.items()) / total
        assert row.expected_tokens == pytest.approx(mean)


def test_breaks_ties_by_longest_last_piece(spark):
    surfaces = [*(bytes([byte]) for byte in range(256)), b" ", b"a", b" a"]
    tied_pieces = build_pieces(
        surfaces, np.array([-1.0] * 258 + [-2.0]), np.arange(259) < 256
    )
    row = count_tokens(documents(spark, ["a"]), tied_pieces).first()
    assert (row.n_tokens, row.expected_tokens) == (1, pytest.approx(1.5))
    with pytest.raises(ValueError, match="byte fallback"):
        build_pieces([b"a"], np.zeros(1), np.zeros(1, bool))


def test_token_counts_match_best_encoding_for_edge_case_and_long_texts(spark, pieces):
    docs = documents(spark, TEXTS).withColumn("n_tokens", F.lit("clash"))
    best_encodings = encode(docs.union(docs), pieces, alpha=1e5)
    counts_df = count_tokens(best_encodings, pieces).withColumn(
        "piece_ids", F.array_size("piece_ids")
    )
    rows = collect_sorted_by_id(counts_df.drop("text"))
    assert [row.n_tokens for row in rows] == [row.piece_ids or 0 for row in rows]
    assert len(rows) == 2 * len(TEXTS)
    assert (rows[0].log_likelihood, rows[-1].n_pre_tokens) == (0, 400_000)


def test_empty_input_returns_no_rows(spark, pieces):
    assert count_tokens(encode(documents(spark, []), pieces), pieces).collect() == []
