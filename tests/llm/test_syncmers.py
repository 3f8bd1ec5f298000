"""Tests for closed syncmers against a reference implementation, and for anchor similarity."""

import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from apron.llm.syncmers import (
    anchors,
    anchor_similarity,
    matching_positions,
    with_fingerprint,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_native_plan,
    generate_text,
)

BOUNDARY_LENGTH_TEXTS = [generate_text(length, 20)[:length] for length in range(28, 64)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *BOUNDARY_LENGTH_TEXTS,
    "a" * 90,
    "ab😀" * 40,
    generate_text(1, 900),
]


def reference_syncmers(text, k, s):
    smer_hashes = [
        zlib.crc32(text[i : i + s].encode("utf-32-be"))
        for i in range(len(text) - s + 1)
    ]
    syncmers = [
        (i, text[i : i + k])
        for i in range(len(text) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return [
        (i, zlib.crc32(kmer.encode("utf-32-be"))) for i, kmer in syncmers or [(0, text)]
    ]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    anchors_df = pairs_df.select(anchors("a").alias("a"), anchors("b").alias("b"))
    return anchors_df.select(
        anchor_similarity("a", "b"), matching_positions("a", "b")
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(32, 6), (5, 3)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    result = with_fingerprint(documents(spark, TEXTS), k=k, s=s)
    for row in collect_sorted_by_id(result):
        expected = reference_syncmers(row.text or "", k, s)
        assert list(map(tuple, row.anchors)) == expected
        pairs = pairwise([(0, 0), *expected])
        assert row.fingerprint == "".join(
            f"{b - a:02X}{crc:08X}" for (a, _), (b, crc) in pairs
        )


def test_long_text_has_an_anchor_in_every_window(spark):
    text = generate_text(5, 60_000)
    result = with_fingerprint(documents(spark, [text]).repartition(1))
    assert has_native_plan(result)
    positions = [-1, *result.select("anchors.position").first()[0], len(text) - 31]
    assert max(b - a for a, b in pairwise(positions)) <= 26
    assert len(positions) == pytest.approx(len(text) * 2 / 27, rel=0.1)


def test_similarity_measures_overlap_regardless_of_position(spark):
    a, b, c = (generate_text(seed, 500) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (a + b, b + a),
        (a + b, a + c),
        (a, b),
        ("x", "y"),
        (a, c + a),
    ]
    *rows, (_, matches) = compare_pairs(spark, pairs)
    assert [row[0] for row in rows] == pytest.approx([1, 1, 1, 1 / 3, 0, 0], abs=0.05)
    assert len(matches) > 150 and {match.right - match.left for match in matches} == {
        len(c)
    }


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["abc"]).withColumns(
        {"anchors": F.lit(1), "Fingerprint": F.lit(2)}
    )
    first, second = with_fingerprint(docs.union(docs)).collect()
    assert first == second and len(first) == 4 and len(first.fingerprint) == 10
    assert with_fingerprint(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="even"):
        anchors("text", k=8, s=3)
