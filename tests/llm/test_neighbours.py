"""Tests for Hilbert key ordering and for nearest-neighbour search against brute force."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apron.llm import neighbours
from apron.llm.hilbert import hilbert_keys
from apron.llm.neighbours import build_index, search
from apron.llm.staging import stage


def table(spark, rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def brute_force_knn(points, query_ids, k=10):
    results = {}
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            i for i in np.argsort(distances, kind="stable")[: k + 1] if i != query_id
        ]
        results |= {(query_id, i): distances[i] for i in nearest[:k]}
    return results


def compute_recall(rows, points, query_ids):
    ground_truth = brute_force_knn(points, query_ids)
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for row in rows:
        distance = math.dist(points[row.query_id], points[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    return sum((row.query_id, row.vec_id) in ground_truth for row in rows) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 48))[rng.integers(400, size=20_000)]
    points += 0.1 * rng.normal(size=points.shape)
    df = table(spark, list(enumerate(points)))
    index = build_index(df)
    results = search(index, df.filter("vec_id % 100 = 0")).collect()
    assert index.window <= len(points) / 100
    assert index.entries.count() == len(index.curves) * len(points)
    assert index.vectors.count() == len(points)
    assert "vector" not in index.entries.columns
    assert compute_recall(results, points, range(0, len(points), 100)) >= 0.95
    single_pass_df = search(
        index, df.filter("vec_id % 100 = 0"), curves_per_pass=len(index.curves)
    )
    assert sorted(single_pass_df.collect()) == sorted(results)


def test_duplicate_vectors_return_smallest_ids_when_block_is_split(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 16)
    points = np.random.default_rng(0).normal(size=(3000, 8))
    points[::3] = points[0]
    df = table(spark, list(enumerate(points)))
    results = search(build_index(df), df.filter("vec_id % 30 = 0")).collect()
    expected = brute_force_knn(points, range(0, 3000, 30))
    assert {(row.query_id, row.vec_id): row.score for row in results} == expected


def test_zones_limit_broadcast_size_without_changing_results(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 2))
    vectors_df = table(spark, list(enumerate(points)))
    index = build_index(vectors_df, n_curves=2)
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(neighbours, "stage", stage_spy)
    monkeypatch.setattr(neighbours, "_ZONES", 3)
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 1)
    # Use only a few queries so that most blocks in each zone are never probed.
    results = search(index, vectors_df.filter("vec_id % 1000 = 0")).collect()
    assert compute_recall(results, points, range(0, 3000, 1000)) == 1
    (zones,) = [df.collect() for df in staged_dfs if "copies" in df.columns]
    assert 0 < len(zones) <= 3


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (2, [1, 1]),
        (1, [1, -1]),
        (1, [1, -1]),
        (3, [4, 4]),
        (3, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    df = table(spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)])
    df = df.withColumns({"id": F.lit("x"), "score": F.lit("y")})
    result = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    df = table(spark, rows)
    assert search(build_index(df), df).collect() == []
