"""Approximate nearest neighbour search using shifted space-filling curves.

All vectors are sorted along several Hilbert curves. A query's candidates are the rows in a window
around its position on each curve. Candidates from all curves are merged and reranked by exact
distance.

The required window size depends on the data: small for clustered data or low intrinsic
dimensionality, and a large fraction of the table for uniform high-dimensional data. The index
therefore calibrates it against the exact neighbours of a sample of its own rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.llm.batches import to_list_array
from apron.llm.hilbert import HilbertCurve, fit_curves
from apron.llm.staging import stage, staged, with_position
from apron.operators.join_sides import hint_sort_merge

_MATCHES = "query_id long, vec_id long, score double"
# Approximate number of indexed rows and queries that a task compares at a time.
_BLOCK_ROWS, _BLOCK_QUERIES = 2048, 1024
# Every Nth index entry is a fence pointer, used to locate queries on a curve.
_FENCE_SPACING = 16
# Maximum number of zones (groups of adjacent blocks). Bounds the size of the broadcast table.
_ZONES = 65_536


class CurveIndex(NamedTuple):
    """An index of vectors sorted along multiple Hilbert curves.

    ``entries`` has ``curve``, ``key``, ``id`` and a global ``position`` numbered consecutively
    across curves. ``vectors`` stores each ``id`` and ``vector`` once, with its ``positions`` on all
    curves. ``recall`` is the measured recall with ``window`` rows on either side of a query.
    """

    entries: DataFrame
    vectors: DataFrame
    curves: list[HilbertCurve]
    n_rows: int
    k: int
    window: int
    recall: float


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    recall: float = 0.97,
    n_curves: int = 8,
    n_axes: int = 12,
    sample_size: int = 256,
    min_window: int = 128,
    seed: int = 0,
) -> CurveIndex:
    """Index all valid rows and calibrate the window to reach the target ``recall`` at ``k``.

    The curves and the window are fitted on ``sample_size`` rows. A row is invalid if its key is
    null, if its vector is null, empty or zero or has a null or non-finite component, or if its
    dimension isn't the most common one.
    """
    vectors = _filter_valid_vectors(df, key, vector)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors = vectors.filter(F.size("vector") == dim)
    sample = (
        vectors.orderBy(F.xxhash64("id", "vector", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    points = _to_matrix(sample["vector"]) if n_rows else np.zeros((1, dim))
    curves = fit_curves(points, n_curves, n_axes, seed)
    index = CurveIndex(
        *_sort_by_curve_key(vectors, curves), curves, n_rows, k, min_window, 1.0
    )

    required_sizes = _required_window_sizes(index, vectors, sample) if n_rows else []
    if not len(required_sizes):
        return index
    window = max(min_window, int(np.quantile(required_sizes, recall, method="higher")))
    return index._replace(
        window=window, recall=float(np.mean(required_sizes <= window))
    )


def search(
    index: CurveIndex,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    curves_per_pass: int = 2,
) -> DataFrame:
    """Return the approximate nearest neighbours of each valid query.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the Euclidean
    distance in double precision, with ties broken by the smaller id. A query never matches its own
    id. Rows or queries that share an id are deduplicated, keeping the minimum distance. The result
    is empty if there are no valid rows or queries. Other input columns are ignored.

    Each curve needs its own shuffle of the vectors. ``curves_per_pass`` limits how many of those
    are on disk at a time, and has no effect on the result.
    """
    curve_start = F.col("curve").cast("long") * index.n_rows
    windows = _locate_queries(
        index, _filter_valid_vectors(queries, key, vector)
    ).select(
        "curve",
        "id",
        "vector",
        F.greatest(F.col("place") - index.window, curve_start).alias("first"),
        F.least(F.col("place") + index.window, curve_start + index.n_rows - 1).alias(
            "last"
        ),
    )
    blocks = F.expr(f"sequence(first div {_BLOCK_ROWS}, last div {_BLOCK_ROWS})")
    probes = windows.withColumn("block", F.explode(blocks)).withColumn(
        "zone", _block_zone(index)
    )
    replication = F.broadcast(stage(_zone_replication_factors(probes)))
    passes = batched(range(len(index.curves)), curves_per_pass)
    matches = [
        stage(_search_curves(index, probes, replication, curves)) for curves in passes
    ]
    return _top_k_matches(reduce(DataFrame.union, matches), index.k)


def _block_zone(index: CurveIndex) -> Column:
    """Map ``block`` to a zone id, which is below ``_ZONES`` regardless of index size."""
    blocks_per_zone = len(index.curves) * index.n_rows // (_BLOCK_ROWS * _ZONES) + 1
    return F.expr(f"block div {blocks_per_zone}")


def _zone_replication_factors(probes: DataFrame) -> DataFrame:
    """Compute each probed ``zone``'s replication factor (``copies``) from its hottest block."""
    probe_counts = probes.groupBy("zone", "block").count()
    return probe_counts.groupBy("zone").agg(
        F.ceil(F.max("count") / _BLOCK_QUERIES).alias("copies")
    )


def _search_curves(
    index: CurveIndex, probes: DataFrame, replication: DataFrame, curves: Sequence[int]
) -> DataFrame:
    """Return each query's top k matches at positions ``first`` to ``last`` on the given curves."""
    curve_probes = probes.filter(F.col("curve").isin(*curves))
    salted_probes = curve_probes.join(replication, "zone").selectExpr(
        "block AS probed",
        "pmod(xxhash64(id), copies) AS share",
        "id",
        "vector",
        "first",
        "last",
    )
    curve_positions = F.array(*(F.col("positions")[curve] for curve in curves))
    replicated = (
        index.vectors.withColumn("position", F.explode(curve_positions))
        .withColumn("block", F.expr(f"position div {_BLOCK_ROWS}"))
        .withColumn("zone", _block_zone(index))
        .join(replication, "zone")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .selectExpr("block", "copy", "id AS row_id", "vector AS row_vector", "position")
    )
    k = index.k

    def rerank(queries: pa.Table, block: pa.Table) -> pa.Table:
        positions = block["position"].to_numpy()
        first, last = (
            queries[bound].to_numpy()[:, None] for bound in ("first", "last")
        )
        rows = pa.table({"id": block["row_id"], "vector": block["row_vector"]})
        return _find_k_nearest(
            queries, rows, k, (first <= positions) & (positions <= last)
        )

    cogrouped = salted_probes.groupBy("probed", "share").cogroup(
        replicated.groupBy("block", "copy")
    )
    return _top_k_matches(cogrouped.applyInArrow(rerank, _MATCHES), k)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_nulls = F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    return vectors.filter(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _sort_by_curve_key(
    vectors: DataFrame, curves: list[HilbertCurve]
) -> tuple[DataFrame, DataFrame]:
    """Build the ``entries`` and ``vectors`` of an index. Only keys and row numbers are sorted."""
    with staged(vectors.withColumn("row", F.monotonically_increasing_id())) as numbered:
        keys = _with_curve_keys(numbered, curves).drop("vector")
        entries = with_position(keys, "position", ["curve", "key", "id"])
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        indexed = numbered.join(
            hint_sort_merge(entries.groupBy("row").agg(positions)), "row"
        )
        return entries.drop("row"), stage(indexed.drop("row"))


def _with_curve_keys(vectors: DataFrame, curves: list[HilbertCurve]) -> DataFrame:
    """Explode each vector into one row per ``curve``, with its Hilbert ``key`` on that curve."""

    @F.arrow_udf("array<long>")
    def curve_keys(column: pa.Array) -> pa.Array:
        points = _to_matrix(column)
        keys = np.stack([curve.keys(points) for curve in curves], axis=1)
        return to_list_array(keys.ravel(), np.full(len(points), len(curves)))

    valid_vectors = vectors.filter(F.size("vector") == len(curves[0].projection))
    return valid_vectors.select(
        F.posexplode(curve_keys("vector")).alias("curve", "key"), "*"
    )


def _locate_queries(index: CurveIndex, queries: DataFrame) -> DataFrame:
    """Estimate each query's left insertion point (``place``) on every ``curve``."""
    fences = index.entries.filter(F.col("position") % _FENCE_SPACING == 0).select(
        "curve", "key"
    )
    combined = _with_curve_keys(queries, index.curves).unionByName(
        fences, allowMissingColumns=True
    )
    is_fence = F.col("id").isNull()
    row_weight = F.when(is_fence, _FENCE_SPACING).otherwise(0)
    sort_keys = ["curve", "key", F.asc_nulls_last("id")]
    return with_position(combined, "place", sort_keys, row_weight).filter(~is_fence)


def _required_window_sizes(
    index: CurveIndex, vectors: DataFrame, sample: pa.Table
) -> np.ndarray:
    """Return the minimum window size needed to find each exact neighbour of each sampled row."""
    k = index.k

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(sample, batch, k, True).to_batches()

    exact = _top_k_matches(vectors.mapInArrow(brute_force_search, _MATCHES), k)
    positions = _locate_queries(index, vectors.sparkSession.createDataFrame(sample))
    ground_truth = exact.join(
        positions.selectExpr("id AS query_id", "curve", "place"), "query_id"
    )
    # At most one row per sampled row, neighbour and curve is broadcast.
    matches = index.entries.selectExpr("curve", "id AS vec_id", "position").join(
        F.broadcast(ground_truth), ["curve", "vec_id"]
    )
    gaps = matches.groupBy("query_id", "vec_id").agg(
        F.expr("min(abs(position - place)) AS gap")
    )
    return gaps.toArrow()["gap"].to_numpy()


def _find_k_nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int, mask: np.ndarray | bool
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the rows selected by ``mask``."""
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    matches = [(query_ids[:0], row_ids[:0], np.zeros(0))]
    if len(query_ids) and len(row_ids):
        query_vectors = _to_matrix(queries["vector"])
        vectors = _to_matrix(rows["vector"])
        mask = mask & (query_ids[:, None] != row_ids)
        n_duplicates = len(row_ids) - len(np.unique(row_ids))
        candidate_masks = _candidate_mask(
            query_vectors, vectors, mask, k + n_duplicates
        )
        for query_id, query, candidates in zip(
            query_ids, query_vectors, candidate_masks, strict=True
        ):
            ids = row_ids[candidates]
            scores = np.linalg.norm(vectors[candidates] - query, axis=1)
            order = np.lexsort((ids, scores))
            top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            matches.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    columns = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _candidate_mask(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, k: int
) -> np.ndarray:
    """Flag each query's top-k candidates using a matrix product, allowing for rounding error."""
    sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    sq_dists = np.where(mask, sq_norms - 2 * queries @ vectors.T, np.inf)
    error = 1e-12 * sq_norms
    kth = min(k, len(vectors)) - 1
    return mask & (
        sq_dists - error <= np.partition(sq_dists + error, kth, axis=1)[:, kth, None]
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches. Spark applies the limit before shuffling by query."""
    deduped = matches.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
