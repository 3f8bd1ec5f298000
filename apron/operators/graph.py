"""Iterative graph algorithms on an edge table with ``src`` and ``dst`` columns.

Each iteration is one join and one aggregation, so messages to a high-degree node are combined
before the shuffle. State is materialized every few iterations to keep plans short with few jobs.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.workspace import materialize


def propagate_min_labels(
    labels: DataFrame,
    edges: DataFrame,
    join_keys: Sequence[str],
    message: Column,
    steps: int,
) -> DataFrame:
    """Update each node to the minimum of its own and incoming labels, for ``steps`` iterations.

    ``labels`` has ``node``, ``label``, ``changed`` and any columns that identify independent
    searches; ``join_keys`` lists those also in ``edges``. ``message`` computes the label a changed
    node sends along an edge from its ``label`` and the edge's columns, or null to send nothing.
    """
    search_keys = [
        name for name in labels.columns if name not in ("node", "label", "changed")
    ]
    outgoing = edges.withColumnRenamed("src", "node").withColumn("changed", F.lit(True))

    def build_candidate(node: str, label: Column, changed: bool) -> Column:
        choice = F.struct(label.alias("label"), F.lit(changed).alias("changed"))
        return F.struct(F.col(node).alias("node"), choice.alias("choice"))

    candidates = F.array(
        build_candidate("node", F.col("label"), False),
        build_candidate("dst", message, True),
    )
    for _ in range(steps):
        labels = (
            labels.join(outgoing, [*join_keys, "node", "changed"], "left")
            .select(*search_keys, F.inline(candidates))
            .filter("node IS NOT NULL AND choice.label IS NOT NULL")
            .groupBy(*search_keys, "node")
            .agg(F.min("choice").alias("choice"))
            .select(*search_keys, "node", "choice.*")
        )
    return labels


def propagate_until_converged(
    sources: DataFrame,
    edges: DataFrame,
    join_keys: Sequence[str],
    message: Column,
    steps: int = 5,
) -> DataFrame:
    """Run ``propagate_min_labels`` from ``sources`` until no label changes."""
    labels = sources.withColumn("changed", F.lit(True))
    while True:
        labels = materialize(
            propagate_min_labels(labels, edges, join_keys, message, steps)
        )
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")


def connected_components(
    edges: DataFrame, keys: Sequence[str], steps: int = 4
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, per graph (``keys``).

    Edges are undirected. Each phase contracts every node into the lowest-hashed node within a few
    hops and remaps the edges. Even a long chain shrinks by a constant factor, so the number of
    phases is logarithmic (Boegeholz, Brand and Todor, "In-database connected component analysis").
    """
    undirected = edges.select(*keys, "src", "dst").union(
        edges.select(*keys, "dst", "src")
    )
    active_edges = materialize(undirected.distinct())
    members = None
    for phase in count():
        ranked = F.struct(
            F.xxhash64("src", F.lit(phase)).alias("rank"), F.col("src").alias("root")
        )
        nodes = active_edges.select(
            *keys, F.col("src").alias("node"), ranked.alias("label")
        )
        initial_labels = nodes.distinct().withColumn("changed", F.lit(True))
        labels = propagate_min_labels(
            initial_labels, active_edges, keys, F.col("label"), steps
        )
        roots = materialize(labels.select(*keys, "node", "label.root"))

        members = (
            roots if members is None else _replace_by_root(members, "root", roots, keys)
        )
        for endpoint in ("src", "dst"):
            active_edges = _replace_by_root(active_edges, endpoint, roots, keys)
        active_edges = materialize(active_edges.filter("src != dst").distinct())
        if active_edges.isEmpty():
            break
    components = members.groupBy(*keys, "root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(components, [*keys, "root"]).drop("root")


def _replace_by_root(
    df: DataFrame, column: str, roots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    mapping = roots.withColumnRenamed("root", "_root").withColumnRenamed("node", column)
    mapped = df.join(mapping, [*keys, column], "left")
    return mapped.withColumn(column, F.coalesce("_root", column)).drop("_root")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5, steps: int = 8
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from materialized edges with positive ``weight``.

    The scores solve x = 1 + damping * (inflow of x), normalised to sum to 1. If no node's residual
    exceeds e, every x has a relative error of at most e, which keeps each score within the
    relative ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    transitions = materialize(
        edges.join(out_weights, "src")
        .selectExpr("src AS node", "dst", "weight / total AS share")
        .unionByName(nodes.withColumn("dst", F.col("node")), allowMissingColumns=True)
    )
    scores = transitions.filter("share IS NULL").select("node", F.lit(1.0).alias("x0"))
    max_residual = float("inf")
    while max_residual > tolerance / 2:
        for step in range(steps):
            # The self-loop with a null share carries the node's earlier iterates forward.
            history = [
                f"max(IF(share IS NULL, x{i}, NULL)) AS x{i}" for i in range(step + 1)
            ]
            inflow = f"1 + {damping}D * zeroifnull(sum(share * x{step})) AS x{step + 1}"
            incoming = scores.join(transitions, "node").groupBy(
                F.col("dst").alias("node")
            )
            scores = incoming.agg(*map(F.expr, [*history, inflow]))
        scores, max_residual = _extrapolate(materialize(scores), steps)
    total = scores.agg(F.sum("x0")).scalar()
    return scores.select("node", (F.col("x0") / total).alias("score"))


def _extrapolate(history: DataFrame, steps: int) -> tuple[DataFrame, float]:
    """Return the minimum-residual combination of iterates x0, x1, ... and its largest residual.

    This is reduced rank extrapolation, which saves about two thirds of the iterations. It falls
    back to the last iterate whenever that is better, so it never slows convergence.
    """
    residuals = [f"(x{i + 1} - x{i})" for i in range(steps)]
    products = history.selectExpr(
        *[f"zeroifnull(sum({a} * {b}))" for a in residuals for b in residuals]
    )
    gram = np.reshape(products.first(), (steps, steps))
    if not gram[-1, -1]:
        return history.selectExpr("node", f"x{steps} AS x0"), 0.0
    weights = np.linalg.solve(gram + 1e-12 * np.diag(np.diag(gram)), np.ones(steps))

    def weighted_sum_sql(coefs: np.ndarray, terms: Sequence[str]) -> str:
        return " + ".join(
            f"{coef:.17e} * {term}" for coef, term in zip(coefs, terms, strict=True)
        )

    candidates = [weights / weights.sum(), np.eye(steps)[-1]]
    norm_exprs = [
        f"array(sum(abs({weighted_sum_sql(c, residuals)})), max(abs({weighted_sum_sql(c, residuals)})))"
        for c in candidates
    ]
    norms = history.selectExpr(*norm_exprs).first()
    best_index = norms.index(min(norms))
    extrapolated = weighted_sum_sql(
        candidates[best_index], [f"x{i + 1}" for i in range(steps)]
    )
    return history.selectExpr("node", f"{extrapolated} AS x0"), norms[best_index][1]
