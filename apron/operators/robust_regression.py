"""Huber regression per group, with each pass over the data shared by all groups."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from apron.operators.linear_models import pseudo_inverse, build_symmetric_matrix
from apron.operators.regression import fit_groups
from apron.schemas import DOUBLE, build_schema
from apron.workspace import materialize

# Weight of the outliers in the Hessian for each trial step. A weight of 1 gives the iteratively
# reweighted least squares step, which is slow but always descends. A weight near 0 gives the Newton
# step, which reaches the minimum once the outliers are correctly identified.
_DAMPING_FACTORS = (1.0, 0.1, 1e-3)

_PROPOSAL_SCHEMA = build_schema(gain=DOUBLE, trials=ArrayType(ArrayType(DOUBLE)))


def _start(df: DataFrame, key: str, y: str, xs: Sequence[str]) -> DataFrame:
    """Initialise each key with its regressors' ``centre`` and the centred OLS fit as sole trial."""

    def get_mean(i: int) -> Column:
        return F.expr(
            f"IF(summary.low_{i} < summary.high_{i}, summary.mean_{i}, summary.low_{i})"
        )

    coefs = F.concat(F.array(get_mean(len(xs))), F.slice("fit.terms.coef", 2, len(xs)))
    centre = F.array(*map(get_mean, range(len(xs))))
    return fit_groups(df, key, y, xs).select(
        key, centre.alias("centre"), F.array(coefs).alias("trials")
    )


def _select_best_trials(
    df: DataFrame,
    state: DataFrame,
    key: str,
    y: str,
    xs: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Select each key's lowest-loss trial in one pass, with its gradient and Hessian terms."""
    terms = range(len(xs) + 1)
    design = ["double(1)", *[f"`{name}` - centre[{i}]" for i, name in enumerate(xs)]]
    prediction = " + ".join(f"coefs[{i}] * ({design[i]})" for i in terms)
    delta = f"double({threshold})"
    agg_exprs = [
        f"avg(IF(abs(r) <= {delta}, r * r / 2, {delta} * (abs(r) - {delta} / 2))) AS loss"
    ]
    agg_exprs += [f"avg((inside + outside) * r * z{i}) AS pull_{i}" for i in terms]
    for i, j in combinations_with_replacement(terms, 2):
        agg_exprs += [
            f"avg({weight} * z{i} * z{j}) AS {weight}_{i}_{j}"
            for weight in ("inside", "outside")
        ]

    trials = state.select(key, "centre", F.posexplode("trials").alias("trial", "coefs"))
    scored = (
        df.join(trials, key)
        .selectExpr(
            f"`{key}`",
            "trial",
            f"`{y}` - ({prediction}) AS r",
            *[f"{design[i]} AS z{i}" for i in terms],
        )
        .withColumn("inside", F.expr(f"double(abs(r) <= {delta})"))
        .withColumn("outside", F.expr(f"IF(abs(r) > {delta}, {delta} / abs(r), 0)"))
        .groupBy(key, "trial")
        .agg(F.expr(f"struct({', '.join(agg_exprs)})").alias("sums"))
        .join(trials, [key, "trial"])
    )
    best = F.min_by(F.struct("centre", "coefs", "sums"), F.struct("sums.loss", "trial"))
    return scored.groupBy(key).agg(best.alias("best")).select(key, "best.*")


def _propose_trials(coefs: Column, sums: Column) -> Column:
    """Return the next trials and the predicted loss reduction (``gain``) of the safest step."""
    proposal_type = to_arrow_type(_PROPOSAL_SCHEMA)

    def build_proposal(current_coefs: list[float], stats: dict) -> dict:
        size = len(current_coefs)
        neg_gradient = np.array([stats[f"pull_{i}"] for i in range(size)])
        inlier_hessian = build_symmetric_matrix(stats, "inside", size)
        outlier_hessian = build_symmetric_matrix(stats, "outside", size)
        steps = [
            pseudo_inverse(inlier_hessian + damping * outlier_hessian)[0] @ neg_gradient
            for damping in _DAMPING_FACTORS
        ]
        return {
            "gain": neg_gradient @ steps[0] / 2,
            "trials": [list(current_coefs + step) for step in steps],
        }

    @F.arrow_udf(_PROPOSAL_SCHEMA)
    def propose(coefs_batch: pa.Array, stats_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(build_proposal, coefs_batch.to_pylist(), stats_batch.to_pylist())),
            proposal_type,
        )

    return propose(coefs, sums)


def fit_grouped_huber(
    df: DataFrame,
    key: str,
    y: str,
    xs: Sequence[str],
    threshold: float,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Return each key's minimum mean Huber ``loss`` with its ``intercept`` and ``slopes`` array.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond. ``df`` must have no
    missing values and is read once per pass, so it should be materialized. A group is excluded
    from later passes once its loss has converged.
    """
    active = materialize(_start(df, key, y, xs))
    converged = None
    for _ in range(max_passes):
        best = _select_best_trials(df, active, key, y, xs, threshold)
        state = best.withColumn(
            "next", _propose_trials(F.col("coefs"), F.col("sums"))
        ).select(key, "centre", "coefs", "sums.loss", "next.gain", "next.trials")
        state = materialize(
            state if converged is None else state.unionByName(converged)
        )
        has_converged = F.col("gain") <= tolerance * (F.col("loss") + tolerance)
        active = state.where(~has_converged)
        converged = state.where(has_converged)
        if active.isEmpty():
            shift = sum(
                F.col("coefs")[i + 1] * F.col("centre")[i] for i in range(len(xs))
            )
            intercept = F.col("coefs")[0] - shift
            slopes = F.slice("coefs", 2, len(xs))
            return state.select(
                key, "loss", intercept.alias("intercept"), slopes.alias("slopes")
            )
    raise RuntimeError(f"Huber regression did not settle within {max_passes} passes")
