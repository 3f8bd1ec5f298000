"""Ridge estimation of the additive effects of two crossed factors on one value."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apron.workspace import materialize


def fit_ridge_effects(
    cells: DataFrame,
    group: str,
    block_cols: Sequence[str],
    penalty: float,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return the ``effect`` per ``group`` in the ridge fit of value = group effect + block effect.

    ``cells`` is a materialized table with the count ``n`` and ``total`` of the values for each
    group and block. Given the group effects, the optimal block effects are shrunken means.
    Substituting them leaves a linear system in the group effects, solved with one pass over the
    cells per iteration. Its eigenvalues are at least ``penalty``, so the residual norm guarantees
    that every effect is within ``tolerance`` of the exact solution.
    """

    def compute_absorbed(amounts: DataFrame) -> DataFrame:
        """Return, per group, the part of the cells' ``amount`` absorbed by the block effects.

        A block has at most one cell per group, so window partitions are small. Joining cells to
        blocks instead would make Spark rebroadcast one side on every iteration.
        """
        window = Window.partitionBy(*block_cols)
        shrunken_mean = F.sum("amount").over(window) / (
            F.sum("n").over(window) + penalty
        )
        grouped = amounts.withColumn("block_effect", shrunken_mean).groupBy(group)
        return grouped.agg(F.expr("sum(n * block_effect) AS absorbed"))

    def matvec(state: DataFrame) -> DataFrame:
        amounts = cells.join(state, group).withColumn("amount", F.expr("n * direction"))
        product = F.expr("size * direction - absorbed")
        return (
            state.join(compute_absorbed(amounts), group)
            .withColumn("response", product)
            .drop("absorbed")
        )

    initial_state = (
        cells.groupBy(group)
        .agg((F.sum("n") + penalty).alias("size"), F.sum("total").alias("total"))
        .join(compute_absorbed(cells.withColumnRenamed("total", "amount")), group)
        .select(group, "size", F.expr("total - absorbed AS residual"))
    )
    solution = _solve_conjugate_gradient(
        materialize(initial_state), matvec, tolerance * penalty
    )
    return solution.select(group, "effect")


def _solve_conjugate_gradient(
    initial_state: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    residual_tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve a positive definite system for each row's ``effect`` by conjugate gradient.

    Each row provides its right-hand side as ``residual`` and its preconditioner as ``size``.
    ``matvec`` adds ``response``, the product of the system matrix and the ``direction`` column.
    """
    rho_term = "residual * residual / size"
    precond_residual = F.expr("residual / size")
    state = initial_state.withColumns(
        {"effect": F.lit(0.0), "direction": precond_residual}
    )
    for _ in range(max_iterations):
        state = materialize(matvec(state))
        rho, curvature = _collect_sums(state, rho_term, "direction * response")
        step_size = rho / curvature if curvature else 0.0
        effect = F.col("effect") + step_size * F.col("direction")
        residual = F.col("residual") - step_size * F.col("response")
        state = state.withColumns({"effect": effect, "residual": residual})

        next_rho, squared_norm = _collect_sums(state, rho_term, "residual * residual")
        if squared_norm <= residual_tolerance**2:
            return state
        state = state.withColumn(
            "direction", precond_residual + next_rho / rho * F.col("direction")
        )
    raise RuntimeError(f"The effects did not settle within {max_iterations} steps")


def _collect_sums(df: DataFrame, *terms: str) -> list[float]:
    return [
        total or 0.0
        for total in df.selectExpr(*[f"sum({term})" for term in terms]).first()
    ]
