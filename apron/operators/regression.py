"""Ordinary least squares per group.

Spark reduces each group to one row of moments, with partial aggregation, and only that row is
solved in Python. No group is ever held in memory.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from apron.operators.linear_models import fit_least_squares
from apron.operators.moments import Origin, summarise_groups
from apron.operators.rows import filter_complete_cases
from apron.schemas import DOUBLE, LONG, extend_schema, build_schema

INTERCEPT = "const"

# Column names of the published regression table.
FIT_STATISTICS_SCHEMA = build_schema(
    R_squared=DOUBLE,
    Adj_R_squared=DOUBLE,
    F_statistic=DOUBLE,
    Prob_F_statistic=DOUBLE,
    Log_Likelihood=DOUBLE,
    AIC=DOUBLE,
    BIC=DOUBLE,
    No_Observations=LONG,
    Df_Residuals=LONG,
    Df_Model=LONG,
)
TERM_STATISTICS_SCHEMA = build_schema(
    coef=DOUBLE,
    std_err=DOUBLE,
    t=DOUBLE,
    p_value=DOUBLE,
    conf_low=DOUBLE,
    conf_high=DOUBLE,
)
_FIT_SCHEMA = extend_schema(
    FIT_STATISTICS_SCHEMA, terms=ArrayType(TERM_STATISTICS_SCHEMA)
)


def fit_summaries(summaries: DataFrame, num_regressors: int) -> DataFrame:
    """Add an OLS ``fit`` for each non-empty ``summary``, using its last variable as the outcome."""
    fit_type = to_arrow_type(_FIT_SCHEMA)

    @F.arrow_udf(_FIT_SCHEMA)
    def solve(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fit_least_squares(row, num_regressors) for row in batch.to_pylist()],
            fit_type,
        )

    return summaries.where(F.col("summary.n") > 0).withColumn("fit", solve("summary"))


def fit_groups(
    df: DataFrame, key: str, y: str, xs: Sequence[str], origin: Origin | None = None
) -> DataFrame:
    """Return the ``summary`` and ``fit`` of each key's complete rows, omitting keys with none.

    An ``origin`` speeds this up on a stored table; see ``summarise_groups``.
    """
    summaries = summarise_groups(
        filter_complete_cases(df, [*xs, y]), key, {"summary": [*xs, y]}, origin
    )
    return fit_summaries(summaries.select(key, "summary"), len(xs))


def explode_terms(fits: DataFrame, key: str, xs: Sequence[str]) -> DataFrame:
    """Explode each fit into one row per term ``x``, repeating the fit statistics on each row."""
    statistics = [f"fit.{name}" for name in FIT_STATISTICS_SCHEMA.names]
    terms = fits.select(
        key, *statistics, F.posexplode_outer("fit.terms").alias("index", "term")
    )
    term_name = F.lit([INTERCEPT, *xs])[F.col("index")]
    return terms.select(
        key, *FIT_STATISTICS_SCHEMA.names, term_name.alias("x"), "term.*"
    )


def grouped_ols(df: DataFrame, key: str, y: str, xs: Sequence[str]) -> DataFrame:
    """Return each key's intercept ``const`` and one slope column named after each of ``xs``."""
    coefs = F.col("fit.terms.coef")
    coef_cols = [
        coefs[index].alias(term) for index, term in enumerate((INTERCEPT, *xs))
    ]
    return fit_groups(df, key, y, xs).select(key, *coef_cols)


def ols_fit_statistics(df: DataFrame, key: str, y: str, xs: Sequence[str]) -> DataFrame:
    """Return R squared, the F test, log-likelihood, AIC, BIC and degrees of freedom per key."""
    return fit_groups(df, key, y, xs).select(key, "fit.*").drop("terms")


def ols_coefficient_table(
    df: DataFrame, key: str, y: str, xs: Sequence[str], origin: Origin | None = None
) -> DataFrame:
    """Return each key's coefficients with standard errors, t tests and 95% confidence intervals."""
    return explode_terms(fit_groups(df, key, y, xs, origin), key, xs)
