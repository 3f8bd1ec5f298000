"""Mergeable summary statistics for computing correlations and regressions.

A summary of k variables is a struct with the row count ``n`` and, for variables i <= j,
``mean_i``, ``low_i``, ``high_i`` and the population covariance ``cov_i_j``. Moments are centred:
pressure has a large mean and a small variance, so raw sums of squares would suffer catastrophic
cancellation. The min and max detect constant variables exactly, which a rounded variance can't.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.workspace import materialize

Origin = Mapping[str, float]
SummarySpecs = Mapping[str, Sequence[str]]
_VariableExpr = Callable[[int], str]

# An origin this many standard deviations from the mean costs four of a variance's sixteen digits.
_MAX_DEVIATIONS = 100


def _build_summary(
    size: int,
    n: str,
    mean: _VariableExpr,
    low: _VariableExpr,
    high: _VariableExpr,
    cov: Callable[[int, int], str],
) -> Column:
    """Build a summary struct from the SQL expressions for its fields."""
    fields = [f"{n} AS n"]
    for i in range(size):
        fields += [
            f"{mean(i)} AS mean_{i}",
            f"{low(i)} AS low_{i}",
            f"{high(i)} AS high_{i}",
        ]
    for i, j in combinations_with_replacement(range(size), 2):
        fields.append(f"{cov(i, j)} AS cov_{i}_{j}")
    return F.expr(f"struct({', '.join(fields)})")


def _covariance_sql(x: str, y: str) -> str:
    return f"var_pop({x})" if x == y else f"covar_pop({x}, {y})"


def summarise(*variables: str) -> Column:
    """Return an aggregate that summarises the rows in which all ``variables`` are non-null.

    The means share a single count, whereas ``avg`` would keep one per variable and group.
    """
    is_complete = " AND ".join(f"`{name}` IS NOT NULL" for name in variables)
    values = [f"IF({is_complete}, double(`{name}`), NULL)" for name in variables]
    count = f"count({values[0]})"
    return _build_summary(
        len(values),
        n=count,
        mean=lambda i: f"try_divide(sum({values[i]}), {count})",
        low=lambda i: f"min({values[i]})",
        high=lambda i: f"max({values[i]})",
        cov=lambda i, j: _covariance_sql(values[i], values[j]),
    )


def estimate_origin(
    table: DataFrame, variables: Sequence[str], sample_size: int = 5000
) -> Origin:
    """Estimate an origin from the medians of the finite values in a stored table's first rows."""
    sample = table.select(*variables).head(sample_size)

    def get_median(name: str) -> float:
        values = [
            row[name]
            for row in sample
            if row[name] is not None and math.isfinite(row[name])
        ]
        return float(median_low(values or [0]))

    return {name: get_median(name) for name in variables}


def _shifted_sums(origin: Origin, variables: Sequence[str]) -> Column:
    """Return a summary-shaped aggregate that sums deviations from ``origin`` and their products."""
    deviations = [f"(`{name}` - double('{origin[name]}'))" for name in variables]
    return _build_summary(
        len(variables),
        n="count(*)",
        mean=lambda i: f"sum({deviations[i]})",
        low=lambda i: f"min(`{variables[i]}`)",
        high=lambda i: f"max(`{variables[i]}`)",
        cov=lambda i, j: f"sum({deviations[i]} * {deviations[j]})",
    )


def _summary_from_sums(
    sums_col: str, origin: Origin, variables: Sequence[str]
) -> Column:
    """Return an aggregate that merges ``_shifted_sums`` with a common origin into a summary."""

    def average_sql(field: str) -> str:
        return f"(sum(`{sums_col}`.{field}) / sum(`{sums_col}`.n))"

    offsets = [average_sql(f"mean_{i}") for i in range(len(variables))]
    return _build_summary(
        len(variables),
        n=f"zeroifnull(sum(`{sums_col}`.n))",
        mean=lambda i: f"double('{origin[variables[i]]}') + {offsets[i]}",
        low=lambda i: f"min(`{sums_col}`.low_{i})",
        high=lambda i: f"max(`{sums_col}`.high_{i})",
        cov=lambda i, j: f"{average_sql(f'cov_{i}_{j}')} - {offsets[i]} * {offsets[j]}",
    )


def _aggregate_shifted_sums(
    df: DataFrame, key: str, specs: SummarySpecs, origin: Origin
) -> DataFrame:
    """Summarise each key from shifted sums, grouping by null mask first to avoid null checks."""
    bits = {name: 1 << position for position, name in enumerate(origin)}
    null_mask = sum(F.isnull(name).cast("long") * bit for name, bit in bits.items())
    filled = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in origin
    ]
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = [F.sum("rows").alias("rows")]
    for name, variables in specs.items():
        is_complete = F.col("_gaps").bitwiseAND(sum(map(bits.get, set(variables)))) == 0
        partial_aggs.append(
            F.when(is_complete, _shifted_sums(origin, variables)).alias(name)
        )
        final_aggs.append(_summary_from_sums(name, origin, variables).alias(name))
    partials = (
        df.select(key, null_mask.alias("_gaps"), *filled)
        .groupBy(key, "_gaps")
        .agg(*partial_aggs)
    )
    return partials.groupBy(key).agg(*final_aggs)


def _aggregate_centred_moments(
    df: DataFrame, key: str, specs: SummarySpecs
) -> DataFrame:
    columns = [summarise(*variables).alias(name) for name, variables in specs.items()]
    return df.groupBy(key).agg(F.count("*").alias("rows"), *columns)


def _is_numerically_stable(
    summary_col: str, origin: Origin, variables: Sequence[str]
) -> Column:
    """Check that each variable's sums around ``origin`` are finite and retain enough precision."""
    s, is_stable = F.col(summary_col), F.lit(True)
    for i, name in enumerate(variables):
        variance = s[f"cov_{i}_{i}"]
        near_origin = (
            s[f"mean_{i}"] - origin[name]
        ) ** 2 < _MAX_DEVIATIONS**2 * variance
        is_stable &= (variance < float("inf")) & (
            near_origin | (s[f"low_{i}"] == s[f"high_{i}"])
        )
    return (s["n"] == 0) | is_stable


def summarise_groups(
    df: DataFrame, key: str, specs: SummarySpecs, origin: Origin | None = None
) -> DataFrame:
    """Compute each key's row count (``rows``) and one summary column per entry in ``specs``.

    Centring costs Spark several divisions per row and moment. Given an ``origin`` near the values
    of at most 63 variables, cheaper shifted sums are used instead. Keys that lose too much
    precision are rescanned and centred, so an origin suits a stored table and a poor one is slow.
    """
    if origin is None:
        return _aggregate_centred_moments(df, key, specs)
    summaries = materialize(_aggregate_shifted_sums(df, key, specs, origin))
    is_stable = F.lit(True)
    for name, variables in specs.items():
        is_stable &= _is_numerically_stable(name, origin, variables)
    unstable_keys = summaries.filter(~is_stable).select(F.col(key).alias("_doubtful"))
    if unstable_keys.isEmpty():
        return summaries
    unstable_df = df.join(
        unstable_keys, F.col(key).eqNullSafe(F.col("_doubtful")), "left_semi"
    )
    return summaries.filter(is_stable).unionByName(
        _aggregate_centred_moments(unstable_df, key, specs)
    )


def append_constant_variable(
    summary_col: str, size: int, value_col: str, weight_col: str
) -> Column:
    """Append a constant to a summary, counting each summarised row ``weight_col`` times.

    ``value_col`` becomes the last variable. If it is null, the resulting row count is zero.
    """

    def extend_field(field: str) -> _VariableExpr:
        return lambda i: (
            f"`{summary_col}`.{field}_{i}" if i < size else f"double(`{value_col}`)"
        )

    return _build_summary(
        size + 1,
        n=f"IF(`{value_col}` IS NULL, 0, `{summary_col}`.n * `{weight_col}`)",
        mean=extend_field("mean"),
        low=extend_field("low"),
        high=extend_field("high"),
        cov=lambda i, j: f"`{summary_col}`.cov_{i}_{j}" if j < size else "double(0)",
    )


def pool_summaries(
    summaries: DataFrame, keys: Sequence[str], size: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge the ``summary`` rows of each key into one, and sum the columns named in ``totals``.

    Spark has no weighted covariance, so summaries with equal counts are merged first using
    built-in aggregates. N rows have fewer than sqrt(2N) distinct counts, and only those few
    partial summaries are then weighted around their pooled mean.
    """
    masked = summaries.withColumn("s", F.when(F.col("summary.n") > 0, F.col("summary")))
    sums = [F.sum(name).alias(name) for name in totals]
    extremes = {
        "low": lambda i: f"min(s.low_{i})",
        "high": lambda i: f"max(s.high_{i})",
    }
    equally_weighted = _build_summary(
        size,
        n="sum(s.n)",
        mean=lambda i: f"avg(s.mean_{i})",
        cov=lambda i, j: f"avg(s.cov_{i}_{j}) + {_covariance_sql(f's.mean_{i}', f's.mean_{j}')}",
        **extremes,
    )
    partials = masked.groupBy(*keys, "s.n").agg(equally_weighted.alias("s"), *sums)

    key_window = Window.partitionBy(*keys)
    partials = partials.withColumn(
        "share", F.col("s.n") / F.sum("s.n").over(key_window)
    )
    means = [F.col(f"s.mean_{i}") for i in range(size)]
    offsets = {
        f"d{i}": m - F.sum(m * F.col("share")).over(key_window)
        for i, m in enumerate(means)
    }
    weighted = _build_summary(
        size,
        n="zeroifnull(sum(s.n))",
        mean=lambda i: f"sum(share * s.mean_{i})",
        cov=lambda i, j: f"sum(share * (s.cov_{i}_{j} + d{i} * d{j}))",
        **extremes,
    )
    return (
        partials.withColumns(offsets)
        .groupBy(*keys)
        .agg(weighted.alias("summary"), *sums)
    )
