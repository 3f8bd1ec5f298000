"""Grouped Pearson and rank correlation.

A correlation is null if there are fewer than two pairs or either variable is constant. Spark's
built-in ``corr`` fails the job on a constant variable in ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import nan_to_null
from apron.operators.moments import Origin, summarise, summarise_groups
from apron.operators.ranking import with_running_total


def pearson_from_summary(summary: Column) -> Column:
    """Compute the Pearson correlation from a two-variable summary."""
    has_variance = (summary["low_0"] < summary["high_0"]) & (
        summary["low_1"] < summary["high_1"]
    )
    stddev_product = F.sqrt(summary["cov_0_0"] * summary["cov_1_1"])
    return F.when(has_variance, F.try_divide(summary["cov_0_1"], stddev_product))


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over the rows where both columns are non-null."""
    return pearson_from_summary(summarise(x, y))


def grouped_correlation(
    df: DataFrame, key: str, y: str, xs: Sequence[str], origin: Origin | None = None
) -> DataFrame:
    """Return each key's ``rows`` count and, under each name in ``xs``, its correlation with ``y``.

    Missing values are dropped pairwise, so each correlation uses all rows with both of its values.
    Passing an ``origin`` speeds this up on a materialized table; see ``summarise_groups``.
    """
    values = df.select(key, *[nan_to_null(name).alias(name) for name in (y, *xs)])
    summaries = summarise_groups(values, key, {x: (x, y) for x in xs}, origin)
    return summaries.select(
        key, "rows", *[pearson_from_summary(F.col(x)).alias(x) for x in xs]
    )


def with_centred_rank(
    value_counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each distinct value's ``rank`` within its key, using the counts in ``pairs``.

    Ties get their average rank, and ranks are centred on the key's mean rank.
    """
    ranked = with_running_total(
        value_counts, keys, F.floor(F.col(value) / 16), [value], "pairs"
    )
    centred_rank = F.col("running_total") - (F.col("pairs") + F.col("total")) / 2
    return ranked.select(*value_counts.columns, centred_rank.alias("rank"))
