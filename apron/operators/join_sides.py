"""Planner hints for joins with large inputs or skewed keys."""

from pyspark.sql import DataFrame

_MAX_ROW_LIMIT = 2**31 - 1


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Request a sort-merge join for an input that grows with the data.

    Spark estimates sizes from compressed files and ignores row fan-out, so it can mistakenly
    broadcast a large input.
    """
    return df.hint("merge")


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Allow skew splitting when ``df``, aggregated by the join key, is joined to a skewed input.

    Spark would reuse the aggregate's partitioning, but it splits a skewed partition only in a join
    that shuffles both sides. Coalescing to more partitions than exist leaves the data unchanged
    and drops that partitioning from the plan. A small input is still broadcast.
    """
    return df.coalesce(_MAX_ROW_LIMIT)
