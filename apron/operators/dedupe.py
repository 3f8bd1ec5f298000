"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal."""
    return df.distinct()


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row by ``order`` for each key, treating null keys as equal.

    Spark reduces each task's input to one row per key before the shuffle, so hot keys don't cause
    skew. The key hash is sorted first because ids and timestamps share common prefixes, which makes
    them slow to sort.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Keep the greatest row per key by ``order_cols``, breaking ties on all remaining columns.

    Nulls rank lowest. Every column is compared, so the result doesn't depend on input row order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_cols)]
    return keep_first_per_key(
        df, keys, [F.desc(name) for name in (*order_cols, *tiebreakers)]
    )


def get_rows_to_upsert(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the ``updates`` that ``deduplicate_by_key`` would keep and ``existing`` lacks."""
    combined = updates.withColumn("_existed", F.lit(False)).unionByName(
        existing.withColumn("_existed", F.lit(True))
    )
    return (
        deduplicate_by_key(combined, keys, *order_cols)
        .filter("NOT _existed")
        .drop("_existed")
    )


def replace_keys(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``updates`` plus the existing rows for other keys, treating null keys as equal.

    If Spark estimates ``updates`` is small enough to broadcast, existing rows aren't shuffled.
    """
    updated_keys = updates.select(F.struct(*keys).alias("_replaced"))
    unchanged = existing.join(
        updated_keys, F.struct(*keys) == F.col("_replaced"), "left_anti"
    )
    return updates.unionByName(unchanged)


def upsert_by_key(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, preferring ``updates`` over ``existing``."""
    updates, existing = (deduplicate_by_key(df, keys) for df in (updates, existing))
    return replace_keys(updates, existing, keys)
