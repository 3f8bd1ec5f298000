"""Projections, filters and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.vocabulary import HUBS, LONG_DELAY_MINUTES, MISSING_TEXT


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the order listed."""
    return df.select([name for name in columns if name in df.columns])


def select_with_default(
    df: DataFrame, columns: Sequence[str], default: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged, then ``columns`` filled with ``default`` where missing or null."""
    fallback = F.lit(default)
    filled = [
        (F.coalesce(name, fallback) if name in df.columns else fallback).alias(name)
        for name in columns
    ]
    return df.select(*keep, *filled)


def filter_either_endpoint(
    df: DataFrame, col_a: str, col_b: str, hubs: Sequence[str]
) -> DataFrame:
    """Keep rows where either endpoint column is an exact match for one of the ``hubs``."""
    return df.filter(F.col(col_a).isin(*hubs) | F.col(col_b).isin(*hubs))


def filter_min_delay(
    df: DataFrame, delay: ColumnOrName, threshold: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Keep rows whose delay is at least ``threshold``."""
    return df.filter(to_column(delay) >= threshold)


def drop_missing_key(
    df: DataFrame, column: str, sentinel: str = MISSING_TEXT
) -> DataFrame:
    """Drop rows where ``column`` is null or equals the placeholder ``sentinel``."""
    return df.filter(F.col(column) != sentinel)


def filter_complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``, and cast those columns to double."""
    casts = {name: F.col(name).cast("double") for name in columns}
    return df.dropna(subset=list(columns)).withColumns(casts)


def matching_hubs(hubs: Sequence[str], *places: ColumnOrName) -> Column:
    """Return an array of the hubs that match any of ``places``, each listed once."""
    endpoints = [to_column(place) for place in places]
    return F.array_compact(
        F.array(*[F.when(F.lit(hub).isin(*endpoints), hub) for hub in hubs])
    )


def explode_by_hub(flights: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Explode each flight into one row per hub at either endpoint, as ``target_airport``."""
    target_airport = F.explode(matching_hubs(hubs, "BOARDING_KOR", "ARRIVED_KOR"))
    return flights.withColumn("target_airport", target_airport)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)
