"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_filter_pushdown(value: Column) -> Column:
    """Prevent an expensive expression, such as a parser, from being inlined into later filters.

    Spark pushes a filter below a projection by duplicating the projected expression at every
    reference, but it doesn't push filters into a generator. Use this in ``withColumn``.
    """
    return F.explode(F.array(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN highest and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def count_where(condition: Column) -> Column:
    """Count the rows where ``condition`` is true, treating null as false."""
    return F.count(F.when(condition, 1))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows where ``condition`` is true; 0 if none match."""
    return F.sum(F.when(condition, to_column(amount)).otherwise(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
