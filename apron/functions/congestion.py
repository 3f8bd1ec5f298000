"""Car park congestion, derived from occupancy counts or airport-reported percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.vocabulary import BUSY, FREE, FULL

# Inclusive upper bounds on the occupancy percentage for the free and busy labels.
FREE_LIMIT, BUSY_LIMIT = 90, 95


def congestion_level(occupied: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a struct of ``degree`` (integer percentage, or 100 if labelled full) and ``label``.

    Both are null if a count is missing or capacity is 0. The percentage is computed as a double
    and truncated to match historical data, so 29 of 100 gives 28.
    """
    percent = F.try_divide(occupied, total) * 100
    full = percent > BUSY_LIMIT
    label = F.when(percent <= FREE_LIMIT, FREE).when(~full, BUSY).when(full, FULL)
    degree = F.when(full, 100).otherwise(percent.try_cast("bigint"))
    return F.struct(degree.alias("degree"), label.alias("label"))


def reported_degree(text: ColumnOrName) -> Column:
    """Parse the leading digits of a percentage such as ``87.5%``, capped at 100; null if none."""
    percent = F.regexp_extract(text, r"\A\d+", 0).try_cast("double")
    return F.when(percent > 100, 100).otherwise(percent).cast("bigint")


def is_full(label: ColumnOrName) -> Column:
    """Check whether a lot is labelled full; false for a null label."""
    return to_column(label).eqNullSafe(FULL)
