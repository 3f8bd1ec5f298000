"""Delay metrics computed from scheduled and estimated HHMM times.

The published tables use three inconsistent definitions: 09:55 to 10:00 is -5 by
``schedule_slack_minutes``, 5 by ``delay_minutes`` and 45 by ``hhmm_difference``. They are kept
because dashboards depend on them. All other analyses use ``rollover_delay``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.functions.times import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    is_known_hhmm,
    hhmm_to_minutes_unchecked,
)
from apron.vocabulary import LONG_DELAY_MINUTES

DelayDefinition = Callable[[ColumnOrName, ColumnOrName], Column]

# Delay band labels used by the dashboards; late bands map to inclusive upper bounds in minutes.
EARLY_BAND = "~0"
LATE_BANDS = {"0~10": 10, "10~20": 20, "20~30": 30}
VERY_LATE_BAND = "30~"
UNKNOWN_BAND = "Unknown"
DELAY_BANDS = (EARLY_BAND, *LATE_BANDS, VERY_LATE_BAND, UNKNOWN_BAND)


def schedule_slack_minutes(std: ColumnOrName, etd: ColumnOrName) -> Column:
    """Return minutes ahead of schedule (negative when late); 0 if either time is 0."""
    std, etd = to_column(std), to_column(etd)
    slack = hhmm_to_minutes_unchecked(std).cast("double") - hhmm_to_minutes_unchecked(
        etd
    )
    return F.when((std == 0) | (etd == 0), 0.0).otherwise(slack)


def delay_minutes(std: ColumnOrName, etd: ColumnOrName) -> Column:
    """Return the delay in minutes, assuming same-day times; null if either is invalid."""
    return hhmm_to_minutes(etd) - hhmm_to_minutes(std)


def hhmm_difference(std: ColumnOrName, etd: ColumnOrName) -> Column:
    """Subtract the raw HHMM integers, which adds an extra 40 per hour boundary crossed."""
    return F.try_subtract(etd, std)


def rollover_delay(std: ColumnOrName, etd: ColumnOrName) -> Column:
    """Return the delay in minutes, wrapping at midnight if that is shorter: 23:50 to 00:10 is 20.

    Null unless both times are valid and nonzero. A delay of exactly twelve hours keeps its sign.
    """
    delay = hhmm_to_minutes_unchecked(etd) - hhmm_to_minutes_unchecked(std)
    day_offset = F.rint(delay / MINUTES_PER_DAY).cast("bigint")
    return F.when(
        is_known_hhmm(std) & is_known_hhmm(etd), delay - day_offset * MINUTES_PER_DAY
    )


def is_long_delay(delay: ColumnOrName) -> Column:
    """Check whether the delay is at least ``LONG_DELAY_MINUTES``; null for null input."""
    return to_column(delay) >= LONG_DELAY_MINUTES


def delay_category(delay: ColumnOrName) -> Column:
    """Map a delay to its band label."""
    delay = to_column(delay)
    band = F.when(delay.isNull(), UNKNOWN_BAND).when(delay < 0, EARLY_BAND)
    for label, upper_bound in LATE_BANDS.items():
        band = band.when(delay <= upper_bound, label)
    return band.otherwise(VERY_LATE_BAND)
