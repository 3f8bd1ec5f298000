"""Join flights to weather observations at or before the flight time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.times import add_minutes, at_clock_time
from apron.operators.join_sides import hint_sort_merge
from apron.operators.timeline import range_join
from apron.vocabulary import LOOKBACK_MINUTES


def place_join_key(place_col: str) -> Column:
    """Return the last two characters of a place such as 서울/김포, to join to airport names."""
    return F.substring(place_col, -2, 2)


def airport_join_key(airport_name_col: str) -> Column:
    """Return the first two characters of an airport name such as 김포공항, to join to places."""
    return F.substring(airport_name_col, 1, 2)


def join_weather_at_schedule(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each flight to all observations at its departure airport in the exact scheduled minute.

    ``weather`` must have ``observed_at`` and ``AIRPORT_NAME`` columns.
    """
    flight_keys = {
        "observed_at": at_clock_time("FLIGHT_DATE", "STD"),
        "_city": place_join_key("BOARDING_KOR"),
    }
    observations = hint_sort_merge(
        weather.withColumn("_city", airport_join_key("AIRPORT_NAME"))
    )
    return (
        flights.withColumns(flight_keys)
        .join(observations, [*flight_keys])
        .drop("_city")
    )


def join_weather_lookback(
    flights: DataFrame,
    weather: DataFrame,
    minutes: int = LOOKBACK_MINUTES,
    time: str = "departs_at",
    date_col: str | None = None,
    extra_keys: Sequence[str] = (),
    whole_windows: bool = False,
) -> DataFrame:
    """Join each flight to all observations at its station ``S`` in the ``minutes`` up to ``time``.

    Both bounds are inclusive, so a complete series yields ``minutes + 1`` rows. For ``date_col``,
    see ``range_join``. ``extra_keys`` lists additional equi-join columns.

    All output rows for an observation come from a single bin. With ``whole_windows``, this holds
    for each flight instead.
    """
    keys = ["S", *extra_keys]
    bin_minutes = max(minutes, 1)
    if whole_windows:
        weather_intervals = weather.withColumn(
            "_until", add_minutes("observed_at", minutes)
        )
        bounds = ("observed_at", "_until")
        joined = range_join(
            weather_intervals, flights, keys, bounds, time, bin_minutes, date_col
        )
        return joined.drop("_until")
    flight_intervals = flights.withColumn("_since", add_minutes(time, -minutes))
    bounds = ("_since", time)
    joined = range_join(
        flight_intervals, weather, keys, bounds, "observed_at", bin_minutes, date_col
    )
    return joined.drop("_since")


def summarise_lookback(
    flights: DataFrame,
    weather: DataFrame,
    *aggregates: Column,
    minutes: int = LOOKBACK_MINUTES,
    time: str = "departs_at",
) -> DataFrame:
    """Compute ``aggregates`` over the lookback window of each distinct station and flight ``time``.

    An observation is joined at most once per minute of the window, however many flights share it.
    Observations are replicated to the bins of the flight times they precede, so each window is
    aggregated in one task. Otherwise both bins it spans would hold and shuffle a partial aggregate.
    """
    flight_times = flights.select("S", time).dropna().distinct()
    joined = join_weather_lookback(
        flight_times, weather, minutes, time, whole_windows=True
    )
    return joined.groupBy(time, "S").agg(*aggregates)
