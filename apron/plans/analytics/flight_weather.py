"""Build the table that joins each flight to every observation in the preceding 30 minutes.

A flight appears up to 31 times per hub record, and arrivals are treated as departures. Statistics
on this table therefore overstate their sample size; the per-flight analyses don't.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import prevent_filter_pushdown
from apron.functions.delays import delay_category, delay_minutes, rollover_delay
from apron.functions.times import add_minutes, at_clock_time
from apron.operators.current import filter_timestamped_observations
from apron.operators.join_sides import hint_sort_merge
from apron.operators.lookups import attach_station
from apron.operators.rows import drop_missing_key
from apron.operators.weather_joins import join_weather_lookback, summarise_lookback
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sinks.releases import publish_snapshot
from apron.sources.tables import get_last_load_date, read_weather_inputs
from apron.vocabulary import LOOKBACK_MINUTES
from apron.workspace import resolve_output_folder


def get_station_departures(
    flights: DataFrame, stations: DataFrame, rollover: bool = False
) -> DataFrame:
    """Join each flight row with a known airline to every station ``S`` listed for its airport.

    ``departs_at`` combines the flight date and estimated time. ``DELAY_TIME`` is the offset from
    the scheduled time in minutes. With ``rollover``, both handle estimates that cross midnight.
    """
    if rollover:
        delay = rollover_delay("STD", "ETD")
        departs_at = add_minutes(at_clock_time("FLIGHT_DATE", "STD"), delay)
    else:
        delay = delay_minutes("STD", "ETD")
        departs_at = at_clock_time("FLIGHT_DATE", "ETD")
    return (
        attach_station(drop_missing_key(flights, AIRLINE), stations)
        .withColumn("departs_at", prevent_filter_pushdown(departs_at))
        .filter("S IS NOT NULL AND departs_at IS NOT NULL")
        .select(
            "UFID",
            "target_airport",
            AIRLINE,
            "S",
            "departs_at",
            delay.alias("DELAY_TIME"),
        )
    )


def select_model_observations(weather: DataFrame) -> DataFrame:
    """Select the station, time and four model measures from raw rows with a valid timestamp."""
    return filter_timestamped_observations(
        weather.select("S", "TM", *MODEL_MEASURES)
    ).drop("TM")


def select_output_columns(joined: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the output columns, from joined departures and observations."""
    return joined.select(
        *leading_cols,
        delay_category("DELAY_TIME").alias("DELAY_CATEGORY"),
        *("DELAY_TIME", "WS10", "HM", "PA", "TA", AIRLINE),
        F.col("observed_at").alias("TM"),
    )


def flight_weather(
    flights: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    minutes: int = LOOKBACK_MINUTES,
    rollover: bool = False,
) -> DataFrame:
    """Join each flight row to every observation in the ``minutes`` up to its estimated time."""
    departures = get_station_departures(flights, stations, rollover)
    return select_output_columns(
        join_weather_lookback(departures, select_model_observations(weather), minutes)
    )


def count_duplicate_departures(departures: DataFrame) -> DataFrame:
    """Count departures per time, station, airline and delay, as ``copies``."""
    grouped = departures.groupBy("departs_at", "S", AIRLINE, "DELAY_TIME")
    return grouped.agg(F.count("*").alias("copies"))


def aggregate_flight_weather(
    departures: DataFrame, observations: DataFrame, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate the inputs for statistics without building the full ``flight_weather`` join.

    Each row represents ``copies`` flight rows with the same airline, station, time and delay, and
    holds the ``aggregates`` over their observations. The cost is linear in both inputs, however
    many flights and observations fall in the same 30-minute window.
    """
    weather_aggs = summarise_lookback(departures, observations, *aggregates)
    return count_duplicate_departures(departures).join(
        hint_sort_merge(weather_aggs), ["departs_at", "S"]
    )


def run_flight_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the table of flights joined to observations from the preceding 30 minutes."""
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    return publish_snapshot(
        flight_weather(flights, weather, stations), root, "flight_weather", run_date
    )
