"""The analytics flight table and the long-delay report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.delays import (
    DelayDefinition,
    hhmm_difference,
    schedule_slack_minutes,
)
from apron.functions.units import scale_weather_units
from apron.operators.current import filter_timestamped_observations
from apron.operators.dedupe import deduplicate_rows
from apron.operators.lookups import attach_airport
from apron.operators.rows import filter_min_delay
from apron.operators.weather_joins import join_weather_at_schedule
from apron.schemas import FLIGHTS
from apron.sinks.releases import publish_snapshot
from apron.sources.tables import get_last_load_date, read_input, read_weather_inputs
from apron.vocabulary import LONG_DELAY_MINUTES
from apron.workspace import resolve_output_folder

_REPORTED_MEASURES = ("WS10", "HM", "PA", "TA", "RN")


def flight_delays(
    flights: DataFrame, delay_fn: DelayDefinition = schedule_slack_minutes
) -> DataFrame:
    """Add ``DELAY_TIME`` to every raw flight row. By default, it is negative for late flights."""
    return flights.select(*FLIGHTS.names, delay_fn("STD", "ETD").alias("DELAY_TIME"))


def order_delay_report(report: DataFrame) -> DataFrame:
    """Sort the report by departure airport, delay (descending) and scheduled time."""
    return report.orderBy("DEPARTURE_AP", F.desc("DELAY_TIME"), "STD")


def long_delays_with_weather(
    flights: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    threshold: int = LONG_DELAY_MINUTES,
    delay_fn: DelayDefinition = hhmm_difference,
) -> DataFrame:
    """Return distinct long delays with the departure airport's weather at the scheduled minute.

    Flights are deduplicated before the join to avoid a many-to-many fan-out. The result is
    unsorted, as stored tables don't preserve row order; use ``order_delay_report`` for display.
    """
    delayed_flights = filter_min_delay(
        flight_delays(flights, delay_fn), "DELAY_TIME", threshold
    )
    observations = filter_timestamped_observations(
        attach_airport(weather, deduplicate_rows(stations))
    )
    delays = deduplicate_rows(
        delayed_flights.select("FLIGHT_DATE", "STD", "BOARDING_KOR", "DELAY_TIME")
    )
    report = scale_weather_units(join_weather_at_schedule(delays, observations)).select(
        F.col("observed_at").alias("STD"),
        F.col("BOARDING_KOR").alias("DEPARTURE_AP"),
        "DELAY_TIME",
        *_REPORTED_MEASURES,
    )
    return deduplicate_rows(report)


def run_flight_delays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the analytics flight table, with the deviation from schedule per flight and hub."""
    flights = read_input(spark, input_dir, "flight_data")
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    return publish_snapshot(flight_delays(flights), root, "flight_data", run_date)


def run_long_delays_with_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the report of long flight delays and the weather at the scheduled minute."""
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    report = long_delays_with_weather(flights, weather, stations)
    return order_delay_report(
        publish_snapshot(report, root, "up_30m_with_weather", run_date)
    )
