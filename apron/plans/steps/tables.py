"""Intermediate filter, join and aggregation steps between the raw and published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.delays import hhmm_difference
from apron.operators import dedupe, lookups, regression, rows, weather_joins
from apron.operators.correlation import grouped_correlation
from apron.operators.current import filter_timestamped_observations
from apron.plans.analytics.delays import order_delay_report
from apron.plans.analytics.flight_weather import (
    flight_weather,
    select_model_observations,
    get_station_departures,
)
from apron.plans.analytics.route_map import MAP_KEY
from apron.plans.steps.records import run_fan_out_by_hub
from apron.schemas import AIRLINE, FLIGHTS, MODEL_MEASURES
from apron.sources.tables import read_input, read_inputs, read_weather_inputs

_DELAY_MODEL_ARGS = (AIRLINE, "DELAY_TIME", MODEL_MEASURES)


def _read_flight_weather_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return flight_weather(*read_weather_inputs(spark, input_dir))


def run_filter_min_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the flight rows that meet the long-delay report's threshold."""
    flights = read_input(spark, input_dir, "flight_data")
    return rows.filter_min_delay(flights, hhmm_difference("STD", "ETD"))


def run_order_delay_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the long-delay flight rows in report order, including those without weather data."""
    delayed_flights = run_filter_min_delay(spark, input_dir)
    report = delayed_flights.select(
        "STD", "BOARDING_KOR", hhmm_difference("STD", "ETD")
    )
    return order_delay_report(report.toDF("STD", "DEPARTURE_AP", "DELAY_TIME"))


def run_drop_missing_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop flight rows with a missing airline."""
    return rows.drop_missing_key(read_input(spark, input_dir, "flight_data"), AIRLINE)


def run_complete_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the weather rows with no missing regression features."""
    return rows.filter_complete_cases(
        read_input(spark, input_dir, "weather_infor"), MODEL_MEASURES
    )


def run_distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate parking rows caused by repeated loads."""
    return dedupe.deduplicate_rows(
        read_input(spark, input_dir, "parking_data").drop("loaded_at")
    )


def run_keep_first_per_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest loaded row for each flight and hub."""
    sort_order = [F.asc(name) for name in ("loaded_at", *FLIGHTS.names)]
    return dedupe.keep_first_per_key(
        read_input(spark, input_dir, "flight_data"), MAP_KEY, sort_order
    )


def run_upsert_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the API response rows into the loaded flights, keeping one row per flight and hub."""
    flights = read_input(spark, input_dir, "flight_data")
    existing_flights = dedupe.deduplicate_by_key(flights, MAP_KEY, "loaded_at").select(
        FLIGHTS.names
    )
    return dedupe.upsert_by_key(
        run_fan_out_by_hub(spark, input_dir), existing_flights, MAP_KEY
    )


def run_attach_airport_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up every matching pair of airport codes for each flight row."""
    flights, codes = read_inputs(spark, input_dir, "flight_data", "airport_codes")
    with_codes = lookups.attach_airport_codes(flights, codes)
    return with_codes.select(
        "UFID", "ARRIVED_KOR", "BOARDING_KOR", "ARRIVED_CODE", "BOARDING_CODE"
    )


def run_attach_coordinates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each flight row's candidate origin and destination coordinates for the route map."""
    coords = read_input(spark, input_dir, "airport_coordinates")
    with_coords = lookups.attach_coordinates(
        run_attach_airport_codes(spark, input_dir), coords
    )
    return with_coords.select(
        "UFID", "origin_lat", "origin_lon", "destination_lat", "destination_lon"
    )


def run_attach_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each flight row to the weather stations mapped to its airport."""
    flights, stations = read_inputs(
        spark, input_dir, "flight_data", "weather_airport_conn"
    )
    return lookups.attach_station(flights, stations).select("UFID", "AIRPORT", "S")


def run_attach_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each weather row to the airports mapped to its station."""
    weather, stations = read_inputs(
        spark, input_dir, "weather_infor", "weather_airport_conn"
    )
    return lookups.attach_airport(weather, stations)


def run_join_weather_at_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join flight rows to observations on departure airport and scheduled minute."""
    weather = filter_timestamped_observations(run_attach_airport(spark, input_dir))
    pairs = weather_joins.join_weather_at_schedule(
        read_input(spark, input_dir, "flight_data"), weather
    )
    return pairs.select("UFID", "S", "observed_at", *MODEL_MEASURES)


def run_join_weather_lookback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each flight row to the observations in its lookback window, as in ``flight_weather``."""
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    departures = get_station_departures(flights, stations)
    observations = select_model_observations(weather)
    pairs = weather_joins.join_weather_lookback(departures, observations)
    return pairs.select("UFID", "S", "observed_at", *MODEL_MEASURES)


def run_grouped_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the delay-weather correlations and row count for each airline."""
    return grouped_correlation(
        _read_flight_weather_pairs(spark, input_dir), *_DELAY_MODEL_ARGS
    )


def run_grouped_ols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the OLS regression coefficients, one row per airline."""
    return regression.grouped_ols(
        _read_flight_weather_pairs(spark, input_dir), *_DELAY_MODEL_ARGS
    )


def run_ols_fit_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute goodness-of-fit statistics for each airline's regression."""
    return regression.ols_fit_statistics(
        _read_flight_weather_pairs(spark, input_dir), *_DELAY_MODEL_ARGS
    )


def run_ols_coefficient_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the coefficient table from unaggregated flight-weather pairs, without publishing it."""
    return regression.ols_coefficient_table(
        _read_flight_weather_pairs(spark, input_dir), *_DELAY_MODEL_ARGS
    )
