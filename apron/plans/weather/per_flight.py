"""Per-flight weather analyses, with flights deduplicated and delays adjusted across midnight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import alias_columns
from apron.functions.times import add_minutes, minutes_between
from apron.operators.correlation import grouped_correlation, pearson
from apron.operators.current import get_current_flights, get_current_observations
from apron.operators.join_sides import hint_sort_merge, allow_skew_split
from apron.operators.lookups import get_primary_stations
from apron.operators.rows import drop_missing_key
from apron.operators.timeline import join_asof
from apron.operators.weather_joins import summarise_lookback
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sources.tables import read_weather_inputs


def get_flights_with_station(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Return current flights with their airport's primary station ``S`` (null if unmatched)."""
    return get_current_flights(flights).join(
        get_primary_stations(stations), "AIRPORT", "left"
    )


def flight_weather_summary(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate the weather over the 30 minutes before each flight's actual time.

    Flights with a null delay or flight date are excluded.
    """
    flights_with_actual_time = (
        get_flights_with_station(flights, stations)
        .dropna(subset=["delay", "FLIGHT_DATE"])
        .withColumn("actual_time", add_minutes("scheduled_at", F.col("delay")))
    )
    weather_aggs = {
        "observations": F.count("*"),
        **{name: F.avg(name) for name in MODEL_MEASURES},
        "max_gust": F.max("WS10_MAX"),
        "min_vis": F.min("L_VIS"),
    }
    lookback_stats = summarise_lookback(
        flights_with_actual_time,
        get_current_observations(weather),
        *alias_columns(weather_aggs),
        time="actual_time"
    )
    return (
        flights_with_actual_time.join(
            hint_sort_merge(allow_skew_split(lookback_stats)),
            ["actual_time", "S"],
            "left",
        )
        .fillna(0, "observations")
        .select(
            "UFID",
            AIRLINE,
            "AIRPORT",
            "FLIGHT_DATE",
            "delay",
            "actual_time",
            *weather_aggs
        )
    )


def flight_weather_asof(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """As-of join each scheduled flight to the latest complete observation, with no age limit."""
    scheduled_flights = get_flights_with_station(flights, stations).filter(
        "scheduled_at IS NOT NULL"
    )
    complete_observations = (
        get_current_observations(weather)
        .select("S", "observed_at", *MODEL_MEASURES)
        .dropna()
    )
    age_minutes = minutes_between("observed_at", "scheduled_at").alias("age_minutes")
    return join_asof(
        scheduled_flights, complete_observations, ["S"], "scheduled_at", "observed_at"
    ).select("UFID", "scheduled_at", "S", "observed_at", age_minutes, *MODEL_MEASURES)


def compute_airline_corr_per_flight(summary: DataFrame) -> DataFrame:
    """Correlate delay with the weather means from ``flight_weather_summary``, per airline."""
    flights_with_weather = drop_missing_key(summary, AIRLINE).filter("observations > 0")
    correlations = grouped_correlation(
        flights_with_weather, AIRLINE, "delay", MODEL_MEASURES
    )
    return correlations.withColumnRenamed("rows", "flights")


def compute_weather_lag_correlation(
    flights: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    lags: Sequence[int] = range(0, 181, 30),
) -> DataFrame:
    """Correlate delay with lagged wind speed and visibility, per airport and lag in minutes."""
    lagged_flights = (
        get_flights_with_station(flights, stations)
        .filter("delay IS NOT NULL")
        .withColumn("lag_minutes", F.explode(F.lit(list(lags))))
        .withColumn("observed_at", add_minutes("scheduled_at", -F.col("lag_minutes")))
    )
    observations = (
        get_current_observations(weather)
        .select("S", "observed_at", "WS10", "L_VIS")
        .dropna()
    )
    return (
        lagged_flights.join(hint_sort_merge(observations), ["observed_at", "S"])
        .groupBy("AIRPORT", "lag_minutes")
        .agg(
            F.count("*").alias("pairs"),
            pearson("WS10", "delay").alias("wind_corr"),
            pearson("L_VIS", "delay").alias("visibility_corr"),
        )
    )


def run_flight_weather_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the weather in the 30 minutes before each flight."""
    return flight_weather_summary(*read_weather_inputs(spark, input_dir))


def run_flight_weather_asof(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each flight to the latest complete observation as of its scheduled time."""
    return flight_weather_asof(*read_weather_inputs(spark, input_dir))


def run_airline_corr_per_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate each airline's delays with the weather, counting every flight once."""
    return compute_airline_corr_per_flight(run_flight_weather_summary(spark, input_dir))


def run_weather_lag_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute lagged correlations of delay with wind speed and visibility at each airport."""
    return compute_weather_lag_correlation(*read_weather_inputs(spark, input_dir))
