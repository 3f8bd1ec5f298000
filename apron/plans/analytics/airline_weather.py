"""Per-airline correlation and regression of delay on temperature, humidity, pressure and wind.

Both tables can be computed from a published ``flight_weather`` table or directly from the raw
tables, which gives the same results at a much lower cost.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.operators.correlation import grouped_correlation, pearson_from_summary
from apron.operators.moments import (
    estimate_origin,
    append_constant_variable,
    pool_summaries,
    summarise,
)
from apron.operators.regression import (
    fit_summaries,
    ols_coefficient_table,
    explode_terms,
)
from apron.plans.analytics.flight_weather import (
    aggregate_flight_weather,
    select_model_observations,
    get_station_departures,
)
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sinks.releases import publish_snapshot
from apron.sources.tables import get_last_load_date, read_weather_inputs
from apron.workspace import resolve_output_folder


def airline_weather_corr(flight_weather: DataFrame) -> DataFrame:
    """Compute the correlation table from ``flight_weather``."""
    origin = estimate_origin(flight_weather, ["DELAY_TIME", *MODEL_MEASURES])
    correlations = grouped_correlation(
        flight_weather, AIRLINE, "DELAY_TIME", MODEL_MEASURES, origin
    )
    return correlations.select(*MODEL_MEASURES, AIRLINE)


def airline_weather_regr(flight_weather: DataFrame, as_text: bool = False) -> DataFrame:
    """Compute the regression table from ``flight_weather``."""
    origin = estimate_origin(flight_weather, ["DELAY_TIME", *MODEL_MEASURES])
    coefficients = ols_coefficient_table(
        flight_weather, AIRLINE, "DELAY_TIME", MODEL_MEASURES, origin
    )
    return cast_all_to_string(coefficients) if as_text else coefficients


def delay_weather_summaries(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute a mergeable ``summary`` of weather values and delays per airline and ``measure``.

    ``pairs`` counts all of the airline's flight-observation pairs, even if either value is missing.
    """
    aggregated = aggregate_flight_weather(
        get_station_departures(flights, stations),
        select_model_observations(weather),
        F.count("*").alias("observations"),
        *[summarise(name).alias(name) for name in MODEL_MEASURES],
    )
    id_cols = [AIRLINE, "DELAY_TIME", "copies", "observations"]
    summaries = aggregated.unpivot(
        id_cols, list(MODEL_MEASURES), "measure", "weather"
    ).select(
        AIRLINE,
        "measure",
        (F.col("copies") * F.col("observations")).alias("pairs"),
        append_constant_variable("weather", 1, "DELAY_TIME", "copies").alias("summary"),
    )
    return merge_summaries(summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per airline and measure."""
    return pool_summaries(summaries, [AIRLINE, "measure"], 2, totals=["pairs"])


def build_correlation_table(summaries: DataFrame) -> DataFrame:
    """Return one row per airline with its ``pairs`` count and a correlation column per measure."""
    measure = F.col("measure")
    correlation = pearson_from_summary(F.col("summary"))
    return summaries.groupBy(AIRLINE).agg(
        F.max("pairs").alias("pairs"),
        *[
            F.max(F.when(measure == name, correlation)).alias(name)
            for name in MODEL_MEASURES
        ],
    )


def build_regression_table(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the regression table directly from the raw tables."""
    num_features = len(MODEL_MEASURES)
    aggregated = aggregate_flight_weather(
        get_station_departures(flights, stations).filter("DELAY_TIME IS NOT NULL"),
        select_model_observations(weather).dropna(),
        summarise(*MODEL_MEASURES).alias("weather"),
    )
    summary = append_constant_variable("weather", num_features, "DELAY_TIME", "copies")
    summaries = pool_summaries(
        aggregated.select(AIRLINE, summary.alias("summary")),
        [AIRLINE],
        num_features + 1,
    )
    return explode_terms(
        fit_summaries(summaries, num_features), AIRLINE, MODEL_MEASURES
    )


def cast_all_to_string(table: DataFrame) -> DataFrame:
    """Cast all columns to string, using ``null`` for null or NaN and ``inf`` for +/- infinity."""
    string_cols = {}
    for name, dtype in table.dtypes:
        string_col = F.col(name).cast("string")
        if dtype == "double":
            string_col = F.when(F.abs(name) == float("inf"), "inf").when(
                ~F.isnan(name), string_col
            )
        string_cols[name] = F.coalesce(string_col, F.lit("null"))
    return table.withColumns(string_cols)


def run_airline_weather_corr(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the per-airline correlations between delay and pre-flight weather."""
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    correlations = build_correlation_table(
        delay_weather_summaries(flights, weather, stations)
    )
    return publish_snapshot(
        correlations.select(*MODEL_MEASURES, AIRLINE),
        root,
        "airline_weather_corr",
        run_date,
    )


def run_airline_weather_regr(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the per-airline OLS regression of delay on weather, including fit statistics."""
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    coefficients = build_regression_table(flights, weather, stations)
    return publish_snapshot(coefficients, root, "airline_weather_regr", run_date)


def run_airline_weather_regr_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the regression table as strings, for consumers that can't handle null or infinity."""
    return cast_all_to_string(
        build_regression_table(*read_weather_inputs(spark, input_dir))
    )
