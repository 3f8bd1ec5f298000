"""Per-airline delay models: adjusted means, bootstrap, holdout evaluation and robust regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import count_where
from apron.operators.bootstrap import bootstrap_correlation
from apron.operators.current import get_airline_flights
from apron.operators.effects import fit_ridge_effects
from apron.operators.regression import INTERCEPT, grouped_ols
from apron.operators.robust_regression import fit_grouped_huber
from apron.operators.rows import drop_missing_key
from apron.plans.weather.per_flight import run_flight_weather_summary
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sinks.tables import replace_table
from apron.sources.tables import read_input
from apron.workspace import materialize, resolve_output_folder

# Minimum number of flights required to model an airline.
MIN_FLIGHTS = 10

_AIRPORT_DAY_KEY = ("AIRPORT", "FLIGHT_DATE")


def _get_complete_flights(summary: DataFrame) -> DataFrame:
    """Materialize the summary rows that have an airline, date, delay and all four weather means."""
    with_airline = drop_missing_key(summary, AIRLINE)
    return materialize(
        with_airline.select(AIRLINE, "FLIGHT_DATE", "delay", *MODEL_MEASURES).dropna()
    )


def airline_adjusted_delay(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each airline's mean delay, both raw and adjusted for airport-day effects."""
    group_stats = materialize(
        get_airline_flights(flights, "delay", *_AIRPORT_DAY_KEY)
        .groupBy(AIRLINE, *_AIRPORT_DAY_KEY)
        .agg(F.count("*").alias("n"), F.sum("delay").alias("minutes"))
    )
    mean_delay = F.sum("minutes") / F.sum("n")
    global_mean = group_stats.agg(mean_delay).first()[0] or 0.0
    centred = group_stats.withColumn(
        "total", F.col("minutes") - global_mean * F.col("n")
    )

    airlines = (
        group_stats.groupBy(AIRLINE)
        .agg(F.sum("n").alias("flights"), mean_delay.alias("mean_delay"))
        .join(fit_ridge_effects(centred, AIRLINE, _AIRPORT_DAY_KEY, penalty), AIRLINE)
    )
    mean_effect = airlines.selectExpr("sum(effect * flights) / sum(flights)").scalar()
    adjusted_delay = global_mean + F.col("effect") - mean_effect
    return airlines.withColumn("adjusted_delay", adjusted_delay).drop("effect")


def airline_corr_bootstrap(summary: DataFrame) -> DataFrame:
    """Correlate delay with wind speed for each airline, with a 95% confidence interval.

    Uses a cluster bootstrap because flights at the same airport on the same day share weather.
    """
    with_wind = drop_missing_key(summary, AIRLINE).filter("WS10 IS NOT NULL")
    intervals = bootstrap_correlation(
        with_wind, AIRLINE, _AIRPORT_DAY_KEY, "WS10", "delay"
    )
    return intervals.withColumnRenamed("rows", "flights")


def airline_regr_holdout(summary: DataFrame, model_table: str) -> DataFrame:
    """Evaluate each airline's regression on the latest day after training on all earlier days.

    The coefficients are written to ``model_table`` and read back to score the test flights.
    """
    flights = _get_complete_flights(summary)
    is_test = F.col("FLIGHT_DATE") == F.lit(
        flights.agg(F.max("FLIGHT_DATE")).first()[0]
    )
    coefficients = grouped_ols(
        flights.filter(~is_test), AIRLINE, "delay", MODEL_MEASURES
    )
    models = replace_table(coefficients, model_table)
    airlines = flights.groupBy(AIRLINE).agg(
        count_where(~is_test).alias("train_flights"),
        count_where(is_test).alias("test_flights"),
        F.avg(F.when(~is_test, F.col("delay"))).alias("baseline"),
    )

    model = F.struct(INTERCEPT, *MODEL_MEASURES).alias("model")
    delay = F.col("delay")
    residual = (
        delay
        - F.col(f"model.{INTERCEPT}")
        - sum(F.col(x) * F.col(f"model.{x}") for x in MODEL_MEASURES)
    )
    metrics = (
        flights.filter(is_test)
        .join(airlines.filter(F.col("train_flights") >= MIN_FLIGHTS), AIRLINE)
        .join(models.select(AIRLINE, model), AIRLINE)
        .groupBy(AIRLINE)
        .agg(
            F.sqrt(F.avg(residual**2)).alias("rmse"),
            F.avg(F.abs(residual)).alias("mae"),
            F.sqrt(F.avg((delay - F.col("baseline")) ** 2)).alias("baseline_rmse"),
        )
    )
    return airlines.drop("baseline").join(metrics, AIRLINE, "left")


def airline_weather_robust_regr(
    summary: DataFrame, threshold: float = 10.0
) -> DataFrame:
    """Fit a Huber regression per airline, with linear loss beyond ``threshold`` minutes."""
    flights = _get_complete_flights(summary)
    airlines = flights.groupBy(AIRLINE).agg(F.count("*").alias("flights"))
    eligible = flights.join(
        airlines.filter(F.col("flights") >= MIN_FLIGHTS), AIRLINE, "left_semi"
    )
    models = fit_grouped_huber(eligible, AIRLINE, "delay", MODEL_MEASURES, threshold)
    slopes = [
        F.col("slopes")[i].alias(f"coef_{name.lower()}")
        for i, name in enumerate(MODEL_MEASURES)
    ]
    return airlines.join(models, AIRLINE, "left").select(
        AIRLINE, "flights", "loss", "intercept", *slopes
    )


def run_airline_adjusted_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean delay across airlines, controlling for airport-day effects."""
    return airline_adjusted_delay(read_input(spark, input_dir, "flight_data"))


def run_airline_corr_bootstrap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each airline's correlation of delay with wind speed."""
    return airline_corr_bootstrap(run_flight_weather_summary(spark, input_dir))


def run_airline_regr_holdout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each airline's regression of delay on weather against a holdout day."""
    model_table = (
        f"{resolve_output_folder(spark, output_dir)}/models/airline_coefficients"
    )
    return airline_regr_holdout(
        run_flight_weather_summary(spark, input_dir), model_table
    )


def run_airline_weather_robust_regr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of delay on weather for each airline."""
    return airline_weather_robust_regr(run_flight_weather_summary(spark, input_dir))
