"""Long-delay classification and delay cause attribution."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import clip
from apron.functions.delays import is_long_delay
from apron.functions.times import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    minutes_between,
    time_bin,
)
from apron.operators.current import get_current_observations
from apron.operators.regression import grouped_ols
from apron.operators.timeline import join_asof
from apron.plans.weather.per_flight import get_flights_with_station
from apron.schemas import AIRLINE
from apron.sources.tables import read_weather_inputs
from apron.workspace import materialize, resolve_output_folder

HAZARDS = ("wind", "fog", "rain")
_CONGESTION_FEATURES = ("excess_traffic", "others_delay")
_CATEGORICAL_FEATURES = (AIRLINE, "AIRPORT", "IO", "LINE")

# Delays build up over the operating day, which begins at this minute.
_DAY_START_MINUTE = 4 * 60
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class HazardLimits:
    """Staleness threshold and clipping bounds for the weather hazard features.

    Observations older than ``stale_minutes`` are ignored. Wind (0.1 m/s) and visibility (m) are
    clipped to the range between the value that causes no delay and the worst plausible value.
    """

    stale_minutes: int = 180
    calm_wind: float = 20
    worst_wind: float = 250
    clear_view: float = 10_000
    worst_view: float = 50


def build_hazard_features(
    flights: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    thresholds: HazardLimits = HazardLimits(),
) -> DataFrame:
    """Build weather hazard features as of the scheduled time for each flight with a known delay.

    A hazard score is 0 in fair weather or when there is no recent observation (``has_weather`` is
    false). It increases by about 1 for each marked deterioration in conditions.
    """
    measured = get_flights_with_station(flights, stations).dropna(
        subset=["delay", "FLIGHT_DATE"]
    )
    observations = (
        get_current_observations(weather)
        .select("S", "observed_at", "WS10", "L_VIS", "RN")
        .dropna()
    )
    age_minutes = minutes_between("observed_at", "scheduled_at")
    is_recent = (age_minutes <= thresholds.stale_minutes).eqNullSafe(True)
    visibility = clip(F.col("L_VIS"), thresholds.worst_view, thresholds.clear_view)
    severity = {
        "wind": clip(F.col("WS10"), thresholds.calm_wind, thresholds.worst_wind)
        / thresholds.calm_wind
        - 1,
        "fog": F.log(thresholds.clear_view / visibility),
        "rain": F.log1p(F.greatest("RN", F.lit(0))),
    }
    hazard_cols = [
        F.when(is_recent, severity[name]).otherwise(0.0).alias(name) for name in HAZARDS
    ]
    return join_asof(
        measured, observations, ["S"], "scheduled_at", "observed_at"
    ).select(
        "UFID",
        *_CATEGORICAL_FEATURES,
        "FLIGHT_DATE",
        "STD",
        "scheduled_at",
        "delay",
        is_recent.alias("has_weather"),
        *hazard_cols,
    )


def long_delay_classifier(
    hazard_features: DataFrame, model_folder: str, max_steps: int = 1000
) -> DataFrame:
    """Predict long-delay probabilities for the latest date's flights, training on earlier dates.

    The model is a logistic regression on airline, airport, direction, line, time of day and
    weather. Feature hashing handles unseen categories. The model is saved in ``model_folder`` and
    reloaded for scoring. Raises ``ArithmeticError`` if training does not converge in fewer than
    ``max_steps`` iterations.
    """
    day_progress = (
        F.pmod(hhmm_to_minutes("STD") - _DAY_START_MINUTE, MINUTES_PER_DAY)
        / MINUTES_PER_DAY
    )
    labeled_df = materialize(
        hazard_features.withColumn("day_progress", day_progress)
        .withColumn("label", is_long_delay("delay").cast("double"))
        .drop("delay")
    )
    latest_date = labeled_df.agg(F.max("FLIGHT_DATE")).first()[0]
    is_test = F.col("FLIGHT_DATE") == F.lit(latest_date)
    train_df = labeled_df.filter(~is_test)
    test_df = labeled_df.filter(is_test)

    if train_count := train_df.count():
        input_cols = [*_CATEGORICAL_FEATURES, "day_progress", "has_weather", *HAZARDS]
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=2**15
        )
        # Use a fixed prior on each weight, so regularization weakens as the training set grows.
        classifier = LogisticRegression(
            regParam=4 / train_count, standardization=False, maxIter=max_steps, tol=1e-5
        )
        model_path = f"{model_folder}/{latest_date}-{classifier.uid}"
        model = Pipeline(stages=[hasher, classifier]).fit(train_df)
        if model.stages[-1].summary.totalIterations >= max_steps:
            raise ArithmeticError(
                f"The delay classifier didn't converge in {max_steps} steps"
            )
        model.save(model_path)
        predictions = PipelineModel.load(model_path).transform(test_df)
        probability = F.get(vector_to_array(F.col("probability")), 1)
    else:
        predictions, probability = test_df, F.lit(0.5)
    return predictions.select(
        "UFID",
        (F.col("label") == 1).alias("long_delay"),
        clip(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias("probability"),
    )


def _with_congestion_features(hazard_features: DataFrame) -> DataFrame:
    """Add two congestion features based on each flight's airport and scheduled hour.

    ``excess_traffic`` is the fraction by which the hour's flight count exceeds the airport's mean
    over active hours. ``others_delay`` is the mean lateness of other airlines' flights that hour.
    """
    flights = hazard_features.withColumns(
        {"hour": time_bin("scheduled_at", 60), "carrier": F.concat_ws("", AIRLINE)}
    )
    carrier_hourly = flights.groupBy("AIRPORT", "hour", "carrier").agg(
        F.count("*").alias("own"), F.sum("late").alias("own_late")
    )
    airport_hourly = (
        carrier_hourly.groupBy("AIRPORT", "hour")
        .agg(F.sum("own").alias("total"), F.sum("own_late").alias("total_late"))
        .withColumn("usual", F.avg("total").over(Window.partitionBy("AIRPORT")))
    )
    congestion = carrier_hourly.join(airport_hourly, ["AIRPORT", "hour"]).selectExpr(
        "AIRPORT",
        "hour",
        "carrier",
        "greatest(total / usual - 1, 0) AS excess_traffic",
        "try_divide(total_late - own_late, total - own) AS others_delay",
    )
    return flights.join(congestion, ["hour", "AIRPORT", "carrier"], "left").fillna(
        0, _CONGESTION_FEATURES
    )


def delay_cause_attribution(hazard_features: DataFrame) -> DataFrame:
    """Attribute each flight's delay minutes to weather, congestion and the airline.

    A pooled OLS regression estimates the minutes contributed by each hazard and congestion
    feature. Contributions are scaled down if they exceed the actual delay, and the remainder is
    attributed to the airline. The three components are non-negative and sum to ``max(delay, 0)``.
    They are statistical estimates, not causal findings about individual flights. When
    ``has_weather`` is false, any weather effect is absorbed by the other two components.
    """
    materialized = materialize(
        hazard_features.withColumn("late", F.greatest("delay", F.lit(0)))
    )
    flights = _with_congestion_features(materialized)
    pooled = flights.withColumn("everyone", F.lit(True))
    coefs = grouped_ols(
        pooled, "everyone", "late", [*HAZARDS, *_CONGESTION_FEATURES]
    ).first()

    def estimate_delay(feature_cols: tuple[str, ...]) -> Column:
        return sum(
            F.col(name) * (max(coefs[name], 0.0) if coefs else 0.0)
            for name in feature_cols
        )

    actual = F.col("late")
    expected = estimate_delay(HAZARDS) + estimate_delay(_CONGESTION_FEATURES)
    scale = F.when(expected > actual, actual / expected).otherwise(1.0)
    return flights.select(
        "UFID",
        AIRLINE,
        "AIRPORT",
        "FLIGHT_DATE",
        "delay",
        "has_weather",
        (estimate_delay(HAZARDS) * scale).alias("weather_minutes"),
        (estimate_delay(_CONGESTION_FEATURES) * scale).alias("congestion_minutes"),
        F.greatest(actual - expected, F.lit(0.0)).alias("airline_minutes"),
    )


def run_long_delay_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: HazardLimits = HazardLimits(),
) -> DataFrame:
    """Predict the probability of a delay of at least 30 minutes from schedule and weather."""
    hazard_features = build_hazard_features(
        *read_weather_inputs(spark, input_dir), thresholds
    )
    model_folder = f"{resolve_output_folder(spark, output_dir)}/models/long_delay"
    return long_delay_classifier(hazard_features, model_folder)


def run_delay_cause_attribution(
    spark: SparkSession, input_dir: str, thresholds: HazardLimits = HazardLimits()
) -> DataFrame:
    """Split each flight's delay into minutes due to weather, congestion and the airline."""
    hazard_features = build_hazard_features(
        *read_weather_inputs(spark, input_dir), thresholds
    )
    return delay_cause_attribution(hazard_features)
