"""Additional statistics on flight-weather pairs, computed without materializing the full join."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import alias_columns
from apron.functions.delays import delay_category
from apron.functions.units import to_standard_units
from apron.operators.correlation import with_centred_rank
from apron.operators.weather_joins import join_weather_lookback
from apron.plans.analytics.flight_weather import (
    count_duplicate_departures,
    aggregate_flight_weather,
    select_model_observations,
    get_station_departures,
)
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sources.tables import read_weather_inputs
from apron.workspace import materialize


def delay_category_weather(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Average the weather measures by delay category, per airline and overall (null airline)."""
    measures = ("WS10", "HM", "PA", "TA")
    partial_aggs = {"pairs": F.count("*")}
    for name in measures:
        partial_aggs |= {f"sum_{name}": F.sum(name), f"count_{name}": F.count(name)}
    preaggregated = aggregate_flight_weather(
        get_station_departures(flights, stations),
        select_model_observations(weather),
        *alias_columns(partial_aggs),
    )
    group_cols = [AIRLINE, "DELAY_CATEGORY"]
    totals = (
        preaggregated.withColumn("DELAY_CATEGORY", delay_category("DELAY_TIME"))
        .groupingSets([group_cols, ["DELAY_CATEGORY"]], *group_cols)
        .agg(
            *[F.sum(F.col(name) * F.col("copies")).alias(name) for name in partial_aggs]
        )
    )
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy(AIRLINE))
    means = {
        f"mean_{name.lower()}": to_standard_units(
            name, F.try_divide(f"sum_{name}", f"count_{name}")
        )
        for name in measures
    }
    return totals.select(
        *group_cols, "pairs", share.alias("share"), *alias_columns(means)
    )


def _count_pairs_by_delay(departures: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the ``pairs`` with a non-null value per airline, measure and delay."""
    non_null_counts = [F.count(name).alias(name) for name in MODEL_MEASURES]
    return (
        aggregate_flight_weather(departures, observations, *non_null_counts)
        .groupBy(AIRLINE, "DELAY_TIME")
        .agg(
            *[
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in MODEL_MEASURES
            ]
        )
        .unpivot([AIRLINE, "DELAY_TIME"], None, "measure", "pairs")
    )


def _count_pairs_by_value(
    departures: DataFrame, observations: DataFrame, delay_ranks: DataFrame
) -> DataFrame:
    """Count the ``pairs`` and sum their delay ranks per airline, measure and value."""
    pivoted_ranks = (
        delay_ranks.groupBy(AIRLINE, "DELAY_TIME")
        .pivot("measure", list(MODEL_MEASURES))
        .max("rank")
    )
    weight = F.col("copies")
    rank_sums = (
        count_duplicate_departures(departures)
        .join(pivoted_ranks, [AIRLINE, "DELAY_TIME"])
        .groupBy("departs_at", "S", AIRLINE)
        .agg(
            F.sum(weight).alias("copies"),
            *[
                F.sum(weight * F.col(name)).alias(f"ranks_{name}")
                for name in MODEL_MEASURES
            ],
        )
    )
    stack_args = ", ".join(
        f"{i}, {name}, ranks_{name}" for i, name in enumerate(MODEL_MEASURES)
    )
    unpivot_expr = (
        f"stack({len(MODEL_MEASURES)}, {stack_args}) AS (measure, value, ranks)"
    )
    return (
        join_weather_lookback(rank_sums, observations)
        .selectExpr(AIRLINE, "copies", unpivot_expr)
        .groupBy(AIRLINE, "measure", "value")
        .agg(F.sum(weight).alias("pairs"), F.sum("ranks").alias("delay_ranks"))
        .filter("value IS NOT NULL")
        .withColumn("measure", F.lit(list(MODEL_MEASURES))[F.col("measure")])
    )


def airline_weather_rank_corr(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute Spearman's correlation between delay and each weather measure, per airline.

    Ranks are derived from frequency counts to avoid sorting individual pairs. The first pass
    counts pairs per distinct delay to rank the delays. The second does the same per distinct
    measure value and sums the corresponding delay ranks.
    """
    departures = get_station_departures(flights, stations)
    observations = select_model_observations(weather)
    group_cols = [AIRLINE, "measure"]
    delay_counts = materialize(_count_pairs_by_delay(departures, observations))
    delay_ranks = materialize(
        with_centred_rank(delay_counts.dropna(), group_cols, "DELAY_TIME")
    )
    value_counts = materialize(
        _count_pairs_by_value(departures, observations, delay_ranks)
    )

    rank_norm = F.sqrt(F.sum(F.col("pairs") * F.col("rank") ** 2))
    delay_stats = delay_ranks.groupBy(group_cols).agg(rank_norm.alias("delay_spread"))
    value_stats = (
        with_centred_rank(value_counts, group_cols, "value")
        .groupBy(group_cols)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum(F.col("rank") * F.col("delay_ranks")).alias("product"),
            rank_norm.alias("value_spread"),
        )
    )
    rho = F.try_divide("product", F.col("delay_spread") * F.col("value_spread"))
    return (
        delay_counts.select(group_cols)
        .distinct()
        .join(value_stats.join(delay_stats, group_cols), group_cols, "left")
        .select(*group_cols, F.zeroifnull("pairs").alias("pairs"), rho.alias("rho"))
    )


def run_delay_category_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare pre-flight weather across delay categories, per airline and overall."""
    return delay_category_weather(*read_weather_inputs(spark, input_dir))


def run_airline_weather_rank_corr(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each airline's delay-weather rank correlation, which is robust to outliers."""
    return airline_weather_rank_corr(*read_weather_inputs(spark, input_dir))
