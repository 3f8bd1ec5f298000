"""Flight punctuality metrics by airline, airport and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import count_where
from apron.functions.delays import (
    DELAY_BANDS,
    delay_category,
    delay_minutes,
    hhmm_difference,
    is_long_delay,
    rollover_delay,
    schedule_slack_minutes,
)
from apron.operators.current import get_airline_flights, get_current_flights
from apron.schemas import AIRLINE
from apron.sources.tables import read_input

_CUBE_DIMENSIONS = ("AIRPORT", "FLIGHT_DATE", "IO", "LINE")
_BAND_COLUMNS = (
    "early",
    "late_0_10",
    "late_10_20",
    "late_20_30",
    "late_over_30",
    "unmeasured",
)


def compute_airline_punctuality(flights: DataFrame) -> DataFrame:
    """Compute counts, delay statistics and rank by long-delay share per airport and airline."""
    airline_flights = get_airline_flights(flights, "AIRPORT")
    per_airline = airline_flights.groupBy("AIRPORT", AIRLINE).agg(
        F.count("*").alias("flights"),
        count_where(F.col("cancelled")).alias("cancelled"),
        F.count("delay").alias("measured"),
        F.avg("delay").alias("mean_delay"),
        # The exact median needs little memory: Spark keeps one counter per distinct delay value.
        F.median("delay").alias("median_delay"),
        F.avg(is_long_delay("delay").cast("int")).alias("long_share"),
    )
    rank = F.rank().over(
        Window.partitionBy("AIRPORT").orderBy(F.asc_nulls_last("long_share"))
    )
    return per_airline.withColumn(
        "punctuality_rank", F.when(F.col("measured") > 0, rank)
    )


def build_delay_band_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of flight counts per delay band over airport, date, direction and line.

    Pre-aggregates at the finest grain so only aggregated rows are expanded into 16 grouping sets.
    """
    band_counts = [
        count_where(F.col("band") == label).alias(column)
        for column, label in zip(_BAND_COLUMNS, DELAY_BANDS, strict=True)
    ]
    pre_aggregated = (
        get_current_flights(flights)
        .withColumn("band", delay_category("delay"))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("flights"), *band_counts, F.sum("delay").alias("minutes")
        )
    )
    count_cols = ("flights", *_BAND_COLUMNS)
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in (*count_cols, "minutes")],
    )
    mean_delay = F.try_divide("minutes", F.col("flights") - F.col("unmeasured"))
    return cube.select(
        "rolled_up", *_CUBE_DIMENSIONS, *count_cols, mean_delay.alias("mean_delay")
    )


def compute_airport_delay_trend(flights: DataFrame) -> DataFrame:
    """Compute each airport's daily, previous-day and rolling seven-day mean delay."""
    measured = get_current_flights(flights).dropna(
        subset=["delay", "AIRPORT", "FLIGHT_DATE"]
    )
    daily = measured.groupBy("AIRPORT", "FLIGHT_DATE").agg(
        F.count("*").alias("flights"), F.sum("delay").alias("minutes")
    )
    date_window = Window.partitionBy("AIRPORT").orderBy(F.unix_date("FLIGHT_DATE"))
    prev_day_window = date_window.rangeBetween(-1, -1)
    week_window = date_window.rangeBetween(-6, 0)
    mean_delay = F.col("minutes") / F.col("flights")
    return daily.select(
        "AIRPORT",
        "FLIGHT_DATE",
        "flights",
        mean_delay.alias("mean_delay"),
        F.max(mean_delay).over(prev_day_window).alias("previous_mean"),
        F.sum("flights").over(week_window).alias("week_flights"),
        (F.sum("minutes").over(week_window) / F.sum("flights").over(week_window)).alias(
            "week_mean"
        ),
    )


def delay_quantiles(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50/p90/p99 delay per airline and overall, with a rank error of 1 / ``accuracy``."""
    measured = get_airline_flights(flights, "delay")
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("delay", list(levels.values()), accuracy)
    return measured.rollup(AIRLINE).agg(
        F.count("*").alias("flights"),
        *[quantiles[i].alias(name) for i, name in enumerate(levels)],
    )


def compare_delay_definitions(flights: DataFrame) -> DataFrame:
    """Compare each delay definition per hub against the baseline that handles midnight rollover."""
    definitions = {
        "slack": -schedule_slack_minutes("STD", "ETD"),
        "minutes": delay_minutes("STD", "ETD"),
        "packed": hhmm_difference("STD", "ETD"),
        "rollover": rollover_delay("STD", "ETD"),
    }
    delays = (
        flights.withColumns(definitions)
        .withColumn("truly_long", is_long_delay("rollover"))
        .unpivot(
            ["target_airport", "truly_long"], list(definitions), "definition", "delay"
        )
    )
    is_long = is_long_delay("delay")
    is_baseline_long = F.col("truly_long")
    return delays.groupBy("target_airport", "definition").agg(
        F.count("delay").alias("measured"),
        F.avg("delay").alias("mean_delay"),
        count_where(is_long).alias("long_delays"),
        count_where(is_long & ~is_baseline_long).alias("false_long"),
        count_where(~is_long & is_baseline_long).alias("missed_long"),
    )


def run_airline_punctuality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the airlines at each airport by their share of long delays."""
    return compute_airline_punctuality(read_input(spark, input_dir, "flight_data"))


def run_delay_band_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count flights per delay band for every combination of the dashboard's filters."""
    return build_delay_band_cube(read_input(spark, input_dir, "flight_data"))


def run_airport_delay_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each airport's daily mean delay with the previous day and the trailing week."""
    return compute_airport_delay_trend(read_input(spark, input_dir, "flight_data"))


def run_delay_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail delays of each airline and of all airlines."""
    return delay_quantiles(read_input(spark, input_dir, "flight_data"))


def run_delay_definition_compare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare long-delay classification across delay definitions for each hub."""
    return compare_delay_definitions(read_input(spark, input_dir, "flight_data"))
