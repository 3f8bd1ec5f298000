"""Airport traffic volume, departure backlogs and missed connections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import alias_columns, count_where
from apron.functions.times import bin_start, extract_date, time_bin
from apron.operators.current import get_airline_flights, get_current_flights
from apron.operators.ranking import count_in_range
from apron.operators.timeline import explode_overlapping_bins
from apron.schemas import AIRLINE
from apron.sinks.releases import analytics_table_path
from apron.sinks.tables import replace_table
from apron.sources.tables import read_input
from apron.vocabulary import ARRIVAL, DEPARTURE
from apron.workspace import materialize, resolve_output_folder


def airport_peak_hour(flights: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find the busiest sliding window of ``window_minutes`` per airport and window start date."""
    scheduled = get_current_flights(flights).dropna(subset=["AIRPORT", "scheduled_at"])
    aggregations = {
        "movements": F.count("*"),
        "departures": count_where(F.col("departs")),
        "measured": F.count("delay"),
        "delay_minutes": F.sum("delay"),
    }
    per_minute = scheduled.groupBy("AIRPORT", "scheduled_at").agg(
        *alias_columns(aggregations)
    )
    day_window = Window.partitionBy("AIRPORT", "bin")
    sliding_window = day_window.orderBy("minute").rangeBetween(0, window_minutes - 1)
    return (
        explode_overlapping_bins(per_minute, "scheduled_at", window_minutes)
        .withColumns({name: F.sum(name).over(sliding_window) for name in aggregations})
        .filter("home")
        .withColumn(
            "rank",
            F.row_number().over(day_window.orderBy(F.desc("movements"), "minute")),
        )
        .filter("rank = 1")
        .select(
            "AIRPORT",
            extract_date("scheduled_at").alias("FLIGHT_DATE"),
            F.col("scheduled_at").alias("peak_start"),
            "movements",
            "departures",
            F.try_divide("delay_minutes", "measured").alias("mean_delay"),
        )
    )


def compute_departure_backlog(
    flights: DataFrame, interval_minutes: int = 15
) -> DataFrame:
    """Count the overdue departures still waiting at each airport every ``interval_minutes``."""
    delayed_departures = (
        get_current_flights(flights)
        .filter("departs AND delay > 0")
        .dropna(subset=["AIRPORT", "FLIGHT_DATE"])
    )
    scheduled_minute = F.col("due")
    snapshot_minute = F.col("check")
    first_snapshot = F.ceil(scheduled_minute / interval_minutes) * interval_minutes
    last_overdue_minute = scheduled_minute + F.col("delay") - 1
    snapshot_minutes = F.when(
        first_snapshot <= last_overdue_minute,
        F.sequence(first_snapshot, last_overdue_minute, F.lit(interval_minutes)),
    )
    return (
        delayed_departures.withColumn("due", time_bin("scheduled_at"))
        .withColumn("check", F.explode(snapshot_minutes))
        .groupBy("AIRPORT", "check")
        .agg(
            F.count("*").alias("overdue"),
            F.max(snapshot_minute - scheduled_minute).alias("longest_wait"),
        )
        .select(
            "AIRPORT",
            bin_start(snapshot_minute).alias("checked_at"),
            "overdue",
            "longest_wait",
        )
    )


def missed_connections(
    flights: DataFrame, min_layover_minutes: int = 45, max_layover_minutes: int = 180
) -> DataFrame:
    """Count scheduled and missed same-airline connections per airport and arrival date.

    A connection has a scheduled layover of ``min_layover_minutes`` to ``max_layover_minutes`` and
    is missed if delays reduce it below the minimum. Connections are counted without enumerating
    flight pairs, whose number grows quadratically with an airport's traffic.
    """
    group_cols = ["AIRPORT", AIRLINE]
    flight_counts = materialize(
        get_airline_flights(flights, "delay", "AIRPORT", "FLIGHT_DATE")
        .groupBy(
            *group_cols,
            "IO",
            "FLIGHT_DATE",
            time_bin("scheduled_at").alias("x"),
            "delay"
        )
        .agg(F.count("*").alias("weight"))
    )
    actual_minute = F.col("x") + F.col("delay")
    arrivals = flight_counts.filter(F.col("IO") == ARRIVAL).withColumn(
        "y", actual_minute + min_layover_minutes
    )
    departures = flight_counts.filter(F.col("IO") == DEPARTURE).withColumn(
        "y", actual_minute
    )
    return (
        count_in_range(
            arrivals, departures, group_cols, (min_layover_minutes, max_layover_minutes)
        )
        .groupBy("AIRPORT", "FLIGHT_DATE")
        .agg(
            F.sum(F.col("weight") * F.col("near")).alias("connections"),
            F.sum(F.col("weight") * F.col("below")).alias("missed"),
        )
    )


def flight_sketches(flights: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of flight IDs per hub and day."""
    return (
        flights.dropna(subset=["UFID", "FLIGHT_DATE"])
        .groupBy("target_airport", "FLIGHT_DATE")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("UFID"), precision).alias("sketch"),
        )
    )


def estimate_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flight counts per hub and day, per hub, per day and overall."""
    level = F.lit(["hub_day", "hub", "day", "all"])[F.grouping_id().cast("int")]
    totals = sketches.cube("target_airport", "FLIGHT_DATE").agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flights"),
    )
    return totals.select(
        "level", "target_airport", "FLIGHT_DATE", "row_count", "flights"
    )


def run_airport_peak_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window per day and its mean delay."""
    return airport_peak_hour(read_input(spark, input_dir, "flight_data"))


def run_departure_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count overdue departures at each airport at 15-minute intervals."""
    return compute_departure_backlog(read_input(spark, input_dir, "flight_data"))


def run_missed_connections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each airport's scheduled same-airline connections and those missed due to delays."""
    return missed_connections(read_input(spark, input_dir, "flight_data"))


def run_distinct_flights_sketch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per hub and day, then merge them to estimate distinct flights."""
    table_path = analytics_table_path(
        resolve_output_folder(spark, output_dir), "flight_sketches"
    )
    sketches = flight_sketches(read_input(spark, input_dir, "flight_data"))
    return estimate_distinct_flights(replace_table(sketches, table_path))
