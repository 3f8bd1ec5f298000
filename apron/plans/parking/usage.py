"""Parking occupancy by slot, day and weekday, and its correlation with departures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import alias_columns, sum_where
from apron.functions.congestion import congestion_level, is_full
from apron.functions.times import (
    MINUTES_PER_DAY,
    add_minutes,
    bin_start,
    extract_date,
    partition_keys,
    seconds_between,
    time_bin,
    time_slot,
)
from apron.operators.correlation import pearson
from apron.operators.current import get_current_flights, get_current_readings
from apron.operators.timeline import explode_overlapping_bins
from apron.operators.weather_joins import airport_join_key, place_join_key
from apron.schemas import LOT
from apron.sources.tables import read_input, read_inputs

_OCCUPIED = "parkingOccupiedSpace"
_TOTAL = "parkingTotalSpace"


def compute_parking_slot_totals(parking: DataFrame, minutes: int = 5) -> DataFrame:
    """Sum the latest reading of each lot per airport and slot, and derive the congestion level.

    ``stage_key`` is the slot's end timestamp, under which its files are staged.
    """
    latest_per_lot = (
        get_current_readings(parking)
        .groupBy(*LOT, time_slot("read_at", minutes).alias("slot_start"))
        .agg(*[F.max_by(name, "read_at").alias(name) for name in (_OCCUPIED, _TOTAL)])
    )
    totals = latest_per_lot.groupBy("airportKor", "slot_start").agg(
        F.count("*").alias("lots"),
        F.sum(_OCCUPIED).alias("occupied"),
        F.sum(_TOTAL).alias("total"),
    )
    stage_key = partition_keys(add_minutes("slot_start", minutes))["minute"].alias(
        "stage_key"
    )
    return totals.withColumn("level", congestion_level("occupied", "total")).select(
        "airportKor", "slot_start", stage_key, "lots", "occupied", "total", "level.*"
    )


def build_parking_weekly_profile(parking: DataFrame) -> DataFrame:
    """Aggregate occupancy and the share of full readings by lot, weekday (Monday = 1) and hour."""
    weekday = F.weekday("read_at") + 1
    hour = F.hour("read_at")
    return (
        get_current_readings(parking)
        .groupBy(*LOT, weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("occupancy").alias("mean_occupancy"),
            F.max("occupancy").alias("max_occupancy"),
            F.avg(is_full("parkingCongestion").cast("int")).alias("full_share"),
        )
    )


def parking_daily_usage(parking: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Compute each lot's daily coverage, time full, time-weighted occupancy and cars in and out.

    A reading is valid until the lot's next reading, for at most ``max_gap_minutes``. Readings near
    midnight are also assigned to the adjacent day, and their intervals are clipped to each day.
    """
    max_gap_seconds = max_gap_minutes * 60
    seconds_per_day = MINUTES_PER_DAY * 60
    midnight = bin_start("bin", MINUTES_PER_DAY)
    offset = F.col("second")
    window = Window.partitionBy("bin", *LOT).orderBy(offset)
    valid_to = F.least(
        F.lead(offset).over(window), offset + max_gap_seconds, F.lit(seconds_per_day)
    )
    include_change = F.col("home") & (
        offset - F.lag(offset).over(window) <= max_gap_seconds
    )
    change = F.when(include_change, F.col(_OCCUPIED) - F.lag(_OCCUPIED).over(window))

    duration, zero = F.col("held"), F.lit(0)
    aggregations = {
        "covered_seconds": F.sum(duration),
        "full_seconds": sum_where(is_full("parkingCongestion"), duration),
        "mean_occupancy": F.try_divide(
            F.sum(duration * F.col("occupancy")), F.sum(duration)
        ),
        "cars_in": F.sum(F.greatest(F.col("change"), zero)),
        "cars_out": F.sum(F.greatest(-F.col("change"), zero)),
    }
    return (
        explode_overlapping_bins(
            get_current_readings(parking), "read_at", max_gap_minutes
        )
        .withColumn("second", seconds_between(midnight, "read_at"))
        .withColumns(
            {
                "held": F.greatest(valid_to - F.greatest(offset, zero), zero),
                "change": change,
            }
        )
        .groupBy("bin", *LOT)
        .agg(*alias_columns(aggregations))
        .filter("covered_seconds > 0")
        .select(*LOT, extract_date(midnight).alias("usage_date"), *aggregations)
    )


def correlate_parking_with_departures(
    parking: DataFrame, flights: DataFrame, lead_hours: Sequence[int] = range(4)
) -> DataFrame:
    """Correlate hourly occupancy with departures ``lead_hours`` later, per airport and lead."""
    hourly = (
        get_current_readings(parking)
        .groupBy("airportKor", time_bin("read_at", 60).alias("hour"))
        .agg((F.sum(_OCCUPIED) / F.sum(_TOTAL)).alias("occupancy"))
        .withColumn("lead_hours", F.explode(F.lit(list(lead_hours))))
        .withColumns(
            {
                "city": airport_join_key("airportKor"),
                "hour": F.col("hour") + F.col("lead_hours"),
            }
        )
    )
    departures = (
        get_current_flights(flights)
        .filter("departs")
        .groupBy(
            place_join_key("BOARDING_KOR").alias("city"),
            time_bin("scheduled_at", 60).alias("hour"),
        )
        .agg(F.count("*").alias("departures"))
    )
    return (
        hourly.join(departures, ["city", "hour"], "left")
        .fillna(0, "departures")
        .groupBy("airportKor", "lead_hours")
        .agg(
            F.count("*").alias("hours"),
            pearson("occupancy", "departures").alias("correlation"),
        )
    )


def run_parking_slot_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each airport's parking occupancy and congestion per five-minute slot."""
    return compute_parking_slot_totals(read_input(spark, input_dir, "parking_data"))


def run_parking_weekly_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each lot's typical occupancy and probability of being full, by weekday and hour."""
    return build_parking_weekly_profile(read_input(spark, input_dir, "parking_data"))


def run_parking_daily_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report time spent full, mean occupancy and cars in and out per lot and day."""
    return parking_daily_usage(read_input(spark, input_dir, "parking_data"))


def run_parking_vs_departures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate each airport's parking occupancy with departures in the following hours."""
    return correlate_parking_with_departures(
        *read_inputs(spark, input_dir, "parking_data", "flight_data")
    )
