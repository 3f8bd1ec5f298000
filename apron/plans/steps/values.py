"""Steps that return each derived column alongside its source columns."""

from pyspark.sql import Column, DataFrame, SparkSession

from apron.functions import congestion, delays, times
from apron.functions.units import MEASURES_IN_TENTHS, scale_weather_units
from apron.plans.ingest.parking import REPORTED_FEED
from apron.plans.steps.records import read_parking_items
from apron.sources.tables import read_input


def _read_flight_times_with_columns(
    spark: SparkSession, input_dir: str, **derived_cols: Column
) -> DataFrame:
    flights = read_input(spark, input_dir, "flight_data")
    return flights.select("UFID", "FLIGHT_DATE", "STD", "ETD").withColumns(derived_cols)


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    return df.withColumn("fields", struct_col).select(*df.columns, "fields.*")


def run_schedule_slack_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minutes ahead of schedule for each flight row."""
    return _read_flight_times_with_columns(
        spark, input_dir, slack=delays.schedule_slack_minutes("STD", "ETD")
    )


def run_delay_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the delay in minutes for each flight row."""
    return _read_flight_times_with_columns(
        spark, input_dir, delay=delays.delay_minutes("STD", "ETD")
    )


def run_hhmm_difference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the difference between each flight row's scheduled and estimated HHMM values."""
    return _read_flight_times_with_columns(
        spark, input_dir, difference=delays.hhmm_difference("STD", "ETD")
    )


def run_delay_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a delay category to each flight row."""
    return run_delay_minutes(spark, input_dir).withColumn(
        "band", delays.delay_category("delay")
    )


def run_at_clock_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the timestamp used to join each flight row to weather observations."""
    return _read_flight_times_with_columns(
        spark, input_dir, departs_at=times.at_clock_time("FLIGHT_DATE", "ETD")
    )


def run_flight_id_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the route map timestamp for each flight row."""
    return _read_flight_times_with_columns(
        spark, input_dir, mapped_at=times.flight_id_timestamp("UFID", "ETD")
    )


def run_parse_minute_stamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each weather row's ``TM`` value as a timestamp."""
    weather = read_input(spark, input_dir, "weather_infor")
    return weather.select(
        "S", "TM", times.parse_minute_stamp("TM").alias("observed_at")
    )


def run_scale_weather_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each weather row's reported measures to standard units."""
    weather = read_input(spark, input_dir, "weather_infor")
    return scale_weather_units(weather.select("S", "TM", "HM", *MEASURES_IN_TENTHS))


def run_congestion_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each parking row's congestion from its space counts, alongside the reported label."""
    count_cols = ("parkingOccupiedSpace", "parkingTotalSpace")
    parking = read_input(spark, input_dir, "parking_data").select(
        "parkingCongestion", *count_cols
    )
    return _with_struct_fields(parking, congestion.congestion_level(*count_cols))


def run_reported_degree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each reported congestion percentage as an integer."""
    degree = congestion.reported_degree("parkingCongestionDegree").alias("degree")
    return read_parking_items(spark, input_dir, REPORTED_FEED).select(
        "parkingCongestionDegree", degree
    )


def run_pack_datetime(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine each reported date and time into a single datetime value."""
    datetime_cols = ("sysGetdate", "sysGettime")
    packed_datetime = times.pack_datetime(*datetime_cols).alias("datetm")
    return read_parking_items(spark, input_dir, REPORTED_FEED).select(
        *datetime_cols, packed_datetime
    )


def run_to_local_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each parking response's fetch timestamp to local time."""
    pages = read_input(spark, input_dir, "parking_pages")
    return pages.select(
        "page_id", times.to_local_time("fetched_at").alias("local_time")
    )


def run_partition_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the day, hour and minute partition keys for each parking response."""
    return _with_struct_fields(
        run_to_local_time(spark, input_dir), times.partition_keys("local_time")
    )


def run_time_slot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each parking response to a five-minute time slot."""
    start = times.time_slot("local_time")
    end = times.time_slot("local_time", shift=5)
    return run_to_local_time(spark, input_dir).withColumns(
        {"slot_start": start, "slot_end": end}
    )


def run_observation_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last minute of each weather request's observation window."""
    pages = read_input(spark, input_dir, "weather_pages").select("page_id", "run_ts")
    return _with_struct_fields(pages, times.observation_window("run_ts"))
