"""Select the latest records from the append-only raw tables.

Reruns, revisions and per-hub copies produce duplicate keys. The most recently loaded row is kept,
and ties within a load go to the greatest row in column order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import prevent_filter_pushdown, nan_to_null
from apron.functions.delays import rollover_delay
from apron.functions.times import (
    at_clock_time,
    is_known_hhmm,
    parse_minute_stamp,
    parse_second_stamp,
)
from apron.operators.dedupe import deduplicate_by_key
from apron.operators.rows import drop_missing_key
from apron.schemas import AIRLINE, LOT, WEATHER_MEASURES
from apron.vocabulary import CANCELLED, DEPARTURE


def filter_identified_flights(flights: DataFrame) -> DataFrame:
    """Keep rows with a non-null flight id and drop the hub column."""
    return flights.drop("target_airport").filter(F.col("UFID").isNotNull())


def get_latest_flight_rows(flights: DataFrame) -> DataFrame:
    """Return the latest row for each flight id, without the hub column."""
    return deduplicate_by_key(filter_identified_flights(flights), ["UFID"], "loaded_at")


def with_schedule_columns(flights: DataFrame) -> DataFrame:
    """Add the derived schedule columns used by reports.

    ``scheduled_at`` and ``delay``, which handles midnight rollover, are null where unknown.
    ``departs`` and ``cancelled`` are never null.
    """
    scheduled_at = F.when(is_known_hhmm("STD"), at_clock_time("FLIGHT_DATE", "STD"))
    return (
        flights.withColumn("scheduled_at", prevent_filter_pushdown(scheduled_at))
        .withColumn("delay", prevent_filter_pushdown(rollover_delay("STD", "ETD")))
        .withColumn("departs", F.col("IO").eqNullSafe(DEPARTURE))
        .withColumn("cancelled", F.col("RMK_KOR").eqNullSafe(CANCELLED))
    )


def get_current_flights(flights: DataFrame) -> DataFrame:
    """Return the latest row for each flight, with the columns from ``with_schedule_columns``."""
    return with_schedule_columns(get_latest_flight_rows(flights))


def get_airline_flights(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Return the current flights that have an airline and a value in all ``required_cols``."""
    return drop_missing_key(get_current_flights(flights), AIRLINE).dropna(
        subset=required_cols
    )


def filter_timestamped_observations(weather: DataFrame) -> DataFrame:
    """Keep rows with a valid ``TM``, parsed as ``observed_at``, and set NaN measures to null."""
    measures = {
        name: nan_to_null(name) for name in WEATHER_MEASURES if name in weather.columns
    }
    parsed = weather.withColumn(
        "observed_at", prevent_filter_pushdown(parse_minute_stamp("TM"))
    )
    return parsed.filter(F.col("observed_at").isNotNull()).withColumns(measures)


def get_current_observations(weather: DataFrame) -> DataFrame:
    """Return the latest observation for each station and minute (``observed_at``)."""
    return deduplicate_by_key(
        filter_timestamped_observations(weather).drop("TM"),
        ["S", "observed_at"],
        "loaded_at",
    )


def with_read_time(parking: DataFrame) -> DataFrame:
    """Add ``read_at``, which is null unless the row has a full lot key and a valid timestamp."""
    has_lot = F.col(LOT[0]).isNotNull() & F.col(LOT[1]).isNotNull()
    return parking.withColumn(
        "read_at",
        prevent_filter_pushdown(F.when(has_lot, parse_second_stamp("datetm"))),
    )


def filter_timestamped_readings(parking: DataFrame) -> DataFrame:
    """Keep parking rows with a full lot key and a valid timestamp, parsed as ``read_at``."""
    return with_read_time(parking).filter(F.col("read_at").isNotNull())


def filter_valid_counts(readings: DataFrame) -> DataFrame:
    """Keep readings with valid space counts and add ``occupancy`` as an uncapped fraction."""
    is_valid = (F.col("parkingOccupiedSpace") >= 0) & (F.col("parkingTotalSpace") > 0)
    occupancy = F.try_divide("parkingOccupiedSpace", "parkingTotalSpace")
    return readings.filter(is_valid).withColumn("occupancy", occupancy)


def get_current_readings(parking: DataFrame) -> DataFrame:
    """Return the latest reading per lot and timestamp, dropping it if its counts are invalid."""
    readings = filter_timestamped_readings(parking).drop("datetm")
    return filter_valid_counts(
        deduplicate_by_key(readings, [*LOT, "read_at"], "loaded_at")
    )
