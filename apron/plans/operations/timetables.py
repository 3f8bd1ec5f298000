"""Day-over-day timetable changes and reconciliation against flight status reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import count_where
from apron.functions.text import normalize_place_name
from apron.functions.times import parse_hhmm
from apron.operators.current import get_current_flights
from apron.operators.join_sides import hint_sort_merge
from apron.plans.ingest.timetables import (
    DOMESTIC_FEED,
    INTERNATIONAL_FEED,
    parse_timetable_services,
)
from apron.schemas import AIRLINE
from apron.sources.tables import read_input, read_inputs
from apron.workspace import materialize


def detect_timetable_changes(services: DataFrame) -> DataFrame:
    """Return the international services added, dropped or retimed since the previous day.

    A date is compared only if both it and the previous day have at least one service.
    """
    join_keys = ["service_date", "internationalNum", "internationalIoType"]
    valid_services = services.dropna(subset=join_keys).filter(
        parse_hhmm("internationalTime").isNotNull()
    )
    current = materialize(
        valid_services.groupBy(join_keys).agg(
            F.min("internationalTime").alias("new_time")
        )
    )
    previous = current.withColumn("service_date", F.date_add("service_date", 1))
    comparable_dates = current.select("service_date").intersect(
        previous.select("service_date")
    )

    old_time = F.col("old_time")
    new_time = F.col("new_time")
    change_type = (
        F.when(old_time.isNull(), "added")
        .when(new_time.isNull(), "dropped")
        .otherwise("retimed")
    )
    return (
        current.join(
            previous.withColumnRenamed("new_time", "old_time"), join_keys, "full"
        )
        .filter(~old_time.eqNullSafe(new_time))
        .join(comparable_dates, "service_date", "left_semi")
        .select(*join_keys, change_type.alias("change"), old_time, new_time)
    )


def timetable_vs_flown(services: DataFrame, flights: DataFrame) -> DataFrame:
    """Count planned, flown, cancelled and unreported domestic departures per date and airline."""
    join_keys = ["service_date", "airlineKorean", "start", "end", "clock"]
    planned = services.select(
        "service_date",
        "airlineKorean",
        normalize_place_name("startcity"),
        normalize_place_name("arrivalcity"),
        parse_hhmm("domesticStartTime").cast("bigint"),
    )
    departures = (
        get_current_flights(flights)
        .filter("departs")
        .select(
            "FLIGHT_DATE",
            AIRLINE,
            normalize_place_name("BOARDING_KOR"),
            normalize_place_name("ARRIVED_KOR"),
            "STD",
            "cancelled",
        )
    )
    reported = (
        departures.toDF(*join_keys, "cancelled")
        .groupBy(join_keys)
        .agg(F.bool_and("cancelled").alias("called_off"))
    )
    is_cancelled = F.col("called_off")
    return (
        planned.toDF(*join_keys)
        .dropna()
        .distinct()
        .join(hint_sort_merge(reported), join_keys, "left")
        .groupBy("service_date", "airlineKorean")
        .agg(
            F.count("*").alias("planned"),
            count_where(~is_cancelled).alias("flown"),
            count_where(is_cancelled).alias("cancelled"),
            count_where(is_cancelled.isNull()).alias("unreported"),
        )
    )


def run_timetable_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the international services added, dropped or retimed from one day to the next."""
    pages = read_input(spark, input_dir, "timetable_pages")
    return detect_timetable_changes(parse_timetable_services(pages, INTERNATIONAL_FEED))


def run_timetable_vs_flown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the domestic timetable with the flight status reports."""
    pages, flights = read_inputs(spark, input_dir, "timetable_pages", "flight_data")
    return timetable_vs_flown(parse_timetable_services(pages, DOMESTIC_FEED), flights)
