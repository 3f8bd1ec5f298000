"""Parsing, projection and casting steps that convert payloads to typed rows."""

from pyspark.sql import DataFrame, SparkSession

from apron.operators.records import (
    parking_from_counts,
    parking_from_reported,
    cast_flight_records,
    type_weather,
)
from apron.operators.rows import (
    explode_by_hub,
    filter_either_endpoint,
    select_existing_columns,
    select_with_default,
    union_batches,
)
from apron.plans.ingest.parking import COUNTS_FEED, REPORTED_FEED, ParkingFeed
from apron.plans.ingest.timetables import DOMESTIC_FEED
from apron.schemas import FLIGHT_RECORD, PARKING, WEATHER
from apron.sources.json_pages import parse_json_records
from apron.sources.runs import has_success_status
from apron.sources.station_text import parse_station_text_rows
from apron.sources.tables import read_input
from apron.sources.xml_pages import parse_xml_items
from apron.vocabulary import LANDING_HUBS

_PAGE_COLUMNS = ("page_id", "payload")


def read_parking_items(
    spark: SparkSession, input_dir: str, feed: ParkingFeed
) -> DataFrame:
    """Read the items from a parking feed's successful responses as string columns."""
    pages = feed.own_pages(read_input(spark, input_dir, "parking_pages")).filter(
        has_success_status()
    )
    return parse_xml_items(
        pages.select(*_PAGE_COLUMNS), feed.item, any_depth=feed is COUNTS_FEED
    )


def run_xml_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the items in all domestic timetable responses, including retries."""
    pages = DOMESTIC_FEED.own_pages(read_input(spark, input_dir, "timetable_pages"))
    return parse_xml_items(pages.select(*_PAGE_COLUMNS), DOMESTIC_FEED.service)


def run_json_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the records in all flight status responses, including retries."""
    pages = read_input(spark, input_dir, "flight_status_pages")
    return parse_json_records(pages.select(*_PAGE_COLUMNS), FLIGHT_RECORD)


def run_station_text_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the complete lines in all weather responses, including retries."""
    return parse_station_text_rows(
        read_input(spark, input_dir, "weather_pages").select(*_PAGE_COLUMNS)
    )


def run_project_present(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the domestic timetable fields that the landing job writes."""
    return select_existing_columns(
        run_xml_items(spark, input_dir), DOMESTIC_FEED.service.names
    )


def run_project_with_default(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return flight records with missing fields defaulted to empty strings."""
    return select_with_default(run_json_records(spark, input_dir), FLIGHT_RECORD.names)


def run_filter_either_endpoint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return flight records that pass the landing job's hub filter."""
    records = run_json_records(spark, input_dir)
    return filter_either_endpoint(records, "BOARDING_KOR", "ARRIVED_KOR", LANDING_HUBS)


def run_type_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast the date and time columns of the flight records."""
    return cast_flight_records(run_json_records(spark, input_dir)).drop("page_id")


def run_fan_out_by_hub(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode typed flight records into one row per origin or destination hub."""
    return explode_by_hub(run_type_flights(spark, input_dir))


def run_type_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return typed weather rows for known stations, before deduplication."""
    stations = read_input(spark, input_dir, "weather_airport_conn")
    return type_weather(run_station_text_rows(spark, input_dir), stations).select(
        WEATHER.names
    )


def run_parking_from_reported(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return parking rows for the airports that report their own congestion."""
    return parking_from_reported(
        read_parking_items(spark, input_dir, REPORTED_FEED)
    ).select(PARKING.names)


def run_parking_from_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return parking rows derived from Incheon's counts."""
    return parking_from_counts(
        read_parking_items(spark, input_dir, COUNTS_FEED)
    ).select(PARKING.names)


def run_union_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the loaded parking rows with those parsed from the feed responses."""
    return union_batches(
        read_input(spark, input_dir, "parking_data").select(PARKING.names),
        run_parking_from_reported(spark, input_dir),
        run_parking_from_counts(spark, input_dir),
    )
