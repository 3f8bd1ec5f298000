"""End-to-end batch job from flight and weather responses to a published table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apron.plans.analytics.airline_weather import (
    build_correlation_table,
    delay_weather_summaries,
)
from apron.plans.ingest.flights import get_first_valid_pages, build_raw_flight_rows
from apron.plans.ingest.weather import (
    validate_weather_lines,
    deduplicate_observations,
    get_invalid_weather_lines,
)
from apron.schemas import FLIGHT_RECORD
from apron.sinks.releases import publish_snapshot
from apron.sinks.tables import replace_table, stage_parquet
from apron.sources.json_pages import parse_json_pages
from apron.sources.tables import (
    get_last_load_date,
    read_input,
    scan_or_empty,
    table_path,
)
from apron.workspace import resolve_output_folder


def _write_raw_table(
    df: DataFrame, root: str, table_name: str, partition_col: str
) -> DataFrame:
    path = table_path(f"{root}/from_feeds", table_name)
    stage_parquet(df, path, [partition_col])
    return scan_or_empty(df.sparkSession, path, df.schema)


def run_feeds_to_airline_corr(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build raw tables from the responses and publish each airline's delay-weather correlation."""
    root = resolve_output_folder(spark, output_dir)
    stations = read_input(spark, input_dir, "weather_airport_conn")

    parsed_pages = parse_json_pages(
        read_input(spark, input_dir, "flight_status_pages"), FLIGHT_RECORD
    )
    invalid_pages = parsed_pages.filter("records IS NULL").drop("records")
    replace_table(invalid_pages, f"{root}/quarantine/feed_flight_pages")
    flight_rows = build_raw_flight_rows(get_first_valid_pages(parsed_pages))
    flights = _write_raw_table(flight_rows, root, "flight_data", "FLIGHT_DATE")

    lines = validate_weather_lines(read_input(spark, input_dir, "weather_pages"))
    replace_table(
        get_invalid_weather_lines(lines), f"{root}/quarantine/feed_weather_lines"
    )
    weather = _write_raw_table(
        deduplicate_observations(lines, stations), root, "weather_infor", "obs_date"
    )

    correlations = build_correlation_table(
        delay_weather_summaries(flights, weather, stations)
    )
    run_date = run_date or get_last_load_date(flights)
    return publish_snapshot(correlations, root, "feed_airline_corr", run_date)
