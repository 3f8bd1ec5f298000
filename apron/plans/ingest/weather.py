"""Ingest weather station responses into the raw weather table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import prevent_filter_pushdown
from apron.functions.times import (
    extract_date,
    parse_minute_stamp,
    partition_keys,
    to_local_time,
)
from apron.operators.dedupe import keep_first_per_key
from apron.operators.records import type_weather
from apron.plans.ingest.loading import LandedDataset, load_new_files
from apron.schemas import DATE, TEXT, WEATHER, WEATHER_RECORD, extend_schema
from apron.sinks.landing import write_landing_csv
from apron.sinks.partitions import rebalance_for_write, get_rerun_partitions
from apron.sinks.tables import append_new_keys
from apron.sources.landing import NUMBERED_WEATHER_RECORD, scan_landing_csv
from apron.sources.runs import POLL_KEY, get_latest_attempts
from apron.sources.station_text import parse_station_text_lines, parse_station_text_rows
from apron.sources.tables import read_inputs, read_pages
from apron.workspace import resolve_output_folder

LANDED_WEATHER = LandedDataset(
    name="weather",
    record=NUMBERED_WEATHER_RECORD,
    table="weather_infor",
    schema=WEATHER,
    quoted=False,
)

_PARTITION_COLUMNS = ("run_date", "run_hour")


def validate_weather_lines(pages: DataFrame) -> DataFrame:
    """Parse pages into lines with ``obs_date``, null if the field count or time is invalid."""
    lines = parse_station_text_lines(pages.select("page_id", "fetched_at", "payload"))
    obs_date = F.when(~F.col("rejected"), extract_date(parse_minute_stamp("TM")))
    return lines.withColumn("obs_date", prevent_filter_pushdown(obs_date))


def get_invalid_weather_lines(lines: DataFrame) -> DataFrame:
    """Return lines that failed validation, with their page ID and the reason in ``fault``."""
    reason = F.when(F.col("rejected"), "field count").otherwise("invalid time")
    return lines.filter("obs_date IS NULL").select(
        "page_id", "line_no", "line", reason.alias("fault")
    )


def deduplicate_observations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the first typed row per known station and minute, ordered by page and line."""
    typed = type_weather(lines.filter("obs_date IS NOT NULL"), stations)
    deduplicated = keep_first_per_key(
        typed, ["S", "TM"], [F.asc("page_id"), F.asc("line_no")]
    )
    return deduplicated.select(
        *WEATHER.names, F.col("fetched_at").alias("loaded_at"), "page_id", "obs_date"
    )


def land_weather_hours(pages: DataFrame, root: str) -> DataFrame:
    """Land weather as CSV partitioned by local run date and hour, and return all landed rows."""
    landing_path = f"{root}/landing/weather"
    quarantine_path = f"{root}/quarantine/weather_pages"
    schema = extend_schema(WEATHER_RECORD, run_date=DATE, run_hour=TEXT)
    local_ts = to_local_time("run_ts")
    run_cols = {
        "run_date": extract_date(local_ts),
        "run_hour": partition_keys(local_ts)["hour"],
    }
    rerun_partitions = get_rerun_partitions(
        pages.withColumns(run_cols).select(*_PARTITION_COLUMNS), landing_path
    )

    latest = get_latest_attempts(pages, POLL_KEY).withColumns(run_cols)
    rows = parse_station_text_rows(rebalance_for_write(latest, _PARTITION_COLUMNS))
    write_landing_csv(
        rows.select(schema.names), landing_path, _PARTITION_COLUMNS, rerun_partitions
    )
    rejected = (
        parse_station_text_lines(latest)
        .filter("rejected")
        .select("page_id", "line_no", "line")
    )
    append_new_keys(rejected, quarantine_path, ["page_id", "line_no"])

    landed = scan_landing_csv(pages.sparkSession, landing_path, schema)
    return landed.select("run_hour", *WEATHER_RECORD.names)


def run_weather_hourly_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse the stations' hourly text responses and land them as CSV."""
    pages = read_pages(spark, input_dir, "weather_pages", run_date)
    return land_weather_hours(pages, resolve_output_folder(spark, output_dir))


def run_weather_daily_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the landed hourly weather data, compact it by day and append it to the raw table."""
    files, stations = read_inputs(
        spark, input_dir, "landing_files", "weather_airport_conn"
    )
    transform = partial(type_weather, stations=stations)
    return load_new_files(
        files, LANDED_WEATHER, transform, resolve_output_folder(spark, output_dir)
    )
