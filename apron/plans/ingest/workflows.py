"""End-to-end ingest pipelines: fetch each feed, land the responses and load the landed files.

Every job takes a ``requests`` DataFrame and a ``fetch`` callable. If they are omitted, it replays
the recorded responses for ``run_date``, or for all dates. Raw tables are stored in ``collected``.
A full run, incremental runs and a restart after an interruption all produce the same rows.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import extract_date, hour_start
from apron.operators.records import type_weather
from apron.plans.analytics.delays import flight_delays
from apron.plans.ingest.counted_feeds import land_paginated_feed
from apron.plans.ingest.fetching import fetch_pending_requests, get_recorded_requests
from apron.plans.ingest.flights import hub_flight_rows, land_flight_status
from apron.plans.ingest.loading import LandingConfig, load_landing
from apron.plans.ingest.parking import (
    COUNTS_FEED,
    LANDED_PARKING,
    REPORTED_FEED,
    land_parking_snapshots,
)
from apron.plans.ingest.weather import land_weather_hours
from apron.schemas import (
    AIRPORT_CODES,
    DATE,
    FLIGHT_RECORD,
    INPUT_TABLES,
    PARKING,
    TEXT,
    WEATHER,
    WEATHER_RECORD,
    extend_schema,
    build_schema,
)
from apron.sinks.releases import publish_snapshot
from apron.sinks.tables import read_current_table, replace_table, write_partition
from apron.sources.fetch import (
    Fetch,
    FetchResult,
    FetchRun,
    fetch_counted_pages,
    fetch_requests,
    fetch_until_empty,
    make_attempt_replayer,
    make_latest_replayer,
    make_run_replayer,
)
from apron.sources.runs import POLL_KEY, has_success_status
from apron.sources.tables import (
    get_last_load_date,
    read_input,
    read_pages,
    scan_or_empty,
    table_path,
)
from apron.vocabulary import HUBS, INCHEON_SITE, LANDING_HUBS
from apron.workspace import list_names, resolve_output_folder

_FLIGHT_LANDING = LandingConfig(
    "flight_data",
    FLIGHT_RECORD,
    build_schema(run_date=DATE),
    "flight_data",
    ("run_date",),
)
_WEATHER_LANDING = LandingConfig(
    "weather",
    WEATHER_RECORD,
    build_schema(run_date=DATE, run_hour=TEXT),
    "weather_infor",
    ("run_date", "run_hour"),
)


def fetch_pending_flight_runs(
    requests: DataFrame, fetch: FetchRun, root: str
) -> FetchResult:
    """Fetch and store flight runs that haven't completed yet, and report those that still fail."""
    fetch_all = partial(fetch_until_empty, fetch=fetch, on_error="stop")
    store_path = table_path(f"{root}/fetched", "flight_status_pages")
    result = fetch_pending_requests(
        requests, fetch_all, "stop_reason = 'empty'", store_path
    )
    failed_runs = result.outcomes.filter("stop_reason != 'empty'")
    replace_table(failed_runs, f"{root}/reports/failed_flight_status_pages")
    return result


def fetch_pending_polls(
    requests: DataFrame, fetch: Fetch, root: str, name: str
) -> FetchResult:
    """Fetch and store polls that haven't succeeded yet, and report those that still fail."""
    store_path = table_path(f"{root}/fetched", name)
    result = fetch_pending_requests(
        requests, partial(fetch_requests, fetch=fetch), "succeeded", store_path
    )
    replace_table(
        result.outcomes.filter("NOT succeeded"), f"{root}/reports/failed_{name}"
    )
    return result


def run_flight_feed_to_delays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    requests: DataFrame | None = None,
    fetch: FetchRun | None = None,
    landing_hubs: Sequence[str] = LANDING_HUBS,
    hubs: Sequence[str] = HUBS,
) -> DataFrame:
    """Fetch, land and load the flight status runs, and rebuild the analytics flight table.

    ``requests`` must have ``request_id``, ``request_key`` and ``run_ts`` columns.
    """
    root = resolve_output_folder(spark, output_dir)
    read_recorded = partial(read_pages, spark, input_dir, "flight_status_pages")
    requests = _filter_by_run_date(
        requests or get_recorded_requests(read_recorded()), run_date
    )
    pages, _ = fetch_pending_flight_runs(
        requests, fetch or make_run_replayer(read_recorded()), root
    )
    land_flight_status(pages, root, landing_hubs)
    table = load_landing(
        spark, _FLIGHT_LANDING, partial(hub_flight_rows, hubs=hubs), root
    )
    flights = scan_or_empty(spark, table, INPUT_TABLES["flight_data"])
    return publish_snapshot(
        flight_delays(flights), root, "flight_data", get_last_load_date(flights)
    )


def run_weather_feed_to_raw(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    requests: DataFrame | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Fetch and land each station's hourly data, and load it into the raw weather table.

    ``requests`` must have ``request_key`` (the station ID) and ``run_ts`` columns.
    """
    root = resolve_output_folder(spark, output_dir)
    read_recorded = partial(read_pages, spark, input_dir, "weather_pages")
    requests = _filter_by_run_date(
        requests or read_recorded().select(*POLL_KEY).distinct(), run_date
    )
    fetch = fetch or make_attempt_replayer(read_recorded(), POLL_KEY)
    pages, _ = fetch_pending_polls(requests, fetch, root, "weather_pages")
    # Hourly partitions are overwritten in full, so include previously fetched stations.
    requested_hour_pages = _filter_matching_periods(
        pages, requests, hour_start("run_ts")
    )
    land_weather_hours(requested_hour_pages.filter(has_success_status()), root)

    transform = partial(
        type_weather, stations=read_input(spark, input_dir, "weather_airport_conn")
    )
    return scan_or_empty(
        spark, load_landing(spark, _WEATHER_LANDING, transform, root), WEATHER
    )


def run_parking_feed_to_raw(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    requests: DataFrame | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Poll both parking feeds, land each snapshot, and load it into the raw table by site.

    ``requests`` must have ``request_key``, ``run_ts`` and ``feed`` columns.
    """
    root = resolve_output_folder(spark, output_dir)
    read_recorded = partial(read_pages, spark, input_dir, "parking_pages")
    response_feed = F.min_by("feed", F.struct(~has_success_status(), "page_id")).alias(
        "feed"
    )
    requests = _filter_by_run_date(
        requests or read_recorded().groupBy(*POLL_KEY).agg(response_feed), run_date
    )
    fetch = fetch or make_attempt_replayer(read_recorded(), POLL_KEY)
    pages, _ = fetch_pending_polls(requests, fetch, root, "parking_pages")

    partition_schema = build_schema(request_key=TEXT, run_date=DATE)
    record_schema = extend_schema(PARKING, snapshot=TEXT)
    for feed, site in (
        (REPORTED_FEED, F.col("request_key")),
        (COUNTS_FEED, F.lit(INCHEON_SITE)),
    ):
        land_parking_snapshots(pages.filter(has_success_status()), feed, root)
        partition_cols = ("site", "run_date", "feed")
        config = LandingConfig(
            f"parking_{feed.name}",
            record_schema,
            partition_schema,
            "parking_data",
            partition_cols,
            True,
        )
        add_source_cols = methodcaller(
            "withColumns", {"site": site, "feed": F.lit(feed.name)}
        )
        table = load_landing(spark, config, add_source_cols, root)
    return scan_or_empty(spark, table, LANDED_PARKING.schema)


def run_airport_codes_feed_to_raw(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    requests: DataFrame | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Fetch and land the airport codes, and overwrite the table with the latest valid snapshot.

    ``requests`` must have ``request_id``, ``request_key`` and ``run_ts`` columns. The runs for one
    date form a snapshot, which is valid if every run is complete and it has at least one item.
    The table is seeded from the input table and left unchanged if there is no valid snapshot.
    """
    root = resolve_output_folder(spark, output_dir)
    table = table_path(f"{root}/collected", "airport_codes")
    if not list_names(spark, table):
        replace_table(read_input(spark, input_dir, "airport_codes"), table)

    read_recorded = partial(read_pages, spark, input_dir, "airport_code_pages")
    requests = _filter_by_run_date(
        requests or get_recorded_requests(read_recorded()), run_date
    )
    fetch_all = partial(
        fetch_counted_pages, fetch=fetch or make_latest_replayer(read_recorded())
    )
    store_path = table_path(f"{root}/fetched", "airport_code_pages")
    pages, outcomes = fetch_pending_requests(
        requests, fetch_all, "complete", store_path
    )

    snapshots = outcomes.groupBy(extract_date("run_ts").alias("run_date")).agg(
        F.min("run_ts").alias("run_ts"),
        F.count_if(~F.col("complete")).alias("incomplete_runs"),
        F.sum("item_count").alias("item_count"),
    )
    is_valid = F.expr("incomplete_runs = 0 AND item_count > 0")
    replace_table(
        snapshots.filter(~is_valid), f"{root}/reports/unsound_airport_code_editions"
    )
    valid_pages = _filter_matching_periods(
        pages, snapshots.filter(is_valid), extract_date("run_ts")
    )
    landed = land_paginated_feed(valid_pages, AIRPORT_CODES, root, "airport_codes")

    latest_date = landed.agg(F.max("run_date")).first()[0]
    if latest_date is None:
        return read_current_table(spark, table)
    codes = landed.filter(F.col("run_date") == latest_date).drop("run_date")
    staged = write_partition(
        codes, f"{root}/stage/landed_airport_codes", "run_date", latest_date
    )
    return replace_table(staged, table)


def _filter_by_run_date(requests: DataFrame, run_date: date | None) -> DataFrame:
    return requests.filter(extract_date("run_ts") == run_date) if run_date else requests


def _filter_matching_periods(
    pages: DataFrame, reference_df: DataFrame, period: Column
) -> DataFrame:
    """Keep pages whose ``period`` value also appears in ``reference_df``."""
    periods = reference_df.select(period.alias("period")).distinct()
    return (
        pages.withColumn("period", period)
        .join(periods, "period", "left_semi")
        .drop("period")
    )
