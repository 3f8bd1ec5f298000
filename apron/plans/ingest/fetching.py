"""Fetch jobs that execute a DataFrame of ``requests`` and store the responses.

Each job accepts a ``fetch`` callable, which defaults to replaying the recorded responses.
``requests`` defaults to the recorded requests, so the defaults report each past request's outcome.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import extract_date
from apron.operators.dedupe import keep_first_per_key
from apron.operators.rows import union_batches
from apron.schemas import LONG, extend_schema
from apron.sinks.daily import DailyAppendTable
from apron.sinks.tables import append_table, replace_table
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
from apron.sources.runs import POLL_KEY, RUN_KEY
from apron.sources.tables import distinct_values, read_input, scan_or_empty, scan_table
from apron.workspace import list_names, materialize, resolve_output_folder

_POLLED_SOURCES = {"parking": "parking_pages", "weather": "weather_pages"}
_PAGINATED_SOURCES = {
    "timetable": "timetable_pages",
    "airport_codes": "airport_code_pages",
}


def _read_source_pages(
    spark: SparkSession, input_dir: str, sources: dict[str, str]
) -> DataFrame:
    return union_batches(
        *[
            read_input(spark, input_dir, table)
            .drop("feed")
            .withColumn("source", F.lit(source))
            for source, table in sources.items()
        ]
    )


def get_recorded_requests(
    pages: DataFrame, run_key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one request per paginated run in the recorded responses."""
    return pages.groupBy(*run_key).agg(*(F.min(name).alias(name) for name in POLL_KEY))


def fetch_pending_requests(
    requests: DataFrame,
    fetch_all: Callable[[DataFrame], FetchResult],
    completed_condition: str,
    table: str,
) -> FetchResult:
    """Fetch the requests that have no stored outcome matching ``completed_condition``.

    Pages are appended to ``table``, partitioned by the date of ``run_ts``. Outcomes are written to
    ``<table>.outcomes`` last, so a failure between the two writes loses no requests. Returns all
    stored pages for the requested dates and the latest outcome of every request on those dates.
    """
    spark = requests.sparkSession
    ledger_path = f"{table}.outcomes"
    key_cols = requests.columns
    batch_id = len(list_names(spark, ledger_path))
    pending = requests
    if batch_id:
        pending = requests.join(
            scan_table(spark, ledger_path).filter(completed_condition),
            key_cols,
            "left_anti",
        )
    pages, outcomes = fetch_all(materialize(pending))

    dated_pages = pages.withColumn("run_day", extract_date("run_ts"))
    pages_table = DailyAppendTable.like(dated_pages, table, "run_day")
    pages_table.append(dated_pages, batch_id)
    append_table(outcomes, ledger_path, batch_id=batch_id)

    run_dates = distinct_values(
        requests.select(extract_date("run_ts").alias("day")), "day"
    )
    attempts = scan_or_empty(
        spark, ledger_path, extend_schema(outcomes.schema, batch_id=LONG)
    )
    matching_attempts = attempts.filter(extract_date("run_ts").isin(run_dates))
    latest_outcomes = keep_first_per_key(
        matching_attempts, key_cols, [F.desc("batch_id")]
    )
    return FetchResult(
        pages_table.read(batch_id, run_dates).select(pages.columns),
        latest_outcomes.drop("batch_id"),
    )


def run_fetch_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetch: Fetch | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Fetch the parking and weather polls with one retry, and report the remaining failures."""
    root = resolve_output_folder(spark, output_dir)
    key_cols = ["source", *POLL_KEY]
    recorded_pages = _read_source_pages(spark, input_dir, _POLLED_SOURCES)
    requests = requests or recorded_pages.select(key_cols).distinct()
    pages, outcomes = fetch_requests(
        requests, fetch or make_attempt_replayer(recorded_pages, key_cols)
    )
    replace_table(pages, f"{root}/fetched/polls")
    replace_table(outcomes.filter("NOT succeeded"), f"{root}/reports/failed_polls")
    return outcomes


def run_fetch_counted_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetch: Fetch | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Fetch all timetable and airport code pages, and return each run's completion status."""
    run_key = ["source", *RUN_KEY]
    recorded_pages = _read_source_pages(spark, input_dir, _PAGINATED_SOURCES)
    fetch = fetch or make_latest_replayer(recorded_pages, [*run_key, "page_no"])
    pages, outcomes = fetch_counted_pages(
        requests or get_recorded_requests(recorded_pages, run_key), fetch
    )
    replace_table(
        pages, f"{resolve_output_folder(spark, output_dir)}/fetched/counted_pages"
    )
    return outcomes.drop(*POLL_KEY)


def run_fetch_until_empty(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fetch: FetchRun | None = None,
    on_error: Literal["raise", "stop"] = "stop",
    requests: DataFrame | None = None,
) -> DataFrame:
    """Fetch flight status pages until one is empty, and return each run's stop reason."""
    recorded_pages = read_input(spark, input_dir, "flight_status_pages")
    pages, outcomes = fetch_until_empty(
        requests or get_recorded_requests(recorded_pages),
        fetch or make_run_replayer(recorded_pages),
        on_error=on_error,
    )
    replace_table(
        pages, f"{resolve_output_folder(spark, output_dir)}/fetched/flight_status_runs"
    )
    return outcomes.drop(*POLL_KEY)
