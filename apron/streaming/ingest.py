"""Streaming ingestion of response pages into the raw flight, weather and parking tables.

Duplicates are resolved by keeping the lowest ``page_id``. Batches are normally append-only. If an
earlier page arrives late, the few affected partitions are rewritten without the rows it supersedes.
Unparseable input goes to ``<table>.quarantine``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from apron.functions.times import extract_date, parse_day_stamp
from apron.operators.current import with_read_time
from apron.operators.dedupe import keep_first_per_key
from apron.plans.ingest.flights import get_first_valid_pages, build_raw_flight_rows
from apron.plans.ingest.parking import COUNTS_FEED, REPORTED_FEED, get_invalid_pages
from apron.plans.ingest.weather import (
    validate_weather_lines,
    deduplicate_observations,
    get_invalid_weather_lines,
)
from apron.schemas import (
    DATE,
    FLIGHT_RECORD,
    FLIGHTS,
    INT,
    LONG,
    LOT,
    PARKING,
    WEATHER,
    build_schema,
)
from apron.sinks.daily import DailyAppendTable, VersionedDays
from apron.sinks.tables import append_table
from apron.sources.json_pages import parse_json_pages
from apron.sources.runs import PAGE_KEY
from apron.sources.tables import read_input, scan_or_empty
from apron.streaming.runner import Replay, start_batches
from apron.workspace import cached

_ACCEPTED_PAGES_SCHEMA = build_schema(
    request_id=LONG,
    page_no=INT,
    page_id=LONG,
    flight_dates=ArrayType(DATE),
    accepted_in=LONG,
    bucket=LONG,
)
# Consecutive runs share a state bucket, so a batch reads only a few of a bounded set of partitions.
_RUNS_PER_BUCKET, _BUCKETS = 256, 1024


def append_first_seen(
    df: DataFrame, path: str, key: Sequence[str], date_col: str, batch_id: int
) -> None:
    """Append the rows whose ``key`` is not already stored from the same or an earlier page.

    ``df`` must have one row per key, and the key must determine the value of ``date_col``.
    """
    table = DailyAppendTable.like(df, path, date_col)
    with cached(df):
        min_page_id_by_day = dict(df.groupBy(date_col).agg(F.min("page_id")).collect())
        if not min_page_id_by_day:
            return
        days = list(min_page_id_by_day)
        min_page_id = min(min_page_id_by_day.values())

        # When pages arrive in order this is empty, and file statistics let Spark skip the data.
        from_later_pages = table.read(batch_id - 1, days).filter(
            F.col("page_id") > min_page_id
        )
        incoming_keys = df.select(*key, F.col("page_id").alias("rival"))
        superseded = from_later_pages.join(incoming_keys, [*key]).filter(
            "rival < page_id"
        )
        table.retract(superseded.select(*key), batch_id, days)
        table.append(
            df.join(table.read(batch_id - 1, days), [*key], "left_anti"), batch_id
        )


def _resolve_accepted_attempts(
    parsed: DataFrame, state: VersionedDays, batch_id: int
) -> DataFrame:
    """Join the batch's first valid attempt per page to any previously accepted one (``holder``)."""
    bucket = F.expr(f"pmod(request_id div {_RUNS_PER_BUCKET}, {_BUCKETS})").alias(
        "bucket"
    )
    buckets = state.days_of(parsed.select(bucket))
    state.compact(buckets, batch_id)
    accepted = F.struct("page_id", "accepted_in", "flight_dates").alias("holder")
    existing = state.before(batch_id, buckets, parsed.select(*PAGE_KEY)).select(
        *PAGE_KEY, accepted
    )

    dates = F.transform(F.array_distinct("records.FLIGHT_DATE"), parse_day_stamp)
    attempts = get_first_valid_pages(parsed).select(
        *PAGE_KEY,
        "page_id",
        dates.alias("flight_dates"),
        F.lit(batch_id).alias("accepted_in"),
        bucket,
    )
    return attempts.join(existing, [*PAGE_KEY], "left")


def ingest_flight_pages(pages: DataFrame, batch_id: int, table: str) -> None:
    """Ingest a micro-batch of flight status pages. ``<table>.pages`` tracks accepted attempts."""
    state = VersionedDays(
        pages.sparkSession, f"{table}.pages", _ACCEPTED_PAGES_SCHEMA, "bucket", PAGE_KEY
    )
    quarantine_path = f"{table}.quarantine"
    is_invalid = F.col("records").isNull()
    invalid_payload = F.when(is_invalid, F.col("payload"))
    parsed = parse_json_pages(pages, FLIGHT_RECORD).withColumn(
        "payload", invalid_payload
    )

    with cached(parsed):
        append_table(
            parsed.filter(is_invalid).drop("records"),
            quarantine_path,
            batch_id=batch_id,
        )

        attempts = _resolve_accepted_attempts(parsed, state, batch_id)
        accepted = attempts.filter("holder IS NULL OR page_id < holder.page_id").drop(
            "holder"
        )
        superseded = attempts.filter("page_id < holder.page_id").select("holder.*")
        rows = build_raw_flight_rows(parsed.join(accepted, "page_id", "left_semi"))

        flights = DailyAppendTable.like(rows, table, "FLIGHT_DATE")
        if (
            partitions := superseded.select(F.explode("flight_dates"), "accepted_in")
            .distinct()
            .collect()
        ):
            days, batch_ids = map(list, zip(*partitions, strict=True))
            flights.retract(superseded.select("page_id"), batch_id, days, batch_ids)
        flights.append(rows, batch_id)
        state.put(accepted, batch_id)


def ingest_weather_pages(
    pages: DataFrame, batch_id: int, table: str, stations: DataFrame
) -> None:
    """Ingest a micro-batch of weather pages."""
    lines = validate_weather_lines(pages)
    append_table(
        get_invalid_weather_lines(lines), f"{table}.quarantine", batch_id=batch_id
    )
    append_first_seen(
        deduplicate_observations(lines, stations),
        table,
        ["S", "TM"],
        "obs_date",
        batch_id,
    )


def ingest_parking_pages(pages: DataFrame, batch_id: int, table: str) -> None:
    """Ingest a micro-batch of parking pages. Rows with no lot or time go to ``<table>.dropped``."""
    key = [*LOT, "datetm"]
    page_cols = ("page_id", "fetched_at")
    with (
        cached(REPORTED_FEED.parse(REPORTED_FEED.own_pages(pages))) as reported,
        cached(COUNTS_FEED.parse(COUNTS_FEED.own_pages(pages))) as counts,
    ):
        invalid_pages = get_invalid_pages(reported).union(get_invalid_pages(counts))
        append_table(invalid_pages, f"{table}.quarantine", batch_id=batch_id)

        items = REPORTED_FEED.rows(reported, *page_cols).union(
            COUNTS_FEED.rows(counts, *page_cols)
        )
        rows = with_read_time(items.withColumnRenamed("fetched_at", "loaded_at"))
        invalid_df = rows.filter("read_at IS NULL").drop("read_at")
        append_table(invalid_df, f"{table}.dropped", batch_id=batch_id)

        valid_df = rows.filter("read_at IS NOT NULL").withColumn(
            "read_date", extract_date("read_at")
        )
        deduped_df = keep_first_per_key(
            valid_df, key, [F.asc("page_id"), F.asc("item_no")]
        )
        append_first_seen(
            deduped_df.drop("item_no", "read_at"), table, key, "read_date", batch_id
        )


def stream_flights(
    pages: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append typed hub flight rows from the status pages, deduplicated by run and page."""
    return start_batches(
        pages, partial(ingest_flight_pages, table=table), checkpoint, every
    )


def stream_weather(
    pages: DataFrame,
    stations: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append observations from known stations, deduplicated by station and minute."""
    ingest = partial(ingest_weather_pages, table=table, stations=stations)
    return start_batches(pages, ingest, checkpoint, every)


def stream_parking(
    pages: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append readings from both parking feeds, deduplicated by lot and timestamp."""
    return start_batches(
        pages, partial(ingest_parking_pages, table=table), checkpoint, every
    )


def run_stream_flights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the flight status pages into a raw flight table."""
    replay = Replay(spark, input_dir, output_dir, "flights")
    table = replay.run(stream_flights, replay.stream("flight_status_pages"))
    return scan_or_empty(spark, table, FLIGHTS)


def run_stream_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weather pages into a raw weather table."""
    replay = Replay(spark, input_dir, output_dir, "weather")
    stations = read_input(spark, input_dir, "weather_airport_conn")
    table = replay.run(stream_weather, replay.stream("weather_pages"), stations)
    return scan_or_empty(spark, table, WEATHER)


def run_stream_parking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the parking pages into a raw parking table."""
    replay = Replay(spark, input_dir, output_dir, "parking")
    table = replay.run(stream_parking, replay.stream("parking_pages"))
    return scan_or_empty(spark, table, PARKING)
