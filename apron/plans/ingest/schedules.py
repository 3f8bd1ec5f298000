"""Build pending requests from the feed schedules and fetch them."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import (
    add_minutes,
    extract_date,
    observation_window,
    partition_keys,
    time_bin,
)
from apron.operators.current import filter_timestamped_observations
from apron.plans.ingest.workflows import fetch_pending_flight_runs, fetch_pending_polls
from apron.sinks.tables import replace_table
from apron.sources.fetch import (
    Fetch,
    FetchRun,
    make_attempt_replayer,
    make_run_replayer,
)
from apron.sources.runs import POLL_KEY, RUN_KEY
from apron.sources.tables import read_input, read_weather_inputs
from apron.vocabulary import HUB_STATIONS
from apron.workspace import resolve_output_folder


class Schedule(NamedTuple):
    """A schedule with an interval of ``minutes``, from ``start`` to ``end`` inclusive (UTC)."""

    start: datetime
    minutes: int
    end: datetime | None = None

    def for_each(self, df: DataFrame) -> DataFrame:
        """Repeat each row per scheduled run, adding ``run_ts``. Empty if ``end`` is unset."""
        last_run_index = (
            (self.end - self.start) // timedelta(minutes=self.minutes)
            if self.end
            else -1
        )
        start = F.lit(self.start.isoformat()).cast("timestamp_ntz")
        runs = df.withColumn(
            "run", F.explode(F.sequence(F.lit(0), F.lit(max(last_run_index, 0))))
        )
        run_ts = add_minutes(start, F.col("run") * self.minutes).alias("run_ts")
        return runs.filter(F.col("run") <= last_run_index).select(*df.columns, run_ts)


DAILY_FLIGHTS = Schedule(datetime(2024, 6, 1), 24 * 60)
HOURLY_WEATHER = Schedule(datetime(2024, 5, 31, 16, 4), 60)


def get_pending_flight_requests(schedule: Schedule, flights: DataFrame) -> DataFrame:
    """Return scheduled requests for dates with no loaded flights."""
    date_key = partition_keys("run_ts")["day"]
    runs = schedule.for_each(flights.sparkSession.range(1))
    scheduled = runs.withColumn("FLIGHT_DATE", extract_date("run_ts"))
    pending = scheduled.join(
        flights.select("FLIGHT_DATE").distinct(), "FLIGHT_DATE", "left_anti"
    )
    return pending.select(
        date_key.alias("request_key"), "run_ts", date_key.alias("asked_for")
    )


def get_pending_weather_requests(
    schedule: Schedule, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return scheduled requests whose 60-minute window has no loaded observations.

    Covers the hub stations and any station in ``stations`` that also appears in ``weather``.
    """
    spark = weather.sparkSession
    window = observation_window("run_ts")
    hubs = spark.range(1).select(F.explode(F.lit([*HUB_STATIONS])).alias("S"))
    polled_stations = (
        stations.select("S")
        .intersect(weather.select("S").distinct())
        .union(hubs)
        .distinct()
    )
    scheduled = schedule.for_each(polled_stations)

    # A window covers the end of one clock hour and the start of the next, or one whole hour.
    hourly_bounds = (
        filter_timestamped_observations(weather.select("S", "TM"))
        .groupBy("S", time_bin("observed_at", 60).alias("hour"))
        .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    )
    window_hours = F.explode(
        F.sequence(time_bin(window["start"], 60), time_bin(window["end"], 60))
    )
    overlaps = (F.col("first") <= window["end"]) & (F.col("last") >= window["start"])
    loaded = (
        scheduled.withColumn("hour", window_hours)
        .join(hourly_bounds, ["S", "hour"])
        .filter(overlaps)
    )
    return scheduled.join(loaded, ["S", "run_ts"], "left_anti").select(
        F.col("S").cast("string").alias("request_key"),
        "run_ts",
        partition_keys(window["end"])["minute"].alias("asked_for"),
    )


def run_scheduled_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    flight_schedule: Schedule = DAILY_FLIGHTS,
    weather_schedule: Schedule = HOURLY_WEATHER,
    fetch_flights: FetchRun | None = None,
    fetch_weather: Fetch | None = None,
) -> DataFrame:
    """Fetch every scheduled flight and weather request whose data has not been loaded yet.

    Pages are stored under ``fetched``, the input directory for the landing jobs. Reruns skip
    requests that were already fetched. If a fetch callable is omitted, recorded responses are
    replayed. A schedule with no ``end`` stops at the last recorded run.
    """
    root = resolve_output_folder(spark, output_dir)
    flights, weather, stations = read_weather_inputs(spark, input_dir)
    read_flight_pages = partial(read_input, spark, input_dir, "flight_status_pages")
    read_weather_pages = partial(read_input, spark, input_dir, "weather_pages")

    flight_requests = get_pending_flight_requests(
        _resolve_schedule_end(flight_schedule, read_flight_pages), flights
    )
    weather_requests = get_pending_weather_requests(
        _resolve_schedule_end(weather_schedule, read_weather_pages), weather, stations
    )
    flight_requests, weather_requests = (
        replace_table(
            pending.select(F.lit(source).alias("source"), "*"),
            f"{root}/pending/{source}",
        )
        for source, pending in (
            ("flights", flight_requests),
            ("weather", weather_requests),
        )
    )

    # A live endpoint needs one paginated run per date; recordings have one per date and area.
    if fetch_flights:
        runs = flight_requests.select(
            F.xxhash64(*POLL_KEY).alias("request_id"), *POLL_KEY
        )
    else:
        runs = (
            read_flight_pages()
            .select(*RUN_KEY, *POLL_KEY)
            .distinct()
            .join(flight_requests, [*POLL_KEY], "left_semi")
        )
    _, flight_outcomes = fetch_pending_flight_runs(
        runs, fetch_flights or make_run_replayer(read_flight_pages()), root
    )
    is_unanswered = F.lit(bool(fetch_flights)) & F.expr(
        "stop_page = 1 AND stop_reason = 'missing'"
    )
    flight_outcomes = flight_outcomes.filter(~is_unanswered).withColumn(
        "succeeded", F.col("stop_reason") == "empty"
    )

    fetch_weather = fetch_weather or make_attempt_replayer(
        read_weather_pages(), POLL_KEY
    )
    pages, weather_outcomes = fetch_pending_polls(
        weather_requests.select(*POLL_KEY), fetch_weather, root, "weather_pages"
    )
    weather_outcomes = weather_outcomes.join(pages, [*POLL_KEY], "left_semi")

    outcomes = _with_outcome(flight_requests, flight_outcomes).unionByName(
        _with_outcome(weather_requests, weather_outcomes)
    )
    return replace_table(outcomes, f"{root}/reports/scheduled_requests")


def _resolve_schedule_end(
    schedule: Schedule, read_recorded_pages: Callable[[], DataFrame]
) -> Schedule:
    return schedule._replace(
        end=schedule.end or read_recorded_pages().agg(F.max("run_ts")).first()[0]
    )


def _with_outcome(requests: DataFrame, fetch_outcomes: DataFrame) -> DataFrame:
    results = fetch_outcomes.groupBy(*POLL_KEY).agg(
        F.bool_and("succeeded").alias("succeeded")
    )
    succeeded = F.col("succeeded")
    outcome = (
        F.when(succeeded, "fetched").when(~succeeded, "failed").otherwise("unanswered")
    )
    joined = requests.join(results, [*POLL_KEY], "left")
    return joined.select(*requests.columns, outcome.alias("outcome"))
