"""Streaming jobs that maintain the route map and delay monitor tables from flight rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apron.functions.delays import is_long_delay
from apron.functions.times import bin_start, extract_date, flight_id_date, time_bin
from apron.operators.current import filter_identified_flights, with_schedule_columns
from apron.plans.analytics.route_map import (
    FLIGHT_MAP_SCHEMA,
    MAP_KEY,
    get_route_versions,
)
from apron.schemas import DATE, DATETIME, LONG, TEXT, extend_schema, build_schema
from apron.sinks.daily import VersionedDays
from apron.sources.tables import read_inputs
from apron.streaming.runner import Replay, start_batches
from apron.workspace import cached

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15

_SUM_COLUMNS = ("flights", "long_delays", "measured", "delay_minutes")
_WINDOWS_SCHEMA = build_schema(
    AIRPORT=TEXT, window_start=DATETIME, **dict.fromkeys(_SUM_COLUMNS, LONG), day=DATE
)


def _routes_table(spark: SparkSession, table: str) -> VersionedDays:
    schema = extend_schema(FLIGHT_MAP_SCHEMA, loaded_at=DATETIME, id_date=DATE)
    return VersionedDays(spark, table, schema, "id_date", MAP_KEY)


def _windows_table(spark: SparkSession, table: str) -> VersionedDays:
    return VersionedDays(
        spark, table, _WINDOWS_SCHEMA, "day", ["AIRPORT", "window_start"]
    )


def _with_id_date(flights: DataFrame) -> DataFrame:
    """Add the date in the flight ID as the partition column, since no update can change it."""
    return flights.withColumn("id_date", flight_id_date("UFID"))


def upsert_map_batch(
    flights: DataFrame, batch_id: int, table: str, codes: DataFrame, coords: DataFrame
) -> None:
    """Upsert a micro-batch of flight rows, writing a version of each new or changed route."""
    with cached(_with_id_date(get_route_versions(flights, codes, coords))) as updates:
        routes = _routes_table(flights.sparkSession, table)
        day_counts = routes.rows_per_day(updates)
        routes.compact(day_counts, batch_id)
        routes.put_greatest(updates, day_counts, batch_id, "loaded_at")


def read_live_map(spark: SparkSession, table: str) -> DataFrame:
    """Read the current routes from the table maintained by ``stream_flight_map``."""
    return _routes_table(spark, table).read().select(FLIGHT_MAP_SCHEMA.names)


def _compute_window_deltas(changes: DataFrame) -> DataFrame:
    """Compute deltas to the window sums from flights with ``sign`` 1 (add) or -1 (retract)."""
    sign = F.col("sign")
    delay = F.col("delay")
    slide = F.col("slide")
    delta_exprs = {
        "flights": sign,
        "long_delays": F.when(is_long_delay(delay), sign),
        "measured": F.when(delay.isNotNull(), sign),
        "delay_minutes": sign * delay,
    }
    overlapping_windows = F.sequence(
        slide - (WINDOW_MINUTES // SLIDE_MINUTES - 1), slide
    )
    return (
        with_schedule_columns(changes)
        .dropna(subset=["AIRPORT", "scheduled_at"])
        .groupBy("AIRPORT", time_bin("scheduled_at", SLIDE_MINUTES).alias("slide"))
        .agg(
            *[
                F.zeroifnull(F.sum(delta)).alias(name)
                for name, delta in delta_exprs.items()
            ]
        )
        .filter(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))
        .withColumn("slide", F.explode(overlapping_windows))
        .withColumn("window_start", bin_start(slide, SLIDE_MINUTES))
        .withColumn("day", extract_date("window_start"))
        .select(_WINDOWS_SCHEMA.names)
    )


def update_delay_windows(flights: DataFrame, batch_id: int, table: str) -> None:
    """Apply a micro-batch of flight rows to the window sums, retracting superseded versions.

    Current flight state is stored in ``<table>.flights``. Only incoming flights and the windows
    that they change are written.
    """
    updates = _with_id_date(filter_identified_flights(flights))
    flight_state = VersionedDays.like(
        updates, f"{table}.flights", "id_date", key=["UFID"]
    )
    day_counts = flight_state.rows_per_day(updates)
    flight_state.compact(day_counts, batch_id)
    flight_state.put_greatest(updates, day_counts, batch_id, "loaded_at")

    with cached(
        _compute_window_deltas(flight_state.changes_of(batch_id, day_counts))
    ) as deltas:
        windows = _windows_table(flights.sparkSession, table)
        days = windows.days_of(deltas)
        windows.compact(days, batch_id)
        updated_windows = (
            windows.before(batch_id, days, deltas.select(windows.key))
            .unionByName(deltas)
            .groupBy(*windows.key, "day")
            .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        )
        windows.put(updated_windows, batch_id)


def read_delay_windows(spark: SparkSession, table: str) -> DataFrame:
    """Return delay metrics per airport and window from the sums ``stream_delay_windows`` stores."""
    mean_delay = F.try_divide("delay_minutes", "measured").alias("mean_delay")
    windows = _windows_table(spark, table).read().filter("flights > 0")
    return windows.select(
        "AIRPORT", "window_start", "flights", "long_delays", mean_delay
    )


def stream_flight_map(
    flights: DataFrame,
    codes: DataFrame,
    coords: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream upserts into the route map. Late-arriving rows never overwrite newer versions."""
    upsert = partial(upsert_map_batch, table=table, codes=codes, coords=coords)
    return start_batches(flights, upsert, checkpoint, every)


def stream_delay_windows(
    flights: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate flights and delays by airport and sliding hour, applying revised estimates."""
    return start_batches(
        flights, partial(update_delay_windows, table=table), checkpoint, every
    )


def run_stream_flight_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the flight rows into the route map."""
    replay = Replay(spark, input_dir, output_dir, "flight_map")
    lookups = read_inputs(spark, input_dir, "airport_codes", "airport_coordinates")
    table = replay.run(stream_flight_map, replay.stream("flight_data"), *lookups)
    return read_live_map(spark, table)


def run_stream_delay_windows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the flight rows into the live delay monitor."""
    replay = Replay(spark, input_dir, output_dir, "delay_windows")
    return read_delay_windows(
        spark, replay.run(stream_delay_windows, replay.stream("flight_data"))
    )
