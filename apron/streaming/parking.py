"""Streaming tables built from parking readings: the status board and full-lot alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apron.functions.congestion import is_full
from apron.functions.times import add_minutes, extract_date
from apron.operators.current import filter_timestamped_readings, filter_valid_counts
from apron.operators.timeline import merge_intervals
from apron.schemas import DATE, DATETIME, LONG, LOT, extend_schema, text_schema
from apron.sinks.daily import DailyAppendTable, DailyOverwriteTable
from apron.sinks.tables import read_current_table, replace_table
from apron.sources.tables import scan_or_empty
from apron.streaming.runner import Replay, start_batches
from apron.workspace import cached

SESSION_GAP_MINUTES = 15

ALERTS = extend_schema(
    text_schema(LOT),
    started_at=DATETIME,
    ended_at=DATETIME,
    readings=LONG,
    peak_occupied=LONG,
)


def parking_board(parking: DataFrame) -> DataFrame:
    """Return each lot's latest valid reading and free spaces, for batch or streaming input."""
    state_cols = (
        "parkingCongestion",
        "parkingCongestionDegree",
        "parkingOccupiedSpace",
        "parkingTotalSpace",
    )
    free_spaces = F.greatest(
        F.col("parkingTotalSpace") - F.col("parkingOccupiedSpace"), F.lit(0)
    )
    return (
        filter_valid_counts(filter_timestamped_readings(parking))
        .groupBy(*LOT)
        .agg(F.max(F.struct("read_at", "loaded_at", *state_cols)).alias("newest"))
        .select(*LOT, "newest.*")
        .drop("loaded_at", "parkingCongestionDegree")
        .withColumn("free_spaces", free_spaces)
    )


def _merge_sessions(
    events: DataFrame, days: list[date], table: str, batch_id: int
) -> None:
    """Merge ``events``, zero-length sessions that fall on ``days``, into the stored sessions.

    Sessions are partitioned by end date, so any session that new readings can affect is in the
    latest partitions, regardless of its duration.
    """
    schema = extend_schema(ALERTS, end_date=DATE)
    end_date = F.col("end_date")
    alerts = DailyOverwriteTable(events.sparkSession, table, schema, "end_date")
    ends_in_range = end_date >= F.date_sub(F.lit(min(days)), 1)
    starts_in_range = extract_date(
        add_minutes("started_at", -SESSION_GAP_MINUTES)
    ) <= max(days)
    end_dates = {
        *days,
        *alerts.days_of(alerts.read().filter(ends_in_range & starts_in_range)),
    }

    intervals = alerts.read(end_dates).drop("end_date").unionByName(events)
    aggregations = {"readings": F.sum, "peak_occupied": F.max}
    sessions = merge_intervals(intervals, LOT, SESSION_GAP_MINUTES, aggregations)
    alerts.rewrite(
        sessions.withColumn("end_date", extract_date("ended_at")), end_dates, batch_id
    )


def update_alerts(parking: DataFrame, batch_id: int, table: str) -> None:
    """Upsert alert sessions from one micro-batch, tracking counted times in ``<table>.times``."""
    reading_key = [*LOT, "read_at", "day"]
    full_readings = (
        filter_timestamped_readings(parking.filter(is_full("parkingCongestion")))
        .withColumn("day", extract_date("read_at"))
        .groupBy(reading_key)
        .agg(F.max("parkingOccupiedSpace").alias("peak_occupied"))
    )
    seen_table = DailyAppendTable.like(
        full_readings.select(reading_key), f"{table}.times", "day"
    )
    with cached(full_readings):
        days = seen_table.days_of(full_readings)
        if not days:
            return
        joined = full_readings.join(
            seen_table.read(batch_id - 1, days), reading_key, "left"
        )
        is_new = F.col("batch_id").isNull()
        events = joined.select(
            *LOT, "read_at", "read_at", is_new.cast("bigint"), "peak_occupied"
        )
        _merge_sessions(events.toDF(*ALERTS.names), days, table, batch_id)
        seen_table.append(joined.filter(is_new), batch_id)


def stream_parking_board(
    parking: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that refreshes the board. Spark's state store holds one row per lot."""

    def write_batch(board: DataFrame, _batch_id: int) -> None:
        replace_table(board, table)

    return start_batches(
        parking_board(parking), write_batch, checkpoint, every, "complete"
    )


def stream_parking_alerts(
    parking: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains one alert per session of full-lot readings."""
    return start_batches(
        parking, partial(update_alerts, table=table), checkpoint, every
    )


def run_stream_parking_board(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the parking readings into a table with the latest state of each lot."""
    replay = Replay(spark, input_dir, output_dir, "parking_board")
    return read_current_table(
        spark, replay.run(stream_parking_board, replay.stream("parking_data"))
    )


def run_stream_parking_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the parking readings into alerts for lots that stay full."""
    replay = Replay(spark, input_dir, output_dir, "parking_alerts")
    table = replay.run(stream_parking_alerts, replay.stream("parking_data"))
    return scan_or_empty(spark, table, ALERTS)
