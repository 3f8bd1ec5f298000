"""Daily job that rebuilds and publishes all six analytics tables."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import nan_to_null
from apron.operators.rows import union_batches
from apron.plans.analytics.airline_weather import (
    airline_weather_corr,
    airline_weather_regr,
)
from apron.plans.analytics.delays import flight_delays, long_delays_with_weather
from apron.plans.analytics.flight_weather import flight_weather
from apron.plans.analytics.route_map import flight_map
from apron.sinks.releases import (
    get_database_name,
    publish_snapshot,
    get_published_date,
    read_published,
    read_snapshot,
)
from apron.sources.tables import (
    get_last_load_date,
    filter_loaded_as_of,
    read_validated_inputs,
)
from apron.workspace import exists, resolve_output_folder, touch

_INPUT_TABLES = (
    "flight_data",
    "weather_infor",
    "weather_airport_conn",
    "airport_codes",
    "airport_coordinates",
)
# Each table's control total is the sum of the absolute values of this column.
_CONTROL_COLUMNS = {
    "flight_data": "DELAY_TIME",
    "up_30m_with_weather": "DELAY_TIME",
    "flight_weather": "DELAY_TIME",
    "airline_weather_corr": "WS10",
    "airline_weather_regr": "R_squared",
    "flight_map": "origin_lat",
}


def _get_table_builders(
    inputs: Sequence[DataFrame],
    root: str,
    run_date: date,
    existing_map: DataFrame | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each table, in dependency order.

    The correlation and regression tables read the run date's ``flight_weather`` snapshot.
    """
    flights, weather, stations, codes, coords = inputs

    def read_flight_weather() -> DataFrame:
        return read_snapshot(flights.sparkSession, root, "flight_weather", run_date)

    return {
        "flight_data": lambda: flight_delays(flights),
        "up_30m_with_weather": lambda: long_delays_with_weather(
            flights, weather, stations
        ),
        "flight_weather": lambda: flight_weather(flights, weather, stations),
        "airline_weather_corr": lambda: airline_weather_corr(read_flight_weather()),
        "airline_weather_regr": lambda: airline_weather_regr(read_flight_weather()),
        "flight_map": lambda: flight_map(flights, codes, coords, existing_map),
    }


def run_daily_analytics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Publish the six analytics tables for a run date and return their row counts.

    A completion marker is written per table and date, so a run that was interrupted, or ended
    early by ``stop_after``, resumes from the next table when restarted.
    """
    inputs = read_validated_inputs(spark, input_dir, *_INPUT_TABLES)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(inputs[0])
    builders = _get_table_builders(
        inputs, root, run_date, read_published(spark, root, "flight_map")
    )
    if stop_after not in (None, *builders):
        raise ValueError(f"stop_after must be one of {', '.join(builders)}")

    counts = []
    for table, build in builders.items():
        marker = f"{root}/ledgers/daily_analytics/{run_date}/{table}"
        if not exists(spark, marker):
            publish_snapshot(build(), root, table, run_date)
            touch(spark, marker)
        counts.append(
            read_snapshot(spark, root, table, run_date).select(
                F.lit(table).alias("table_name"),
                F.lit(run_date).alias("run_date"),
                F.count("*").alias("row_count"),
            )
        )
        if table == stop_after:
            break
    return union_batches(*counts)


def run_daily_analytics_drill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Test recovery by stopping the daily job after ``flight_weather`` and restarting it."""
    root = resolve_output_folder(spark, output_dir)
    run_daily_analytics(spark, input_dir, root, run_date, stop_after="flight_weather")
    return run_daily_analytics(spark, input_dir, root, run_date)


def run_analytics_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    backfill_date: date | None = None,
) -> DataFrame:
    """Publish the six tables, then backfill an earlier date from the rows loaded as of that date.

    ``run_date`` defaults to the latest load date and ``backfill_date`` to the day before the run
    date. Returns row counts and control totals for both dates' snapshots and for the current
    tables, which are read through the catalog.
    """
    flights, weather, *lookups = read_validated_inputs(spark, input_dir, *_INPUT_TABLES)
    root = resolve_output_folder(spark, output_dir)
    load_times = union_batches(flights.select("loaded_at"), weather.select("loaded_at"))
    run_date = run_date or get_last_load_date(load_times)
    backfill_date = backfill_date or run_date - timedelta(days=1)
    for day in (run_date, backfill_date):
        inputs = [
            filter_loaded_as_of(flights, day),
            filter_loaded_as_of(weather, day),
            *lookups,
        ]
        for table, build in _get_table_builders(inputs, root, day).items():
            publish_snapshot(build(), root, table, day)

    def compute_totals(table: str, release: str, day: date, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(release).alias("release"),
            F.lit(day).alias("run_date"),
            F.count("*").alias("row_count"),
            F.sum(F.abs(nan_to_null(_CONTROL_COLUMNS[table]))).alias("control_total"),
        )

    totals = []
    for table in _CONTROL_COLUMNS:
        for release, day in (("backfilled", backfill_date), ("latest", run_date)):
            totals.append(
                compute_totals(
                    table, release, day, read_snapshot(spark, root, table, day)
                )
            )
        current = spark.table(f"{get_database_name(spark, root)}.{table}")
        totals.append(
            compute_totals(
                table, "current", get_published_date(spark, root, table), current
            )
        )
    return union_batches(*totals)
