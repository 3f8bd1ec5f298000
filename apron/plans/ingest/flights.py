"""Ingest flight status response pages into the raw flight table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import count_where
from apron.functions.times import extract_date, parse_day_stamp
from apron.operators.dedupe import keep_first_per_key
from apron.operators.records import cast_flight_records
from apron.operators.rows import (
    explode_by_hub,
    filter_either_endpoint,
    select_with_default,
)
from apron.plans.ingest.loading import LandedDataset, load_new_files
from apron.schemas import (
    DATE,
    DOUBLE,
    FLIGHT_RECORD,
    FLIGHTS,
    INPUT_TABLES,
    TEXT,
    extend_schema,
    build_schema,
)
from apron.sinks.landing import write_landing_csv
from apron.sinks.partitions import (
    rebalance_for_write,
    overwrite_partitions,
    get_rerun_partitions,
)
from apron.sinks.tables import append_table, stage_parquet
from apron.sources.landing import scan_landing_csv
from apron.sources.runs import (
    PAGE_KEY,
    parse_open_ended_pages,
    extract_records_until_empty,
    find_stop_pages,
)
from apron.sources.tables import (
    read_input,
    read_inputs,
    read_pages,
    scan_or_empty,
    table_path,
)
from apron.vocabulary import HUBS, LANDING_HUBS
from apron.workspace import cached, resolve_output_folder

LANDED_FLIGHTS = LandedDataset(
    name="flight_data",
    record=FLIGHT_RECORD,
    table="flight_data",
    schema=extend_schema(FLIGHTS[:-1], DELAY_TIME=DOUBLE, target_airport=TEXT),
)

# The raw table schema plus missed_date: the date a row was backfilled for, or null otherwise.
_FLIGHT_BACKFILL_SCHEMA = extend_schema(INPUT_TABLES["flight_data"], missed_date=DATE)


def hub_flight_rows(records: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Convert feed records to typed raw table rows, one per origin or destination hub."""
    return cast_flight_records(explode_by_hub(records, hubs))


def get_first_valid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the earliest attempt with a data array for each page."""
    return keep_first_per_key(
        parsed_pages.filter("records IS NOT NULL"), PAGE_KEY, [F.asc("page_id")]
    )


def build_raw_flight_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into raw flight table rows, keeping ``page_id``."""
    records = parsed_pages.select(
        "page_id", F.col("fetched_at").alias("loaded_at"), F.inline("records")
    )
    return hub_flight_rows(records).select(*FLIGHTS.names, "loaded_at", "page_id")


def land_flight_status(
    pages: DataFrame, root: str, hubs: Sequence[str] = LANDING_HUBS
) -> DataFrame:
    """Land hub flights as CSV partitioned by ``run_date``, and return all landed rows.

    A run ends before its first page without records. Runs that end on an error or a missing page
    may be incomplete and are reported in ``reports/flight_status_runs``.
    """
    landing_path = f"{root}/landing/flight_data"
    report_path = f"{root}/reports/flight_status_runs"
    pages = pages.withColumn("run_date", extract_date("run_ts"))
    rerun_partitions = get_rerun_partitions(pages.select("run_date"), landing_path)

    with cached(parse_open_ended_pages(pages, FLIGHT_RECORD)) as parsed_pages:
        records = extract_records_until_empty(parsed_pages, "run_date")
        hub_flights = filter_either_endpoint(
            records, "BOARDING_KOR", "ARRIVED_KOR", hubs
        )
        write_landing_csv(
            rebalance_for_write(hub_flights, ["run_date"]),
            landing_path,
            covering=rerun_partitions,
        )

        failed_runs = find_stop_pages(parsed_pages, F.array_size("records")).filter(
            "stop_reason != 'empty'"
        )
        runs = parsed_pages.select("request_id", "request_key", "run_date").distinct()
        overwrite_partitions(
            runs.join(failed_runs, "request_id"),
            report_path,
            ["run_date"],
            rerun_partitions,
        )

    landed = scan_landing_csv(
        pages.sparkSession, landing_path, extend_schema(FLIGHT_RECORD, run_date=DATE)
    )
    return select_with_default(landed, FLIGHT_RECORD.names, keep=["run_date"])


def backfill_flights(
    pages: DataFrame, table: str, ledger_path: str, until: date | None = None
) -> None:
    """Backfill dates through ``until`` that have responses but are missing from the daily loads.

    Each date is written to its own partition and then recorded in the ledger, so a restart
    skips completed dates and overwrites partially written ones.
    """
    spark = pages.sparkSession
    daily_loads = scan_or_empty(spark, table, _FLIGHT_BACKFILL_SCHEMA).filter(
        "missed_date IS NULL"
    )
    backfilled_dates = scan_or_empty(spark, ledger_path, build_schema(missed_date=DATE))
    pages = pages.withColumn("missed_date", parse_day_stamp("request_key"))
    requested_dates = pages.select("missed_date").filter(
        F.col("missed_date") <= (until or date.max)
    )
    loaded_dates = backfilled_dates.union(daily_loads.select("FLIGHT_DATE").distinct())
    missing_dates = [
        day for (day,) in requested_dates.distinct().subtract(loaded_dates).collect()
    ]
    if not missing_dates:
        return

    pages = pages.filter(F.col("missed_date").isin(missing_dates))
    with cached(parse_open_ended_pages(pages, FLIGHT_RECORD)) as parsed_pages:
        records = extract_records_until_empty(parsed_pages, "missed_date", "fetched_at")
        rows = hub_flight_rows(records).withColumnRenamed("fetched_at", "loaded_at")
        stage_parquet(
            rows.select(_FLIGHT_BACKFILL_SCHEMA.names), table, ["missed_date"]
        )
    append_table(pages.select("missed_date").distinct(), ledger_path)


def run_flight_status_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land hub flights from the paginated flight status responses as date-partitioned CSV."""
    pages = read_pages(spark, input_dir, "flight_status_pages", run_date)
    return land_flight_status(pages, resolve_output_folder(spark, output_dir))


def run_flight_raw_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode landed flight records by hub, cast them and append them to the raw table."""
    files = read_input(spark, input_dir, "landing_files")
    return load_new_files(
        files, LANDED_FLIGHTS, hub_flight_rows, resolve_output_folder(spark, output_dir)
    )


def run_flight_catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Backfill missing dates into a stored copy of the raw table; return counts by date and hub."""
    root = resolve_output_folder(spark, output_dir)
    table = table_path(f"{root}/caught_up", "flight_data")
    pages, flights = read_inputs(spark, input_dir, "flight_status_pages", "flight_data")
    is_daily_load = F.col("missed_date").isNull()

    if (
        scan_or_empty(spark, table, _FLIGHT_BACKFILL_SCHEMA)
        .filter(is_daily_load)
        .isEmpty()
    ):
        seed_rows = flights.withColumn("missed_date", F.lit(None).cast("date"))
        overwrite_partitions(seed_rows, table, ["missed_date"])
    backfill_flights(pages, table, f"{root}/ledgers/flight_catch_up", until)

    all_flights = scan_or_empty(spark, table, _FLIGHT_BACKFILL_SCHEMA)
    return all_flights.groupBy("FLIGHT_DATE", "target_airport").agg(
        count_where(is_daily_load).alias("rows_before"),
        count_where(~is_daily_load).alias("rows_added"),
        F.count_distinct("UFID").alias("flights"),
    )
