"""Ingest the yearly airport directory from response pages into the airport code table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.plans.ingest.counted_feeds import land_paginated_feed
from apron.schemas import AIRPORT_CODES
from apron.sinks.tables import read_current_table, replace_table, write_partition
from apron.sources.landing import parse_csv_records, filter_completed_files
from apron.sources.runs import counted_pages
from apron.sources.tables import read_input, read_inputs, read_pages, table_path
from apron.sources.xml_pages import explode_items
from apron.workspace import list_names, resolve_output_folder


def parse_airport_directory(pages: DataFrame) -> DataFrame:
    """Parse the entries of every directory snapshot, each tagged with its snapshot's ``run_ts``."""
    return explode_items(counted_pages(pages, AIRPORT_CODES), "run_ts").drop("item_no")


def refresh_airport_codes(files: DataFrame, table: str, root: str) -> DataFrame:
    """Replace ``table`` with the latest landed snapshot, if there is one, and return the table."""
    completed_files = filter_completed_files(files, "airport_codes")
    latest_date = completed_files.agg(F.max("folder_date")).first()[0]
    if latest_date is None:
        return read_current_table(files.sparkSession, table)

    records = parse_csv_records(
        completed_files.filter(F.col("folder_date") == latest_date), AIRPORT_CODES
    )
    rejected = records.filter("rejected").select("path", "raw_line")
    write_partition(
        rejected, f"{root}/quarantine/airport_codes_lines", "folder_date", latest_date
    )
    valid_records = records.filter("NOT rejected").select(AIRPORT_CODES.names)
    staged = write_partition(
        valid_records, f"{root}/stage/airport_codes", "folder_date", latest_date
    )
    return replace_table(staged, table)


def run_airport_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every fetched snapshot of the airport directory without landing it."""
    return parse_airport_directory(read_input(spark, input_dir, "airport_code_pages"))


def run_airport_codes_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land each fetched snapshot of the airport directory as date-partitioned CSV."""
    pages = read_pages(spark, input_dir, "airport_code_pages", run_date)
    return land_paginated_feed(
        pages, AIRPORT_CODES, resolve_output_folder(spark, output_dir), "airport_codes"
    )


def run_airport_codes_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the airport code table with the latest snapshot.

    On the first run, the table is seeded from the input table.
    """
    root = resolve_output_folder(spark, output_dir)
    table = table_path(f"{root}/raw", "airport_codes")
    files, codes = read_inputs(spark, input_dir, "landing_files", "airport_codes")
    if not list_names(spark, table):
        replace_table(codes, table)
    return refresh_airport_codes(files, table, root)
