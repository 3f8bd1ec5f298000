"""Steps that read raw tables and export them in each supported storage layout."""

from pyspark.sql import DataFrame, SparkSession

from apron.functions.times import extract_date
from apron.schemas import INPUT_TABLES
from apron.sinks.landing import write_landing_csv
from apron.sinks.releases import publish_snapshot
from apron.sinks.tables import append_table, replace_table, stage_parquet
from apron.sources.landing import scan_landing_csv
from apron.sources.tables import (
    get_last_load_date,
    read_input,
    scan_or_empty,
    scan_table,
    table_path,
)
from apron.workspace import resolve_output_folder


def _read_with_run_date(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    return read_input(spark, input_dir, table_name).withColumn(
        "run_date", extract_date("loaded_at")
    )


def _get_export_path(
    spark: SparkSession, output_dir: str | None, export_name: str
) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/exports/{export_name}"


def run_scan_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw flight table with its stored schema."""
    return scan_table(spark, table_path(input_dir, "flight_data"))


def run_scan_or_empty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw parking table, or return an empty DataFrame if nothing has been loaded yet."""
    return scan_or_empty(
        spark, table_path(input_dir, "parking_data"), INPUT_TABLES["parking_data"]
    )


def run_land_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the parking rows as CSV, partitioned by load date."""
    parking = _read_with_run_date(spark, input_dir, "parking_data")
    export_path = _get_export_path(spark, output_dir, "parking_csv")
    write_landing_csv(parking.drop("loaded_at"), export_path)
    return scan_landing_csv(spark, export_path, parking.drop("loaded_at").schema)


def run_stage_parquet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weather rows as compact Parquet, partitioned by load date."""
    weather = _read_with_run_date(spark, input_dir, "weather_infor")
    export_path = _get_export_path(spark, output_dir, "weather_days")
    stage_parquet(weather, export_path, ["run_date"])
    return scan_or_empty(spark, export_path, weather.schema)


def run_append_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the parking rows to an archive table. Not idempotent: reruns append duplicates."""
    archive_path = _get_export_path(spark, output_dir, "parking_archive")
    schema = INPUT_TABLES["parking_data"]
    append_table(read_input(spark, input_dir, "parking_data"), archive_path, schema)
    return scan_table(spark, archive_path, schema)


def run_replace_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the exported copy of the raw flight table."""
    flights = read_input(spark, input_dir, "flight_data")
    return replace_table(flights, _get_export_path(spark, output_dir, "flights"))


def run_publish_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw parking table and keep a snapshot under its latest load date."""
    parking = read_input(spark, input_dir, "parking_data")
    output_root = resolve_output_folder(spark, output_dir)
    return publish_snapshot(
        parking, output_root, "parking_data", get_last_load_date(parking)
    )
