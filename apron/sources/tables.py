"""Read Parquet tables."""

from collections.abc import Iterable, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.times import extract_date
from apron.schemas import INPUT_TABLES, check_schema, conform_to_schema
from apron.session import configure_task_size
from apron.workspace import exists, list_names

# The placeholder that Spark uses for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``; it may be a file or a directory."""
    return f"{base_dir}/{name}.parquet"


def partition_name(columns: Sequence[str], values: Sequence) -> str:
    """Return the relative path of a partition whose values are dates, numbers or null."""
    encoded = (
        _NULL_PARTITION if value is None else quote(str(value), safe="")
        for value in values
    )
    return "/".join(
        f"{column}={text}" for column, text in zip(columns, encoded, strict=True)
    )


def scan_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, selecting the columns of ``schema`` in order if given."""
    if schema is None:
        return spark.read.parquet(path)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*_quote_column_names(schema))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Spark optimises out of joins and unions."""
    return conform_to_schema(spark.range(0), schema).filter("false")


def scan_or_empty(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
    return (
        scan_table(spark, table, schema)
        if exists(spark, table)
        else empty_table(spark, schema)
    )


def scan_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_col: str,
    values: Iterable,
) -> DataFrame:
    """Read the partitions whose top-level partition column is in ``values``.

    Unlike a filter, this avoids listing the files of other partitions, so its cost doesn't
    grow with the table's history.
    """
    partition_names = {partition_name([partition_col], [value]) for value in values}
    paths = [
        f"{table}/{name}"
        for name in list_names(spark, table)
        if name in partition_names
    ]
    if not paths:
        return empty_table(spark, schema)
    df = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    return df.selectExpr(*_quote_column_names(schema))


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as the dates in a batch."""
    return [value for (value,) in df.select(column).distinct().collect()]


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, tuning the session's task size if large."""
    table = scan_table(spark, table_path(input_dir, name), INPUT_TABLES[name])
    configure_task_size(table)
    return table


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, input_dir, name) for name in names]


def read_pages(
    spark: SparkSession, input_dir: str, name: str, run_date: date | None = None
) -> DataFrame:
    """Read a table of responses, optionally filtered to the runs scheduled on one UTC date."""
    pages = read_input(spark, input_dir, name)
    return pages.filter(extract_date("run_ts") == run_date) if run_date else pages


def read_validated_inputs(
    spark: SparkSession, input_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables like ``read_inputs``, but raise ``SchemaError`` on schema drift."""
    for name in names:
        check_schema(
            scan_table(spark, table_path(input_dir, name)), INPUT_TABLES[name], name
        )
    return read_inputs(spark, input_dir, *names)


def read_weather_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the flight, weather observation and station tables."""
    return read_inputs(
        spark, input_dir, "flight_data", "weather_infor", "weather_airport_conn"
    )


def read_map_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the flight, airport code and airport coordinate tables."""
    return read_inputs(
        spark, input_dir, "flight_data", "airport_codes", "airport_coordinates"
    )


def get_last_load_date(raw_df: DataFrame) -> date:
    """Return the date of a raw table's latest load, or today if nothing is loaded yet."""
    return raw_df.agg(extract_date(F.max("loaded_at"))).first()[0] or date.today()


def filter_loaded_as_of(raw_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the rows of a raw table that were loaded on or before ``as_of_date``."""
    return raw_df.filter(extract_date("loaded_at") <= as_of_date)


def _quote_column_names(schema: StructType) -> list[str]:
    return [f"`{name}`" for name in schema.names]
