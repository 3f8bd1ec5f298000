"""Read CSV files from the landing zone.

Load jobs operate on a DataFrame of files (``path``, ``dataset``, ``folder_date``, ``landed_at``,
``content``), so that each rejected line can be traced to its source file. ``scan_landing_files``
builds that DataFrame from the collectors' directories.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.columns import prevent_filter_pushdown
from apron.schemas import TEXT, WEATHER_RECORD, extend_schema, text_schema
from apron.sources.tables import empty_table
from apron.workspace import exists

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The collectors' weather files begin each line with two row numbers.
NUMBERED_WEATHER_RECORD = text_schema(
    ["row_in_file", "row_in_page", *WEATHER_RECORD.names]
)

# ``from_csv`` stops reading at this code point.
_END_OF_RECORD = "\uffff"
_DATED_PATH_PATTERN = r"([^/]+)/(\d{4}/\d\d/\d\d)/[^/]+\z"


def scan_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, laid out as ``.../dataset/yyyy/MM/dd/name``."""
    files = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    folder_date = F.translate(
        F.regexp_extract("path", _DATED_PATH_PATTERN, 2), "/", "-"
    )
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        "path",
        F.regexp_extract("path", _DATED_PATH_PATTERN, 1).alias("dataset"),
        folder_date.try_cast("date").alias("folder_date"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
        F.col("content").cast("string"),
    )


def filter_completed_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return the dataset's CSV files, excluding copies that are still being written."""
    return files.filter((F.col("dataset") == dataset) & F.col("path").endswith(".csv"))


def parse_csv_records(
    files: DataFrame, schema: StructType, quoted: bool = True
) -> DataFrame:
    """Parse each non-blank line after a file's header, mapping fields to columns by position.

    Each row has the file metadata, the string columns of ``schema``, the ``raw_line`` and a
    ``rejected`` flag that is set if the field count is wrong. Empty fields become null. If
    ``quoted`` is false, lines are split on every comma, which is much faster.
    """
    return _parse_fields(_extract_data_lines(files), schema, quoted)


def find_rejected_lines(
    files: DataFrame, schema: StructType, quoted: bool = True
) -> DataFrame:
    """Return the ``path`` and ``raw_line`` of the rows that ``parse_csv_records`` rejects.

    Lines with no quotes and the expected number of commas are valid, so they skip parsing.
    """
    line = F.col("raw_line")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    needs_parsing = comma_count != len(schema) - 1
    if quoted:
        needs_parsing |= line.contains('"') | line.contains(_END_OF_RECORD)
    records = _parse_fields(
        _extract_data_lines(files).filter(needs_parsing), schema, quoted
    )
    return records.filter("rejected").select("path", "raw_line")


def _extract_data_lines(files: DataFrame) -> DataFrame:
    file_cols = [name for name in files.columns if name != "content"]
    numbered_lines = F.posexplode(F.split("content", r"\r?\n")).alias(
        "line_no", "raw_line"
    )
    lines = files.select(*file_cols, numbered_lines).filter(
        "line_no > 0 AND trim(raw_line) != ''"
    )
    return lines.drop("line_no")


def _parse_fields(lines: DataFrame, schema: StructType, quoted: bool) -> DataFrame:
    if quoted:
        options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "unread"}
        record = F.from_csv(
            "raw_line", extend_schema(schema, unread=TEXT).simpleString(), options
        )
        rejected_expr = "record.unread IS NOT NULL"
        fields = [f"record.`{name}`" for name in schema.names]
    else:
        record = F.split("raw_line", ",")
        rejected_expr = f"size(record) != {len(schema)}"
        fields = [
            f"nullif(get(record, {i}), '') AS `{n}`" for i, n in enumerate(schema.names)
        ]
    parsed = lines.withColumn("record", prevent_filter_pushdown(record))
    return parsed.selectExpr(*lines.columns, f"{rejected_expr} AS rejected", *fields)


def scan_weather_day(
    spark: SparkSession,
    root: str,
    *days: date,
    layout: str = "%Y/%m/%d",
    suffix: str = ".csv",
) -> DataFrame:
    """Read the 27 string fields of every valid line in the hourly weather files for ``days``.

    All days are read in one scan, which splits large files. Days without a directory are skipped.
    """
    paths = [f"{root}/{day:{layout}}" for day in days]
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return empty_table(spark, WEATHER_RECORD)
    # Use a delimiter that never occurs, so the CSV reader skips headers but returns whole lines.
    reader = spark.read.schema("raw_line string").options(
        header=True, sep="\x1f", quote=""
    )
    lines = reader.csv(existing_paths, pathGlobFilter=f"*{suffix}")
    records = _parse_fields(lines, NUMBERED_WEATHER_RECORD, quoted=False)
    return records.filter(~F.col("rejected")).select(WEATHER_RECORD.names)


def scan_landing_csv(
    spark: SparkSession, root: str, schema: StructType, run_date: date | None = None
) -> DataFrame:
    """Read the partitioned CSV files with headers under ``root``, optionally for one run date."""
    if not exists(spark, root):
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    df = reader.csv(root, header=True, multiLine=True)
    if run_date is not None:
        df = df.filter(F.col("run_date") == run_date)
    return df.select(schema.names)
