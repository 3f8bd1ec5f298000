"""Parse weather responses, which have one data line per minute between comment lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.columns import prevent_filter_pushdown
from apron.schemas import WEATHER_RECORD

_WHITE_SPACE = " \t\r\n\f\v"


def _strip_whitespace(col_name: str) -> Column:
    return F.btrim(col_name, F.lit(_WHITE_SPACE))


def parse_station_text_lines(
    pages: DataFrame,
    schema: StructType = WEATHER_RECORD,
    header_lines: int = 3,
    footer_lines: int = 1,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Parse each page into one row per data line, skipping the header and footer lines.

    Each row has the page metadata, the columns of ``schema``, ``line_no``, ``line`` and a
    ``rejected`` flag that is set if the field count is wrong. With ``keep_empty_pages``, a page
    without data lines produces one row that is null except for the page metadata.
    """
    page_cols = [name for name in pages.columns if name != "payload"]
    line_count = F.greatest(F.size("lines") - header_lines - footer_lines, F.lit(0))
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    return (
        pages.withColumn("lines", F.split(_strip_whitespace("payload"), r"\r?\n"))
        .select(
            *page_cols,
            explode(F.slice("lines", header_lines + 1, line_count)).alias(
                "line_no", "line"
            ),
        )
        .withColumn(
            "fields",
            prevent_filter_pushdown(F.regexp_extract_all("line", F.lit(r"\S+"), 0)),
        )
        .selectExpr(
            *page_cols,
            "line_no",
            "line",
            f"array_size(fields) != {len(schema)} AS rejected",
            *[
                f"get(fields, {index}) AS {name}"
                for index, name in enumerate(schema.names)
            ],
        )
    )


def parse_station_text_rows(
    pages: DataFrame,
    schema: StructType = WEATHER_RECORD,
    header_lines: int = 3,
    footer_lines: int = 1,
) -> DataFrame:
    """Return the page metadata and string fields of every line with the expected field count."""
    lines = parse_station_text_lines(pages, schema, header_lines, footer_lines)
    return lines.filter(~F.col("rejected")).drop("line_no", "line", "rejected")
