"""Parse JSON responses whose records are in a top-level ``data`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from apron.functions.columns import prevent_filter_pushdown
from apron.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match the end of a key followed by an unquoted number that Spark would reformat.
# The prefilter is a cheap check that runs before the full pattern.
_REFORMATTED_NUMBER_PREFILTER = r":\s*+(?:-0|-?\d++[.eE])"
_REFORMATTED_NUMBER_PATTERN = r'("(?<=\w")\s*:\s*)((?:-0(?!\d)|-?(?:0|[1-9]\d*)(?=[.eE]))(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def _parse_data_array(payload: Column, element_type: DataType) -> Column:
    """Parse the payload's ``data`` array, returning null if the JSON is malformed.

    Spark stops parsing after the first value, so a sentinel is appended to detect trailing content.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    schema = ArrayType(build_schema(data=ArrayType(element_type), seal=TEXT))

    def extract_data(documents: Column) -> Column:
        is_valid = (F.array_size(documents) == 2) & (
            F.get(documents, 1)["seal"] == sentinel
        )
        return F.when(is_valid, documents[0]["data"])

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_data
    )[0]


def parse_json_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``data`` array as ``records``; null if it is absent or the JSON is invalid.

    Numbers keep their original formatting, which Spark would otherwise normalise (930.50 to 930.5,
    -0 to 0). A non-object element is treated as a record with no fields.
    """
    payload = F.col("payload")
    quoted = F.regexp_replace(payload, _REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    payload = F.when(payload.rlike(_REFORMATTED_NUMBER_PREFILTER), quoted).otherwise(
        payload
    )
    fallback = F.transform(
        _parse_data_array(payload, TEXT), lambda text: F.from_json(text, schema)
    )
    records = F.coalesce(_parse_data_array(payload, schema), fallback)
    return pages.withColumn("records", prevent_filter_pushdown(records))


def parse_json_records(pages: DataFrame, schema: StructType) -> DataFrame:
    """Explode pages into one row per record, with the page columns and the record's string fields."""
    parsed = parse_json_pages(pages, schema)
    return parsed.select("*", F.inline("records")).drop("payload", "records")
