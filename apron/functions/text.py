"""Strict number parsing and name normalisation for feed text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.vocabulary import MISSING_TEXT, PLACE_ALIASES

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null; whitespace-only strings are unchanged."""
    text = to_column(text)
    return F.when(text != "", text)


def to_integer(text: ColumnOrName) -> Column:
    """Parse a plain integer string as a bigint; null for anything else."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Unlike a cast, this gives null for NaN or 1f."""
    text = to_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_known_name(name: ColumnOrName) -> Column:
    """Return a filter condition that excludes null names and the missing-value placeholder."""
    return to_column(name) != MISSING_TEXT


def normalize_place_name(name: ColumnOrName) -> Column:
    """Replace a place alias with the canonical name used in the directory."""
    name = to_column(name)
    aliases = [
        F.when(name == alias, canonical) for alias, canonical in PLACE_ALIASES.items()
    ]
    return F.coalesce(*aliases, name)


def clean_name(name: ColumnOrName) -> Column:
    """Trim surrounding spaces and normalise to NFC to compose Hangul syllables.

    Spark has no Unicode normaliser, so this uses a pandas UDF. Apply it after grouping by name.
    """

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return normalize_nfc(F.trim(name))
