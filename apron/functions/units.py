"""Unit conversions for weather measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures that stations report in tenths of m/s, hPa, degrees Celsius and mm.
MEASURES_IN_TENTHS = ("WS10", "PA", "TA", "RN")


def to_standard_units(measure: str, value: Column) -> Column:
    """Convert a raw value or mean of ``measure`` to its standard unit."""
    return value / 10 if measure in MEASURES_IN_TENTHS else value


def scale_weather_units(df: DataFrame) -> DataFrame:
    """Convert the wind, pressure, temperature and rain columns from tenths to standard units."""
    return df.withColumns(
        {
            name: to_standard_units(name, F.col(name))
            for name in MEASURES_IN_TENTHS
            if name in df.columns
        }
    )
