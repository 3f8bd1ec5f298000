"""Joins to the airport code, coordinate and station lookup tables.

No join uses a broadcast hint. Spark broadcasts a lookup below the session's size threshold, and
otherwise shuffles and splits skewed partitions. Duplicate lookup keys fan out rows unless the
lookup is first deduplicated to one row per key, as in the second half of this module.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import nan_to_null
from apron.functions.geo import is_valid_coordinate
from apron.operators.join_sides import allow_skew_split


def attach_airport_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``ARRIVED_CODE`` and ``BOARDING_CODE`` to ``flights``, null for unmatched places."""
    for endpoint in ("ARRIVED", "BOARDING"):
        lookup = codes.select("cityKor", "cityCode").toDF(
            f"{endpoint}_KOR", f"{endpoint}_CODE"
        )
        flights = flights.join(lookup, f"{endpoint}_KOR", "left")
    return flights


def attach_coordinates(
    df: DataFrame, coords: DataFrame, swap_ends: bool = False
) -> DataFrame:
    """Add the latitude and longitude for both airport codes.

    The map expects the arrival airport as ``origin`` and the boarding airport as ``destination``;
    ``swap_ends`` reverses this.
    """
    code_cols = (
        ("BOARDING_CODE", "ARRIVED_CODE")
        if swap_ends
        else ("ARRIVED_CODE", "BOARDING_CODE")
    )
    lookup = coords.select("iata_code", "latitude_deg", "longitude_deg")
    for prefix, code_col in zip(("origin", "destination"), code_cols, strict=True):
        df = df.join(
            lookup.toDF(code_col, f"{prefix}_lat", f"{prefix}_lon"), code_col, "left"
        )
    return df


def get_station_listings(stations: DataFrame) -> DataFrame:
    """Return the ``AIRPORT`` and ``S`` of each station row in which neither is null."""
    return stations.select(F.col("AIRPORT_CODE").alias("AIRPORT"), "S").dropna()


def attach_station(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join flights to stations by airport: one row per station ``S``, null if unmatched."""
    return flights.join(get_station_listings(stations), "AIRPORT", "left")


def attach_airport(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the airport name and code to observations, with one row per matching station row."""
    return weather.join(stations.select("S", "AIRPORT_NAME", "AIRPORT_CODE"), "S")


def get_primary_stations(stations: DataFrame) -> DataFrame:
    """Return the lowest-numbered station ``S`` for each ``AIRPORT``."""
    return allow_skew_split(
        get_station_listings(stations).groupBy("AIRPORT").agg(F.min("S").alias("S"))
    )


def get_positions_by_code(coords: DataFrame, on_globe: bool = True) -> DataFrame:
    """Return one ``position`` per ``iata_code``, choosing the greatest latitude, then longitude.

    With ``on_globe``, rows with missing or out-of-range coordinates are filtered out first.
    """
    if on_globe:
        coords = coords.filter(is_valid_coordinate("latitude_deg", "longitude_deg"))
    lat = nan_to_null("latitude_deg")
    lon = nan_to_null("longitude_deg")
    position = F.struct(lat.alias("lat"), lon.alias("lon"))
    return allow_skew_split(
        coords.groupBy("iata_code").agg(F.max(position).alias("position"))
    )


def get_positions_by_place(codes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the greatest ``position`` and its ``cityCode`` for each place name (``cityKor``)."""
    return allow_skew_split(
        codes.join(positions, F.col("cityCode") == F.col("iata_code"))
        .groupBy("cityKor")
        .agg(F.max(F.struct("position", "cityCode")).alias("best"))
        .select("cityKor", "best.*")
    )
