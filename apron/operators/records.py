"""Parse raw string records from the feeds into typed rows. Other columns pass through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions.congestion import congestion_level, reported_degree
from apron.functions.text import blank_to_null, to_decimal, to_integer
from apron.functions.times import pack_datetime, parse_day_stamp
from apron.schemas import FLIGHT_RECORD, WEATHER, WEATHER_MEASURES, WEATHER_RECORD
from apron.vocabulary import HUB_STATIONS, INCHEON_AIRPORT


def cast_flight_records(records: DataFrame) -> DataFrame:
    """Parse flight dates (null if invalid) and integer times (0 if invalid); null out blanks."""
    casts = {name: blank_to_null(name) for name in FLIGHT_RECORD.names}
    casts["FLIGHT_DATE"] = parse_day_stamp("FLIGHT_DATE")
    for time_col in ("STD", "ETD"):
        casts[time_col] = F.zeroifnull(to_decimal(time_col).try_cast("bigint"))
    return records.withColumns(casts)


def type_weather(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter weather records to hub stations and listed ``stations``; cast the stored measures.

    The measures are not scaled and ``TM`` remains a string.
    """
    station_ids = stations.select(F.col("S").cast("string"))
    hub_ids = stations.sparkSession.range(1).select(
        F.explode(F.lit([*map(str, HUB_STATIONS)]))
    )
    casts = {name: to_decimal(name) for name in WEATHER_MEASURES}
    return (
        records.join(station_ids.union(hub_ids), "S", "left_semi")
        .withColumns({"S": F.col("S").try_cast("bigint"), **casts})
        .drop(*[name for name in WEATHER_RECORD.names if name not in WEATHER.names])
    )


def cast_parking_records(records: DataFrame) -> DataFrame:
    """Cast the four numeric columns of landed parking records to integers, or null if invalid."""
    numeric_cols = (
        "parkingCongestionDegree",
        "parkingOccupiedSpace",
        "parkingTotalSpace",
        "datetm",
    )
    return records.withColumns({name: to_integer(name) for name in numeric_cols})


def parking_from_reported(items: DataFrame) -> DataFrame:
    """Build parking rows for airports that report their own congestion label and percentage."""
    return items.withColumns(
        {
            "parkingCongestionDegree": reported_degree("parkingCongestionDegree"),
            "parkingOccupiedSpace": to_integer("parkingOccupiedSpace"),
            "parkingTotalSpace": to_integer("parkingTotalSpace"),
            "datetm": pack_datetime("sysGetdate", "sysGettime"),
        }
    ).drop("sysGetdate", "sysGettime")


def parking_from_counts(items: DataFrame, airport: str = INCHEON_AIRPORT) -> DataFrame:
    """Build parking rows from a counts-only feed, deriving the congestion label and percentage."""
    occupied = to_integer("parking")
    total = to_integer("parkingarea")
    level = congestion_level(occupied, total)
    return items.withColumns(
        {
            "airportKor": F.lit(airport),
            "parkingAirportCodeName": F.col("floor"),
            "parkingCongestion": level["label"],
            "parkingCongestionDegree": level["degree"],
            "parkingOccupiedSpace": occupied,
            "parkingTotalSpace": total,
            "datetm": F.regexp_extract("datetm", r"\A\d{14}", 0).try_cast("bigint"),
        }
    ).drop("floor", "parking", "parkingarea")
