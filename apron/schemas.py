"""Explicit schemas for the feed records and input tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
DATETIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


def text_schema(names: Iterable[str]) -> StructType:
    """Build an all-string schema, matching how the feeds deliver their fields."""
    return build_schema(**dict.fromkeys(names, TEXT))


# Feed record schemas, with fields in landing file order.
FLIGHT_RECORD = text_schema(
    "AIRLINE_KOREAN AIRPORT ARRIVED_KOR BOARDING_KOR FLIGHT_DATE IO LINE RMK_KOR "
    "STD ETD UFID".split()
)
WEATHER_RECORD = text_schema(
    "S TM L_VIS R_VIS L_RVR R_RVR CH_MIN TA TD HM PS PA RN B1 B2 WD02 WD02_MAX WD02_MIN "
    "WS02 WS02_MAX WS02_MIN WD10 WD10_MAX WD10_MIN WS10 WS10_MAX WS10_MIN".split()
)
AIRPORT_CODES = text_schema("cityCode cityEng cityKor".split())
DOMESTIC_SERVICE = text_schema(
    "airlineKorean arrivalcity domesticArrivalTime domesticEddate domesticStartTime "
    "domesticStdate startcity".split()
)
INTERNATIONAL_SERVICE = text_schema(
    "airlineKorean airport city internationalStdatel internationalIoType internationalEddatel "
    "internationalTime internationalNum".split()
)
REPORTED_LOT = text_schema(
    "airportKor parkingAirportCodeName parkingCongestion parkingCongestionDegree "
    "parkingOccupiedSpace parkingTotalSpace sysGetdate sysGettime".split()
)
COUNTED_LOT = text_schema("floor parking parkingarea datetm".split())

# Weather measures stored in the raw table, and the subset used as delay model features.
WEATHER_MEASURES = tuple(
    "L_VIS L_RVR CH_MIN TA HM PA RN WS02 WS02_MAX WS02_MIN WS10 WS10_MAX WS10_MIN".split()
)
MODEL_MEASURES = ("TA", "HM", "PA", "WS10")

# Key columns for airlines and parking lots.
AIRLINE = "AIRLINE_KOREAN"
LOT = ("airportKor", "parkingAirportCodeName")

FLIGHTS = build_schema(
    AIRLINE_KOREAN=TEXT,
    AIRPORT=TEXT,
    ARRIVED_KOR=TEXT,
    BOARDING_KOR=TEXT,
    FLIGHT_DATE=DATE,
    IO=TEXT,
    LINE=TEXT,
    RMK_KOR=TEXT,
    STD=LONG,
    ETD=LONG,
    UFID=TEXT,
    target_airport=TEXT,
)
WEATHER = build_schema(S=LONG, TM=TEXT, **dict.fromkeys(WEATHER_MEASURES, DOUBLE))
PARKING = build_schema(
    airportKor=TEXT,
    parkingAirportCodeName=TEXT,
    parkingCongestion=TEXT,
    parkingCongestionDegree=LONG,
    parkingOccupiedSpace=LONG,
    parkingTotalSpace=LONG,
    datetm=LONG,
)


def _pages(**columns: DataType) -> StructType:
    return build_schema(
        page_id=LONG,
        **columns,
        run_ts=DATETIME,
        fetched_at=DATETIME,
        http_status=INT,
        payload=TEXT,
    )


INPUT_TABLES = {
    "flight_data": extend_schema(FLIGHTS, loaded_at=DATETIME),
    "weather_infor": extend_schema(WEATHER, loaded_at=DATETIME),
    "parking_data": extend_schema(PARKING, loaded_at=DATETIME),
    "airport_codes": AIRPORT_CODES,
    "airport_coordinates": build_schema(
        iata_code=TEXT, latitude_deg=DOUBLE, longitude_deg=DOUBLE
    ),
    "weather_airport_conn": build_schema(S=LONG, AIRPORT_NAME=TEXT, AIRPORT_CODE=TEXT),
    "flight_status_pages": _pages(request_id=LONG, request_key=TEXT, page_no=INT),
    "timetable_pages": _pages(
        feed=TEXT, request_id=LONG, request_key=TEXT, page_no=INT
    ),
    "airport_code_pages": _pages(request_id=LONG, request_key=TEXT, page_no=INT),
    "weather_pages": _pages(request_key=TEXT),
    "parking_pages": _pages(feed=TEXT, request_key=TEXT),
    "landing_files": build_schema(
        path=TEXT, dataset=TEXT, folder_date=DATE, landed_at=DATETIME, content=TEXT
    ),
}


def check_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` if a column in ``schema`` is missing from ``df`` or differs in type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in existing_cols else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))
