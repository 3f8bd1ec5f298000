"""Builders for small input tables. All names, IDs and payloads in the tests are synthetic."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apron.schemas import INPUT_TABLES, WEATHER_RECORD
from apron.sources.tables import table_path

DAY = date(2024, 6, 1)
NOON = datetime(2024, 6, 1, 12)
LOADED_AT = datetime(2024, 6, 2, 0, 5)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    schema = INPUT_TABLES[name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path; omitted tables are empty."""
    for name in INPUT_TABLES:
        write_rows(Path(table_path(str(folder), name)), name, tables.get(name, []))
    return str(folder)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def flight(ufid: str | None = "20240601A", **overrides) -> dict:
    """Build a raw flight row."""
    return {
        "AIRLINE_KOREAN": "가항공",
        "AIRPORT": "ICN",
        "ARRIVED_KOR": "제주",
        "BOARDING_KOR": "인천",
        "FLIGHT_DATE": DAY,
        "IO": "O",
        "LINE": "국내",
        "RMK_KOR": "출발",
        "STD": 1200,
        "ETD": 1210,
        "UFID": ufid,
        "target_airport": "인천",
        "loaded_at": LOADED_AT,
    } | overrides


def observation(offset_minutes: int = 0, **overrides) -> dict:
    """Build a raw weather row timestamped ``offset_minutes`` after noon."""
    timestamp = f"{NOON + timedelta(minutes=offset_minutes):%Y%m%d%H%M}"
    measures = {
        "TA": 200.0,
        "HM": 60.0,
        "PA": 10100.0,
        "WS10": 30.0,
        "L_VIS": 10000.0,
        "RN": 0.0,
    }
    return {"S": 113, "TM": timestamp, **measures, "loaded_at": LOADED_AT} | overrides


def reading(offset_minutes: int = 0, **overrides) -> dict:
    """Build a raw parking row timestamped ``offset_minutes`` after noon."""
    return {
        "airportKor": "제주국제공항",
        "parkingAirportCodeName": "P1",
        "parkingCongestion": "만차",
        "parkingCongestionDegree": 100,
        "parkingOccupiedSpace": 99,
        "parkingTotalSpace": 100,
        "datetm": int(f"{NOON + timedelta(minutes=offset_minutes):%Y%m%d%H%M%S}"),
        "loaded_at": LOADED_AT,
    } | overrides


INCHEON_STATION = {"S": 113, "AIRPORT_NAME": "인천공항", "AIRPORT_CODE": "ICN"}


def page(page_id: int, payload: str | None, **overrides) -> dict:
    """Build a recorded API response row with the columns of all page tables."""
    request = {
        "request_id": 1,
        "request_key": "20240601",
        "page_no": 1,
        "run_ts": LOADED_AT,
    }
    response = {
        "page_id": page_id,
        "fetched_at": LOADED_AT,
        "http_status": 200,
        "payload": payload,
    }
    return request | response | overrides


def landed_file(path: str, content: str) -> dict:
    """Build a landed file row from a path of the form ``collector/dataset/yyyy/MM/dd/name``."""
    _, dataset, *date_parts, _ = path.split("/")
    folder_date = date(*map(int, date_parts))
    return {
        "path": path,
        "dataset": dataset,
        "folder_date": folder_date,
        "landed_at": LOADED_AT,
        "content": content,
    }


def flight_record(ufid: str = "A", **overrides) -> dict:
    """Build a flight status feed record."""
    fields = {
        "BOARDING_KOR": "인천",
        "ARRIVED_KOR": "가나",
        "FLIGHT_DATE": "20240601",
        "STD": "0930",
    }
    return fields | {"UFID": ufid} | overrides


def json_payload(*records: dict) -> str:
    return json.dumps({"data": records}, ensure_ascii=False)


def xml_item(**fields: object) -> str:
    tags = [
        f"<{tag}>{escape(str(text))}</{tag}>"
        for tag, text in fields.items()
        if text is not None
    ]
    return f"<item>{''.join(tags)}</item>"


def xml_payload(*items: str, total: object = None, page_size: object = 10) -> str:
    total = len(items) if total is None else total
    counts = f"<numOfRows>{page_size}</numOfRows><totalCount>{total}</totalCount>"
    return f"<response><header/><body><items>{''.join(items)}</items>{counts}</body></response>"


def weather_line(
    stamp: str, station: str = "113", separator: str = " ", **values: str
) -> str:
    fields = (
        dict.fromkeys(WEATHER_RECORD.names, "1") | {"S": station, "TM": stamp} | values
    )
    return separator.join(fields.values())


def weather_payload(*lines: str, newline: str = "\n") -> str:
    return newline.join(["#START", "# names", "# units", *lines, "#END", ""])
