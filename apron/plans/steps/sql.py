"""DuckDB SQL equivalents of the individual job steps."""

from apron import sql
from apron.plans.analytics.sql import correlations_sql, pairs
from apron.plans.ingest import sql as ingest
from apron.sql import FLIGHT_FIELDS, MODEL_MEASURES, PARKING_FIELDS, format_columns

_FLIGHT_TIME_COLUMNS = "UFID, FLIGHT_DATE, STD, ETD"
_REPORTED_ITEMS = ingest.xml_items_sql(
    "(FROM parking_pages WHERE feed = 'reported' AND http_status < 400)",
    "parkingCongestionDegree sysGetdate sysGettime",
)

XML_ITEMS = f"""
    SELECT page_id, (item_no - 1)::INT AS item_no, {format_columns(ingest.DOMESTIC_FIELDS)}
    FROM {ingest.xml_items_sql("timetable_pages", ingest.DOMESTIC_FIELDS)} WHERE feed = 'domestic'"""

JSON_RECORDS = f"""
    SELECT page_id, {format_columns(FLIGHT_FIELDS)} FROM {ingest.json_records_sql("flight_status_pages")}"""

STATION_TEXT_ROWS = f"""
    SELECT page_id, {format_columns(sql.WEATHER_FIELDS)} FROM {ingest.weather_records_sql("weather_pages")}"""

PROJECT_PRESENT = f"SELECT {format_columns(ingest.DOMESTIC_FIELDS)} FROM ({XML_ITEMS})"

PROJECT_WITH_DEFAULT = f"""
    SELECT {format_columns(FLIGHT_FIELDS, "coalesce(@, '') AS @")} FROM ({JSON_RECORDS})"""

FILTER_EITHER_ENDPOINT = f"""
    FROM ({JSON_RECORDS})
    WHERE BOARDING_KOR IN {sql.LANDING_HUBS} OR ARRIVED_KOR IN {sql.LANDING_HUBS}"""

TYPE_FLIGHTS = f"FROM {ingest.typed_flights_sql(f'({JSON_RECORDS})')}"

FAN_OUT_BY_HUB = f"FROM {ingest.fan_out_by_hub_sql(f'({TYPE_FLIGHTS})')}"

TYPE_WEATHER = ingest.typed_weather_sql(f"({STATION_TEXT_ROWS})")

PARKING_FROM_REPORTED = f"""
    SELECT {format_columns(PARKING_FIELDS)} FROM {ingest.parking_from_reported_sql("parking_pages")}"""

PARKING_FROM_COUNTS = f"""
    SELECT {format_columns(PARKING_FIELDS)} FROM {ingest.parking_from_counts_sql("parking_pages")}"""

UNION_BATCHES = f"""
    SELECT {format_columns(PARKING_FIELDS)} FROM parking_data
    UNION ALL {PARKING_FROM_REPORTED} UNION ALL {PARKING_FROM_COUNTS}"""

SCHEDULE_SLACK_MINUTES = (
    f"SELECT {_FLIGHT_TIME_COLUMNS}, {sql.SLACK} AS slack FROM flight_data"
)

DELAY_MINUTES = f"SELECT {_FLIGHT_TIME_COLUMNS}, {sql.DELAY} AS delay FROM flight_data"

HHMM_DIFFERENCE = (
    f"SELECT {_FLIGHT_TIME_COLUMNS}, ETD - STD AS difference FROM flight_data"
)

DELAY_CATEGORY = (
    f"SELECT *, {sql.delay_category('delay')} AS band FROM ({DELAY_MINUTES})"
)

AT_CLOCK_TIME = f"""
    SELECT {_FLIGHT_TIME_COLUMNS}, FLIGHT_DATE + to_minutes({sql.minutes("ETD")}) AS departs_at
    FROM flight_data"""

FLIGHT_ID_TIMESTAMP = f"""
    SELECT {_FLIGHT_TIME_COLUMNS}, {sql.day("left(UFID, 8)")} + to_minutes({sql.minutes("ETD")}) AS mapped_at
    FROM flight_data"""

PARSE_MINUTE_STAMP = (
    f"SELECT S, TM, {sql.stamp('TM')} AS observed_at FROM weather_infor"
)

SCALE_WEATHER_UNITS = f"SELECT S, TM, HM, {format_columns('WS10 PA TA RN', '@ / 10 AS @')} FROM weather_infor"

CONGESTION_LEVEL = f"""
    SELECT parkingCongestion, parkingOccupiedSpace, parkingTotalSpace,
           {sql.CONGESTION_DEGREE} AS degree, {sql.CONGESTION_LABEL} AS label
    FROM (SELECT *, parkingOccupiedSpace / nullif(parkingTotalSpace, 0) * 100 AS pct
          FROM parking_data)"""

REPORTED_DEGREE = rf"""
    SELECT parkingCongestionDegree, if(pct > 100, 100, pct) AS degree
    FROM (SELECT *, try_cast(regexp_extract(parkingCongestionDegree, '^\d+') AS BIGINT) AS pct
          FROM {_REPORTED_ITEMS})"""

PACK_DATETIME = rf"""
    SELECT sysGetdate, sysGettime,
           if(regexp_replace(sysGetdate || ' ' || sysGettime, '\d', '9', 'g')
                  = '9999-99-99 99:99:99',
              regexp_replace(sysGetdate || sysGettime, '\D', '', 'g'), NULL)::BIGINT AS datetm
    FROM {_REPORTED_ITEMS}"""

TO_LOCAL_TIME = (
    "SELECT page_id, fetched_at + INTERVAL 9 HOURS AS local_time FROM parking_pages"
)

PARTITION_KEYS = f"""
    SELECT *, strftime(local_time, '%Y%m%d') AS day, strftime(local_time, '%Y%m%d%H') AS hour,
           strftime(local_time, '%Y%m%d%H%M') AS minute
    FROM ({TO_LOCAL_TIME})"""

TIME_SLOT = f"""
    SELECT *, time_bucket(INTERVAL 5 MINUTES, local_time) AS slot_start,
           slot_start + INTERVAL 5 MINUTES AS slot_end
    FROM ({TO_LOCAL_TIME})"""

OBSERVATION_WINDOW = """
    SELECT page_id, run_ts, last_minute - INTERVAL 59 MINUTES AS start, last_minute AS "end"
    FROM (SELECT *, date_trunc('minute', run_ts) + INTERVAL 9 HOURS - INTERVAL 5 MINUTES
                        AS last_minute
          FROM weather_pages)"""

FILTER_MIN_DELAY = "FROM flight_data WHERE ETD - STD >= 30"

ORDER_DELAY_REPORT = f"""
    SELECT STD, BOARDING_KOR AS DEPARTURE_AP, ETD - STD AS DELAY_TIME {FILTER_MIN_DELAY}
    ORDER BY DEPARTURE_AP NULLS FIRST, DELAY_TIME DESC, STD"""

DROP_MISSING_KEY = "FROM flight_data WHERE AIRLINE_KOREAN <> 'nan'"

COMPLETE_CASES = "FROM weather_infor WHERE TA + HM + PA + WS10 IS NOT NULL"

DISTINCT_ROWS = f"SELECT DISTINCT {format_columns(PARKING_FIELDS)} FROM parking_data"

KEEP_FIRST_PER_KEY = f"""
    FROM flight_data QUALIFY row_number() OVER (PARTITION BY UFID, target_airport
        ORDER BY loaded_at, {format_columns(FLIGHT_FIELDS, "@ NULLS FIRST")}) = 1"""

_EXISTING_AND_NEW_FLIGHTS = f"""(
    SELECT *, false AS is_new FROM flight_data
    UNION ALL SELECT *, NULL, true {FAN_OUT_BY_HUB})"""

UPSERT_BY_KEY = f"""
    SELECT * EXCLUDE (loaded_at, is_new)
    FROM {sql.latest(_EXISTING_AND_NEW_FLIGHTS, "UFID, target_airport", f"is_new loaded_at {FLIGHT_FIELDS}")}"""

ATTACH_AIRPORT_CODES = """
    SELECT UFID, ARRIVED_KOR, BOARDING_KOR, a.cityCode AS ARRIVED_CODE, b.cityCode AS BOARDING_CODE
    FROM flight_data
    LEFT JOIN airport_codes a ON a.cityKor = ARRIVED_KOR
    LEFT JOIN airport_codes b ON b.cityKor = BOARDING_KOR"""

ATTACH_COORDINATES = f"""
    SELECT UFID, a.latitude_deg AS origin_lat, a.longitude_deg AS origin_lon,
           b.latitude_deg AS destination_lat, b.longitude_deg AS destination_lon
    FROM ({ATTACH_AIRPORT_CODES})
    LEFT JOIN airport_coordinates a ON a.iata_code = ARRIVED_CODE
    LEFT JOIN airport_coordinates b ON b.iata_code = BOARDING_CODE"""

ATTACH_STATION = """
    SELECT UFID, AIRPORT, S
    FROM flight_data LEFT JOIN weather_airport_conn ON AIRPORT = AIRPORT_CODE"""

ATTACH_AIRPORT = "FROM weather_infor JOIN weather_airport_conn USING (S)"

JOIN_WEATHER_AT_SCHEDULE = f"""
    SELECT UFID, S, observed_at, {format_columns(MODEL_MEASURES)}
    FROM {sql.TIMED_WEATHER} JOIN weather_airport_conn USING (S)
    JOIN flight_data ON left(AIRPORT_NAME, 2) = right(BOARDING_KOR, 2)
     AND observed_at::DATE = FLIGHT_DATE AND hour(observed_at) * 100 + minute(observed_at) = STD"""

JOIN_WEATHER_LOOKBACK = f"SELECT UFID, S, TM AS observed_at, {format_columns(MODEL_MEASURES)} FROM {pairs()}"

GROUPED_CORRELATION = (
    f'SELECT * RENAME (pairs AS "rows") FROM ({correlations_sql(pairs())})'
)

SCAN_TABLE = REPLACE_TABLE = "FROM flight_data"

SCAN_OR_EMPTY = APPEND_TABLE = PUBLISH_SNAPSHOT = "FROM parking_data"

LAND_CSV = f"SELECT {format_columns(PARKING_FIELDS)}, loaded_at::DATE AS run_date FROM parking_data"

STAGE_PARQUET = "SELECT *, loaded_at::DATE AS run_date FROM weather_infor"
