"""DuckDB reference queries for the final output of each streaming job."""

from apron.plans.analytics.sql import FLIGHT_MAP, correlations_sql, pairs
from apron.plans.ingest.sql import (
    FEED_FLIGHTS,
    FEED_WEATHER,
    parking_from_counts_sql,
    parking_from_reported_sql,
)
from apron.sql import (
    FLIGHTS,
    LOT_KEY,
    OBSERVATIONS,
    PARKING_FIELDS,
    READ_AT,
    TIMED_PARKING,
    format_columns,
    latest,
)

STREAM_FLIGHTS = f"FROM {FEED_FLIGHTS}"

STREAM_WEATHER = FEED_WEATHER

STREAM_PARKING = f"""
    SELECT {format_columns(PARKING_FIELDS)}
    FROM (FROM {parking_from_reported_sql("parking_pages")}
          UNION ALL BY NAME FROM {parking_from_counts_sql("parking_pages")})
    WHERE airportKor IS NOT NULL AND parkingAirportCodeName IS NOT NULL AND {READ_AT} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {LOT_KEY}, datetm ORDER BY page_id, item_no) = 1"""

STREAM_FLIGHT_MAP = FLIGHT_MAP

STREAM_FLIGHT_WEATHER = f"FROM {pairs()}"

STREAM_AIRLINE_WEATHER_CORR = correlations_sql(pairs())

_VALID_PARKING = f"(FROM {TIMED_PARKING} WHERE cars >= 0 AND spaces > 0)"

STREAM_PARKING_BOARD = f"""
    SELECT {LOT_KEY}, read_at, parkingCongestion, parkingOccupiedSpace, parkingTotalSpace,
           greatest(spaces - cars, 0) AS free_spaces
    FROM {latest(_VALID_PARKING, LOT_KEY, f"read_at loaded_at {PARKING_FIELDS}")}"""

STREAM_PARKING_ALERTS = f"""
    WITH times AS (
        SELECT {LOT_KEY}, read_at, max(cars) AS peak,
               coalesce(read_at > lag(read_at) OVER (PARTITION BY {LOT_KEY} ORDER BY read_at)
                                  + INTERVAL 15 MINUTES, true)::INT AS opens
        FROM {TIMED_PARKING} WHERE parkingCongestion = '만차' GROUP BY 1, 2, 3)
    SELECT {LOT_KEY}, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS readings,
           max(peak) AS peak_occupied
    FROM (SELECT *, sum(opens) OVER (PARTITION BY {LOT_KEY} ORDER BY read_at) AS spell FROM times)
    GROUP BY {LOT_KEY}, spell"""

STREAM_WEATHER_HOURLY = f"""
    SELECT S, date_trunc('hour', observed_at) AS hour_start, count(*) AS minutes,
           avg(TA) / 10 AS mean_ta, avg(HM) AS mean_hm, avg(PA) / 10 AS mean_pa,
           avg(WS10) / 10 AS mean_ws10, max(WS10_MAX) / 10 AS max_gust, min(L_VIS) AS min_vis,
           count(*) FILTER (RN > 0) AS rain_minutes
    FROM {OBSERVATIONS} GROUP BY ALL"""

STREAM_DELAY_WINDOWS = f"""
    SELECT AIRPORT, window_start, count(*) AS flights, count(*) FILTER (delay >= 30) AS long_delays,
           avg(delay) AS mean_delay
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, scheduled_at)
                    - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM {FLIGHTS})
    WHERE AIRPORT IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL"""
