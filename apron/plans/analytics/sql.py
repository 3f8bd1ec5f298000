"""DuckDB SQL reference queries for the analytics jobs."""

from apron.sql import (
    DELAY,
    MODEL_MEASURES,
    SLACK,
    TIMED_WEATHER,
    delay_category,
    correlation,
    day,
    format_columns,
    latest,
    minutes,
    stamp,
)

_MAP_VALUE_COLUMNS = "ARRIVED_KOR BOARDING_KOR origin_lat origin_lon destination_lat destination_lon ETD FLIGHT_DATE"
_RUN_DATE = "(SELECT max(loaded_at)::DATE FROM flight_data)"


def pairs(flights: str = "flight_data", weather: str = "weather_infor") -> str:
    """Build SQL joining flight rows to observations in the 30 minutes up to the estimated time."""
    return f"""(
    SELECT UFID, target_airport, w.S, {delay_category("DELAY_TIME")} AS DELAY_CATEGORY, DELAY_TIME,
           WS10, HM, PA, TA, AIRLINE_KOREAN, observed_at AS TM
    FROM (SELECT *, {DELAY} AS DELAY_TIME,
                 FLIGHT_DATE + to_minutes({minutes("ETD")} - unnest(range(31))) AS looked_at
          FROM {flights} WHERE AIRLINE_KOREAN <> 'nan')
    JOIN weather_airport_conn listing ON AIRPORT = AIRPORT_CODE
    JOIN (SELECT *, {stamp("TM")} AS observed_at FROM {weather}) w
      ON w.S = listing.S AND observed_at = looked_at)"""


def correlations_sql(relation: str) -> str:
    """Build SQL for the pair count and delay-weather correlations per airline."""
    return f"""
    SELECT AIRLINE_KOREAN, count(*) AS pairs,
           {format_columns(MODEL_MEASURES, correlation("p.@", "DELAY_TIME") + " AS @")}
    FROM {relation} p GROUP BY 1"""


def route_map_sql(flights: str) -> str:
    """Build SQL for the route map of the ``flights`` relation."""
    candidates = f"""(
        SELECT f.* REPLACE ({day("left(UFID, 8)")} + to_minutes({minutes("ETD")}) AS ETD),
               o.latitude_deg AS origin_lat, o.longitude_deg AS origin_lon,
               d.latitude_deg AS destination_lat, d.longitude_deg AS destination_lon
        FROM {flights} f
        LEFT JOIN airport_codes a ON a.cityKor = ARRIVED_KOR
        LEFT JOIN airport_codes b ON b.cityKor = BOARDING_KOR
        LEFT JOIN airport_coordinates o ON o.iata_code = a.cityCode
        LEFT JOIN airport_coordinates d ON d.iata_code = b.cityCode)"""
    latest_routes = latest(
        candidates, "UFID, target_airport", f"loaded_at {_MAP_VALUE_COLUMNS}"
    )
    return f"SELECT UFID, {format_columns(_MAP_VALUE_COLUMNS)}, target_airport FROM {latest_routes}"


FLIGHT_DELAYS = f"SELECT * EXCLUDE (loaded_at), {SLACK} AS DELAY_TIME FROM flight_data"

LONG_DELAYS_WITH_WEATHER = f"""
    SELECT DISTINCT observed_at AS STD, BOARDING_KOR AS DEPARTURE_AP, f.ETD - f.STD AS DELAY_TIME,
           WS10 / 10 AS WS10, HM, PA / 10 AS PA, TA / 10 AS TA, RN / 10 AS RN
    FROM {TIMED_WEATHER} JOIN weather_airport_conn USING (S)
    JOIN flight_data f ON left(AIRPORT_NAME, 2) = right(BOARDING_KOR, 2)
     AND observed_at::DATE = FLIGHT_DATE AND hour(observed_at) * 100 + minute(observed_at) = f.STD
    WHERE f.ETD - f.STD >= 30"""

FLIGHT_WEATHER = f"SELECT * EXCLUDE (UFID, target_airport, S) FROM {pairs()}"

AIRLINE_WEATHER_CORR = f"SELECT {format_columns(MODEL_MEASURES)}, AIRLINE_KOREAN FROM ({correlations_sql(pairs())})"

FLIGHT_MAP = route_map_sql("flight_data")

FLIGHT_MAP_CHANGES = f"""
    SELECT n.UFID, n.target_airport, if(o.target_airport IS NULL, 'insert', 'update') AS change,
           o.ETD AS old_etd, n.ETD AS new_etd
    FROM ({FLIGHT_MAP}) n
    LEFT JOIN ({route_map_sql(f"(FROM flight_data WHERE loaded_at < {_RUN_DATE})")}) o
      ON o.UFID IS NOT DISTINCT FROM n.UFID AND o.target_airport = n.target_airport
    WHERE o.target_airport IS NULL
       OR list_bool_or([{format_columns(_MAP_VALUE_COLUMNS, "o.@ IS DISTINCT FROM n.@")}])"""

FLIGHT_WEATHER_INCREMENTAL = f"""
    SELECT TM::DATE AS obs_date, AIRLINE_KOREAN, DELAY_CATEGORY, count(*) AS pairs,
           sum(DELAY_TIME)::BIGINT AS delay_sum, sum(WS10) AS ws10_sum
    FROM {pairs()} GROUP BY ALL"""

DAILY_ANALYTICS_DRILL = f"""
    SELECT table_name, {_RUN_DATE} AS run_date, row_count
    FROM (VALUES
        ('flight_data', (SELECT count(*) FROM flight_data)),
        ('up_30m_with_weather', (SELECT count(*) FROM ({LONG_DELAYS_WITH_WEATHER}))),
        ('flight_weather', (SELECT count(*) FROM {pairs()})),
        ('airline_weather_corr', (SELECT count(DISTINCT AIRLINE_KOREAN) FROM {pairs()})),
        ('airline_weather_regr', (SELECT 5 * count(DISTINCT AIRLINE_KOREAN) FROM {pairs()}
                                  WHERE DELAY_TIME + TA + HM + PA + WS10 IS NOT NULL)),
        ('flight_map', (SELECT count(*) FROM ({FLIGHT_MAP})))
    ) published(table_name, row_count)"""
