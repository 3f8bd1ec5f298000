"""DuckDB SQL reference queries for the weather jobs."""

from apron.plans.analytics.sql import pairs
from apron.sql import (
    FLIGHTS,
    MAIN_STATIONS,
    MODEL_MEASURES,
    OBSERVATIONS,
    AIRPORT_POSITIONS,
    correlation,
    distance_km,
    format_columns,
)

_FLIGHTS_WITH_STATION = f"""(
    FROM {FLIGHTS}
    JOIN (SELECT DISTINCT AIRPORT_CODE AS AIRPORT, S FROM weather_airport_conn) USING (AIRPORT))"""


def _unpivot_sql(columns: str) -> str:
    return f"""unnest([{format_columns(columns, "'@'")}]) AS measure, unnest([{format_columns(columns)}]) AS reading"""


WEATHER_GAP_FILL = f"""
    WITH grid AS (
        SELECT S, observed_at, unnest(range(observed_at,
                   if(next_at <= observed_at + INTERVAL 30 MINUTES, next_at,
                      observed_at + INTERVAL 1 MINUTE), INTERVAL 1 MINUTE)) AS TM
        FROM (SELECT S, observed_at,
                     lead(observed_at) OVER (PARTITION BY S ORDER BY observed_at) AS next_at
              FROM {OBSERVATIONS})),
    known AS (
        FROM (SELECT S, observed_at AS known_at, {_unpivot_sql(MODEL_MEASURES)} FROM {OBSERVATIONS})
        WHERE reading IS NOT NULL),
    filled AS (
        SELECT g.*, CASE WHEN a.known_at = TM THEN a.reading
                         WHEN b.known_at <= a.known_at + INTERVAL 30 MINUTES
                         THEN a.reading + (b.reading - a.reading)
                              * epoch(TM - a.known_at) / epoch(b.known_at - a.known_at)
                    END AS reading
        FROM (SELECT *, unnest([{format_columns(MODEL_MEASURES, "'@'")}]) AS measure FROM grid) g
        ASOF LEFT JOIN known a ON a.S = g.S AND a.measure = g.measure AND TM >= a.known_at
        ASOF LEFT JOIN known b ON b.S = g.S AND b.measure = g.measure AND TM < b.known_at)
    SELECT S, TM, TM = observed_at AS observed,
           {format_columns(MODEL_MEASURES, "max(reading) FILTER (measure = '@') AS @")}
    FROM filled GROUP BY ALL"""

WEATHER_SENSOR_SPIKES = f"""
    WITH readings AS (
        FROM (SELECT S, observed_at, {_unpivot_sql("TA PA WS10")} FROM {OBSERVATIONS})
        WHERE reading IS NOT NULL)
    SELECT S, observed_at AS TM, measure, reading, median(reading) OVER around AS local_median,
           count(*) OVER around AS neighbours
    FROM readings
    WINDOW around AS (PARTITION BY S, measure ORDER BY observed_at
        RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES FOLLOWING)
    QUALIFY neighbours >= 5 AND abs(reading - local_median) > 100"""

WEATHER_OUTAGES = f"""
    SELECT g.S, gap_start, gap_end, date_diff('minute', gap_start, gap_end) + 1 AS missing_minutes,
           count(UFID) AS flights
    FROM (SELECT S, observed_at + INTERVAL 1 MINUTE AS gap_start,
                 lead(observed_at) OVER (PARTITION BY S ORDER BY observed_at)
                     - INTERVAL 1 MINUTE AS gap_end
          FROM {OBSERVATIONS} QUALIFY gap_start <= gap_end) g
    LEFT JOIN {_FLIGHTS_WITH_STATION} f ON f.S = g.S AND scheduled_at BETWEEN gap_start AND gap_end
    GROUP BY ALL"""

LOW_VISIBILITY_IMPACT = f"""
    WITH foggy AS (
        SELECT *, coalesce(observed_at > lag(observed_at) OVER (PARTITION BY S ORDER BY observed_at)
                                         + INTERVAL 10 MINUTES, true)::INT AS opens
        FROM {OBSERVATIONS} WHERE L_VIS >= 0 AND L_VIS < 1000),
    spells AS (
        SELECT S, min(observed_at) AS started_at, max(observed_at) AS ended_at,
               min(L_VIS) AS min_vis
        FROM (SELECT *, sum(opens) OVER (PARTITION BY S ORDER BY observed_at) AS spell FROM foggy)
        GROUP BY S, spell)
    SELECT spells.*, count(UFID) AS flights, count(*) FILTER (RMK_KOR = '결항') AS cancelled,
           avg(delay) AS mean_delay
    FROM spells
    LEFT JOIN {_FLIGHTS_WITH_STATION} f
      ON f.S = spells.S AND scheduled_at BETWEEN started_at AND ended_at
    GROUP BY ALL"""

NEAREST_STATION = f"""
    WITH covered AS (
        SELECT AIRPORT_CODE AS station_airport, min(S) AS S
        FROM weather_airport_conn SEMI JOIN weather_infor USING (S) GROUP BY 1)
    SELECT AIRPORT, flight_rows, station_airport, S,
           {distance_km("here.spot", "there.spot")} AS distance_km
    FROM (SELECT AIRPORT, count(*) AS flight_rows
          FROM flight_data ANTI JOIN covered ON AIRPORT = station_airport
          WHERE AIRPORT IS NOT NULL GROUP BY 1)
    LEFT JOIN {AIRPORT_POSITIONS} here ON here.iata_code = AIRPORT
    LEFT JOIN (FROM covered JOIN {AIRPORT_POSITIONS} ON iata_code = station_airport) there
      ON here.spot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY AIRPORT ORDER BY distance_km, station_airport) = 1"""

FLIGHT_WEATHER_SUMMARY = f"""
    SELECT UFID, AIRLINE_KOREAN, AIRPORT, FLIGHT_DATE, delay, actual_time,
           count(o.TM) AS observations, {format_columns(MODEL_MEASURES, "avg(@) AS @")},
           max(WS10_MAX) AS max_gust, min(L_VIS) AS min_vis
    FROM (SELECT *, scheduled_at + to_minutes(delay) AS actual_time,
                 scheduled_at + to_minutes(delay - unnest(range(31))) AS observed_at
          FROM {FLIGHTS} LEFT JOIN {MAIN_STATIONS} USING (AIRPORT) WHERE actual_time IS NOT NULL)
    LEFT JOIN {OBSERVATIONS} o USING (S, observed_at)
    GROUP BY ALL"""

FLIGHT_WEATHER_ASOF = f"""
    SELECT UFID, scheduled_at, f.S, observed_at,
           date_diff('minute', observed_at, scheduled_at) AS age_minutes, {format_columns(MODEL_MEASURES)}
    FROM (FROM {FLIGHTS} LEFT JOIN {MAIN_STATIONS} USING (AIRPORT) WHERE scheduled_at IS NOT NULL) f
    ASOF LEFT JOIN (FROM {OBSERVATIONS} WHERE TA + HM + PA + WS10 IS NOT NULL) o
      ON f.S = o.S AND scheduled_at >= observed_at"""

AIRLINE_CORR_PER_FLIGHT = f"""
    SELECT AIRLINE_KOREAN, count(*) AS flights,
           {format_columns(MODEL_MEASURES, correlation("f.@", "delay") + " AS @")}
    FROM ({FLIGHT_WEATHER_SUMMARY}) f
    WHERE observations > 0 AND AIRLINE_KOREAN <> 'nan' GROUP BY 1"""

WEATHER_LAG_CORRELATION = f"""
    SELECT AIRPORT, lag_minutes, count(*) AS pairs, {correlation("WS10", "delay")} AS wind_corr,
           {correlation("L_VIS", "delay")} AS visibility_corr
    FROM (SELECT *, unnest([0, 30, 60, 90, 120, 150, 180]) AS lag_minutes
          FROM {FLIGHTS} JOIN {MAIN_STATIONS} USING (AIRPORT)) f
    JOIN {OBSERVATIONS} o ON f.S = o.S AND observed_at = scheduled_at - to_minutes(lag_minutes)
    WHERE delay + WS10 + L_VIS IS NOT NULL GROUP BY 1, 2"""

DELAY_CATEGORY_WEATHER = f"""
    SELECT AIRLINE_KOREAN, DELAY_CATEGORY, count(*) AS pairs,
           count(*) / sum(count(*)) OVER (PARTITION BY AIRLINE_KOREAN) AS share,
           avg(WS10) / 10 AS mean_ws10, avg(HM) AS mean_hm, avg(PA) / 10 AS mean_pa,
           avg(TA) / 10 AS mean_ta
    FROM {pairs()} GROUP BY DELAY_CATEGORY, ROLLUP (AIRLINE_KOREAN)"""

_MID_RANK = """rank() OVER (PARTITION BY AIRLINE_KOREAN, measure, paired ORDER BY @)
    + count(*) OVER (PARTITION BY AIRLINE_KOREAN, measure, paired, @) / 2"""

AIRLINE_WEATHER_RANK_CORR = f"""
    SELECT AIRLINE_KOREAN, measure, count(*) FILTER (paired) AS pairs,
           {correlation("reading_rank", "DELAY_TIME_rank")} AS rho
    FROM (SELECT *, reading + DELAY_TIME IS NOT NULL AS paired,
                 {format_columns("reading DELAY_TIME", f"if(paired, {_MID_RANK}, NULL) AS @_rank")}
          FROM (SELECT AIRLINE_KOREAN, DELAY_TIME, {_unpivot_sql(MODEL_MEASURES)} FROM {pairs()}))
    GROUP BY 1, 2"""
