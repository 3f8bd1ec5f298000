"""DuckDB SQL equivalents of the parking jobs."""

from apron.sql import (
    CONGESTION_DEGREE,
    FLIGHTS,
    CONGESTION_LABEL,
    LOT_KEY,
    PARKING_READINGS,
    correlation,
    latest,
)

_BUCKETED_READINGS = f"(SELECT *, time_bucket(INTERVAL 5 MINUTES, read_at) AS slot_start FROM {PARKING_READINGS})"

PARKING_SLOT_TOTALS = f"""
    SELECT * EXCLUDE (pct), {CONGESTION_DEGREE} AS degree, {CONGESTION_LABEL} AS label
    FROM (SELECT airportKor, slot_start,
                 strftime(slot_start + INTERVAL 5 MINUTES, '%Y%m%d%H%M') AS stage_key,
                 count(*) AS lots, sum(cars)::BIGINT AS occupied, sum(spaces)::BIGINT AS total,
                 occupied / total * 100 AS pct
          FROM {latest(_BUCKETED_READINGS, f"{LOT_KEY}, slot_start", "read_at")} GROUP BY 1, 2)"""

PARKING_WEEKLY_PROFILE = f"""
    SELECT {LOT_KEY}, isodow(read_at)::INT AS weekday, hour(read_at)::INT AS hour_of_day,
           count(*) AS readings, avg(cars / spaces) AS mean_occupancy,
           max(cars / spaces) AS max_occupancy,
           count(*) FILTER (parkingCongestion = '만차') / count(*) AS full_share
    FROM {PARKING_READINGS} GROUP BY ALL"""

PARKING_DAILY_USAGE = f"""
    WITH held AS (
        SELECT *, least(lead(read_at) OVER lot, read_at + INTERVAL 15 MINUTES) AS held_until,
               if(read_at <= lag(read_at) OVER lot + INTERVAL 15 MINUTES,
                  cars - lag(cars) OVER lot, 0) AS rise
        FROM {PARKING_READINGS} WINDOW lot AS (PARTITION BY {LOT_KEY} ORDER BY read_at)),
    parts AS (
        SELECT *, date_diff('second', greatest(read_at, usage_date::TIMESTAMP),
                            least(held_until, (usage_date + 1)::TIMESTAMP)) AS held_seconds
        FROM (SELECT *, read_at::DATE + unnest([0, 1]) AS usage_date FROM held))
    SELECT {LOT_KEY}, usage_date, sum(held_seconds)::BIGINT AS covered_seconds,
           sum(if(parkingCongestion = '만차', held_seconds, 0))::BIGINT AS full_seconds,
           sum(held_seconds * cars / spaces) / sum(held_seconds) AS mean_occupancy,
           sum(if(usage_date = read_at::DATE AND rise > 0, rise, 0))::BIGINT AS cars_in,
           sum(if(usage_date = read_at::DATE AND rise < 0, -rise, 0))::BIGINT AS cars_out
    FROM parts WHERE held_seconds > 0 GROUP BY ALL"""

PARKING_VS_DEPARTURES = f"""
    WITH occupancies AS (
        SELECT airportKor, date_trunc('hour', read_at) AS hour_start,
               sum(cars) / sum(spaces) AS occupancy
        FROM {PARKING_READINGS} GROUP BY ALL)
    SELECT airportKor, lead_hours, count(*) AS hours,
           {correlation("occupancy", "departures")} AS correlation
    FROM (SELECT o.*, count(UFID) AS departures
          FROM (SELECT *, unnest([0, 1, 2, 3]) AS lead_hours FROM occupancies) o
          LEFT JOIN (FROM {FLIGHTS} WHERE IO = 'O') ON right(BOARDING_KOR, 2) = left(airportKor, 2)
           AND date_trunc('hour', scheduled_at) = hour_start + to_hours(lead_hours)
          GROUP BY ALL)
    GROUP BY 1, 2"""
