"""DuckDB reference queries for the expected output of the operations reports."""

from apron.plans.ingest.sql import DOMESTIC_SERVICES, INTERNATIONAL_SERVICES
from apron.sql import DELAY, FLIGHTS, ROLLOVER_DELAY, SLACK, clock, day, normalize_gimpo

AIRLINE_PUNCTUALITY = f"""
    SELECT AIRPORT, AIRLINE_KOREAN, count(*) AS flights,
           count(*) FILTER (RMK_KOR = '결항') AS cancelled, count(delay) AS measured,
           avg(delay) AS mean_delay, median(delay) AS median_delay,
           avg((delay >= 30)::INT) AS long_share,
           if(measured > 0, rank() OVER (PARTITION BY AIRPORT ORDER BY long_share NULLS LAST),
              NULL)::INT AS punctuality_rank
    FROM {FLIGHTS} WHERE AIRPORT IS NOT NULL AND AIRLINE_KOREAN <> 'nan' GROUP BY 1, 2"""

DELAY_BAND_CUBE = f"""
    SELECT grouping(AIRPORT, FLIGHT_DATE, IO, LINE)::INT AS rolled_up,
           AIRPORT, FLIGHT_DATE, IO, LINE, count(*) AS flights,
           count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay BETWEEN 0 AND 10) AS late_0_10,
           count(*) FILTER (delay BETWEEN 11 AND 20) AS late_10_20,
           count(*) FILTER (delay BETWEEN 21 AND 30) AS late_20_30,
           count(*) FILTER (delay > 30) AS late_over_30,
           count(*) FILTER (delay IS NULL) AS unmeasured, avg(delay) AS mean_delay
    FROM {FLIGHTS} GROUP BY CUBE (AIRPORT, FLIGHT_DATE, IO, LINE) HAVING count(*) > 0"""

AIRPORT_DELAY_TREND = f"""
    WITH days AS (
        SELECT AIRPORT, FLIGHT_DATE, count(*) AS flights, avg(delay) AS mean_delay FROM {FLIGHTS}
        WHERE delay IS NOT NULL GROUP BY ALL)
    SELECT d.*, max(w.mean_delay) FILTER (w.FLIGHT_DATE = d.FLIGHT_DATE - 1) AS previous_mean,
           sum(w.flights)::BIGINT AS week_flights,
           sum(w.flights * w.mean_delay) / sum(w.flights) AS week_mean
    FROM days d JOIN days w
      ON w.AIRPORT = d.AIRPORT AND w.FLIGHT_DATE BETWEEN d.FLIGHT_DATE - 6 AND d.FLIGHT_DATE
    GROUP BY ALL"""

DELAY_DEFINITION_COMPARE = f"""
    SELECT target_airport, definition, count(delay) AS measured, avg(delay) AS mean_delay,
           count(*) FILTER (delay >= 30) AS long_delays,
           count(*) FILTER (delay >= 30 AND truth < 30) AS false_long,
           count(*) FILTER (delay < 30 AND truth >= 30) AS missed_long
    FROM (SELECT target_airport, {ROLLOVER_DELAY} AS truth,
                 unnest(['slack', 'minutes', 'packed', 'rollover']) AS definition,
                 unnest([-{SLACK}, {DELAY}, ETD - STD, {ROLLOVER_DELAY}]) AS delay
          FROM flight_data)
    GROUP BY ALL"""

AIRPORT_PEAK_HOUR = f"""
    SELECT AIRPORT, peak_start::DATE AS FLIGHT_DATE, peak_start, count(*) AS movements,
           count(*) FILTER (IO = 'O') AS departures, avg(delay) AS mean_delay
    FROM (SELECT DISTINCT AIRPORT, scheduled_at AS peak_start FROM {FLIGHTS})
    JOIN {FLIGHTS} USING (AIRPORT)
    WHERE scheduled_at >= peak_start AND scheduled_at < peak_start + INTERVAL 60 MINUTES
    GROUP BY AIRPORT, peak_start
    QUALIFY row_number() OVER (
        PARTITION BY AIRPORT, peak_start::DATE ORDER BY movements DESC, peak_start) = 1"""

DEPARTURE_BACKLOG = f"""
    SELECT AIRPORT, scheduled_at + to_minutes(waited) AS checked_at, count(*) AS overdue,
           max(waited) AS longest_wait
    FROM (SELECT *, unnest(range(delay)) AS waited FROM {FLIGHTS} WHERE IO = 'O')
    WHERE AIRPORT IS NOT NULL AND minute(checked_at) % 15 = 0 GROUP BY ALL"""

MISSED_CONNECTIONS = f"""
    WITH timed AS (FROM {FLIGHTS} WHERE delay IS NOT NULL AND AIRLINE_KOREAN <> 'nan')
    SELECT AIRPORT, a.FLIGHT_DATE, count(*) AS connections,
           count(*) FILTER (date_diff('minute', a.scheduled_at, d.scheduled_at)
                            + d.delay - a.delay < 45) AS missed
    FROM timed a JOIN timed d USING (AIRPORT, AIRLINE_KOREAN)
    WHERE a.IO = 'I' AND d.IO = 'O' AND d.scheduled_at
          BETWEEN a.scheduled_at + INTERVAL 45 MINUTES AND a.scheduled_at + INTERVAL 180 MINUTES
    GROUP BY ALL"""

TIMETABLE_CHANGES = f"""
    WITH listed AS (
        SELECT {day("request_key")} AS service_date, internationalNum, internationalIoType,
               min(internationalTime) AS listed_time
        FROM {INTERNATIONAL_SERVICES}
        WHERE service_date IS NOT NULL AND {clock("internationalTime")} IS NOT NULL
          AND internationalNum IS NOT NULL AND internationalIoType IS NOT NULL
        GROUP BY ALL)
    SELECT service_date, internationalNum, internationalIoType,
           CASE WHEN o.listed_time IS NULL THEN 'added' WHEN n.listed_time IS NULL THEN 'dropped'
                ELSE 'retimed' END AS change,
           o.listed_time AS old_time, n.listed_time AS new_time
    FROM listed n FULL JOIN (SELECT * REPLACE (service_date + 1 AS service_date) FROM listed) o
         USING (service_date, internationalNum, internationalIoType)
    WHERE old_time IS DISTINCT FROM new_time
      AND service_date IN (SELECT l.service_date FROM listed l)
      AND service_date - 1 IN (SELECT l.service_date FROM listed l)"""

TIMETABLE_VS_FLOWN = f"""
    WITH plans AS (
        SELECT DISTINCT {day("request_key")} AS service_date, airlineKorean,
               {normalize_gimpo("startcity")} AS origin, {normalize_gimpo("arrivalcity")} AS destination,
               {clock("domesticStartTime")} AS leaves
        FROM {DOMESTIC_SERVICES}),
    fates AS (
        SELECT p.*, count(UFID) AS matches, count(*) FILTER (RMK_KOR = '결항') AS called_off
        FROM (FROM plans WHERE COLUMNS(*) IS NOT NULL) p LEFT JOIN (FROM {FLIGHTS} WHERE IO = 'O')
          ON FLIGHT_DATE = service_date AND AIRLINE_KOREAN = airlineKorean AND STD = leaves
         AND {normalize_gimpo("BOARDING_KOR")} = origin AND {normalize_gimpo("ARRIVED_KOR")} = destination
        GROUP BY ALL)
    SELECT service_date, airlineKorean, count(*) AS planned,
           count(*) FILTER (matches > called_off) AS flown,
           count(*) FILTER (matches > 0 AND matches = called_off) AS cancelled,
           count(*) FILTER (matches = 0) AS unreported
    FROM fates GROUP BY ALL"""


def _leg_reports_sql(direction: str, origin_slice: str, destination_slice: str) -> str:
    return f"""(
    SELECT *, UFID[:8] AS leg_day, UFID[{origin_slice}] AS origin, UFID[{destination_slice}] AS destination,
           UFID[15:] AS flight_no
    FROM {FLIGHTS} WHERE IO = '{direction}' AND length(UFID) > 14)"""


FLIGHT_LEGS = f"""
    SELECT leg_day, origin, destination, flight_no,
           if(o.UFID IS NULL, i.AIRLINE_KOREAN, o.AIRLINE_KOREAN) AS AIRLINE_KOREAN,
           o.scheduled_at AS scheduled_out, i.scheduled_at AS scheduled_in,
           o.delay AS departure_delay, i.delay AS arrival_delay,
           date_diff('minute', o.scheduled_at, i.scheduled_at) AS planned_minutes,
           o.delay - i.delay AS recovered_minutes
    FROM {_leg_reports_sql("O", "9:11", "12:14")} o FULL JOIN {_leg_reports_sql("I", "12:14", "9:11")} i
    USING (leg_day, origin, destination, flight_no)"""
