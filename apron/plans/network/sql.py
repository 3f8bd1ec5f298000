"""DuckDB reference queries for the expected output of the network jobs."""

from apron.plans.ingest.sql import DOMESTIC_SERVICES
from apron.sql import (
    FLIGHTS,
    HUBS,
    AIRPORT_POSITIONS,
    clock,
    day,
    distance_km,
    normalize_gimpo,
    minutes,
)

_ROUTE_EDGES = """(
    SELECT AIRLINE_KOREAN, BOARDING_KOR AS src, ARRIVED_KOR AS dst FROM flight_data
    WHERE src <> dst AND src <> 'nan' AND dst <> 'nan')"""

ROUTE_SUMMARY = f"""
    WITH places AS (
        SELECT cityKor, max(spot) AS spot
        FROM airport_codes JOIN {AIRPORT_POSITIONS} ON cityCode = iata_code GROUP BY 1)
    SELECT BOARDING_KOR, ARRIVED_KOR, count(*) AS flights,
           count(DISTINCT nullif(AIRLINE_KOREAN, 'nan')) AS airlines, avg(delay) AS mean_delay,
           max({distance_km("b.spot", "a.spot")}) AS distance_km
    FROM {FLIGHTS}
    LEFT JOIN places b ON b.cityKor = BOARDING_KOR LEFT JOIN places a ON a.cityKor = ARRIVED_KOR
    WHERE IO = 'O' AND BOARDING_KOR IS NOT NULL AND ARRIVED_KOR IS NOT NULL GROUP BY 1, 2"""

BUSIEST_ROUTES = """
    SELECT BOARDING_KOR, ARRIVED_KOR, count(*) AS row_estimate,
           (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM flight_data WHERE BOARDING_KOR IS NOT NULL AND ARRIVED_KOR IS NOT NULL GROUP BY 1, 2
    QUALIFY row_estimate * 500 >= total_rows"""

HUB_ROUTE_HOPS = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT src, dst FROM {_ROUTE_EDGES}),
    walks AS (
        SELECT hub, hub AS place, 0 AS legs FROM (SELECT unnest({HUBS}) AS hub)
        UNION
        SELECT hub, dst, legs + 1 FROM walks JOIN links ON src = place
        WHERE legs < (SELECT count(DISTINCT dst) FROM links)),
    fewest AS (SELECT hub, place, min(legs) AS legs FROM walks GROUP BY ALL)
    SELECT here.*, min(src) AS previous_place
    FROM fewest here JOIN links ON dst = here.place
    JOIN fewest there ON there.hub = here.hub AND there.place = src AND there.legs = here.legs - 1
    GROUP BY ALL"""

AIRLINE_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT AIRLINE_KOREAN, unnest([src, dst]) AS here, unnest([dst, src]) AS there
        FROM {_ROUTE_EDGES} WHERE AIRLINE_KOREAN <> 'nan'),
    reach AS (
        SELECT AIRLINE_KOREAN, here AS place, here FROM links
        UNION
        SELECT AIRLINE_KOREAN, place, there FROM reach JOIN links USING (AIRLINE_KOREAN, here))
    SELECT AIRLINE_KOREAN, place, min(here) AS component, count(DISTINCT here) AS component_size
    FROM reach GROUP BY ALL"""

TIMETABLE_EARLIEST_ARRIVAL = f"""
    WITH RECURSIVE services AS (
        SELECT DISTINCT {day("request_key")} AS service_date, {normalize_gimpo("startcity")} AS src,
               {normalize_gimpo("arrivalcity")} AS dst, {clock("domesticStartTime")} AS leaves,
               {clock("domesticArrivalTime")} AS arrives
        FROM {DOMESTIC_SERVICES}
        WHERE leaves < arrives AND service_date IS NOT NULL AND dst IS NOT NULL),
    journeys AS (
        SELECT service_date, src AS hub, dst AS place, arrives AS arrival_clock, 1 AS legs
        FROM services WHERE list_contains({HUBS}, src)
        UNION
        SELECT service_date, hub, dst, arrives, legs + 1
        FROM journeys JOIN services USING (service_date)
        WHERE src = place AND {minutes("leaves")} >= {minutes("arrival_clock")} + 45)
    FROM journeys WHERE place <> hub
    QUALIFY row_number() OVER (
        PARTITION BY service_date, hub, place ORDER BY arrival_clock, legs) = 1"""
