"""DuckDB SQL equivalents of the data quality jobs."""

from apron.plans.ingest.sql import POLL_KEY, RUN_RECORDS, weather_lines_sql
from apron.sql import (
    FLIGHT_FIELDS,
    HUBS,
    LANDING_HUBS,
    OBSERVATIONS,
    READ_AT,
    format_columns,
    normalize_gimpo,
    get_latest_attempts,
    latest,
    minutes,
    stamp,
)

_PLACES = "(SELECT unnest([ARRIVED_KOR, BOARDING_KOR]) AS place FROM flight_data)"

WEATHER_WINDOW_COVERAGE = f"""
    SELECT {POLL_KEY}, window_start, window_end,
           count(DISTINCT seen) FILTER (seen BETWEEN window_start AND window_end) AS minutes_seen,
           count(*) FILTER (seen NOT BETWEEN window_start AND window_end) AS outside_lines,
           count(line) - count(seen) AS bad_lines,
           date_diff('minute', max(seen) FILTER (seen BETWEEN window_start AND window_end),
                     window_end) AS lag_minutes
    FROM (SELECT DISTINCT {POLL_KEY}, date_trunc('minute', run_ts + INTERVAL 535 MINUTES) AS window_end,
                 window_end - INTERVAL 59 MINUTES AS window_start FROM weather_pages)
    LEFT JOIN (SELECT {POLL_KEY}, line,
                      if(len(fields) = 27 AND fields[1] = request_key,
                         {stamp("fields[2]")}, NULL) AS seen
               FROM {weather_lines_sql(get_latest_attempts("weather_pages", POLL_KEY))}) USING ({POLL_KEY})
    GROUP BY 1, 2, 3, 4"""

HUB_SPELLING_LOSS = f"""
    SELECT request_key, hub,
           count(*) FILTER (hub IN (BOARDING_KOR, ARRIVED_KOR)
               AND (BOARDING_KOR IN {LANDING_HUBS} OR ARRIVED_KOR IN {LANDING_HUBS})) AS two_lists,
           count(*) FILTER (hub IN (BOARDING_KOR, ARRIVED_KOR)) AS one_list,
           count(*) FILTER (hub IN (
               {format_columns("BOARDING_KOR ARRIVED_KOR", normalize_gimpo("nfc_normalize(trim(@, ' '))"))}
           )) AS repaired
    FROM (SELECT *, unnest({HUBS}) AS hub FROM {RUN_RECORDS}) GROUP BY ALL"""


def _rule_counts_sql(table: str, **rules: str) -> str:
    counts = {
        rule: f"count(*) FILTER ({predicate})" for rule, predicate in rules.items()
    }
    counts["repeated"] = (
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table}))"
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS total_rows,
                   {count} AS bad_rows FROM {table}""" for rule, count in counts.items()
    )


RAW_TABLE_QUALITY = " UNION ALL ".join(
    [
        _rule_counts_sql(
            "flight_data",
            no_id="coalesce(UFID, 'nan') = 'nan'",
            no_airline="coalesce(AIRLINE_KOREAN, 'nan') = 'nan'",
            no_date="FLIGHT_DATE IS NULL",
            bad_clock=f"{minutes('STD')} + {minutes('ETD')} IS NULL",
            zero_clock="0 IN (STD, ETD)",
        ),
        _rule_counts_sql(
            "weather_infor",
            bad_time=f"{stamp('TM')} IS NULL",
            no_measure="TA + HM + PA + WS10 IS NULL",
            unknown_station="(S IN (SELECT c.S FROM weather_airport_conn c)) IS NOT TRUE",
        ),
        _rule_counts_sql(
            "parking_data",
            no_lot="airportKor IS NULL OR parkingAirportCodeName IS NULL",
            bad_time=f"{READ_AT} IS NULL",
            bad_count="(parkingOccupiedSpace >= 0 AND parkingTotalSpace > 0) IS NOT TRUE",
            over_capacity="parkingOccupiedSpace > parkingTotalSpace AND parkingTotalSpace > 0",
        ),
    ]
)

DIMENSION_MATCH_AUDIT = " UNION ALL ".join(
    f"""SELECT '{lookup_name}' AS lookup, sought::VARCHAR AS lookup_value, matches, uses
        FROM (SELECT *, (SELECT count(*) FROM {lookup_table} WHERE {lookup_key} = sought) AS matches
              FROM (SELECT {source_key} AS sought, count(*) AS uses FROM {source_table} GROUP BY 1))
        WHERE sought IS NOT NULL AND matches <> 1"""
    for lookup_name, source_table, source_key, lookup_table, lookup_key in (
        ("place", _PLACES, "place", "airport_codes", "cityKor"),
        (
            "coordinates",
            "airport_codes",
            "cityCode",
            "airport_coordinates",
            "iata_code",
        ),
        ("station", "flight_data", "AIRPORT", "weather_airport_conn", "AIRPORT_CODE"),
        ("airport", "weather_infor", "S", "weather_airport_conn", "S"),
    )
)

AIRPORT_NAME_REPAIR = f"""
    SELECT place, uses, coalesce(rule, 'none') AS rule, count(DISTINCT cityCode) AS candidates,
           min(cityCode) AS cityCode, min([cityCode, cityKor])[2] AS cityKor
    FROM (SELECT place, count(*) AS uses FROM {_PLACES} ANTI JOIN airport_codes ON place = cityKor
          WHERE place IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT *, 'cleaned' AS rule, nfc_normalize(trim(cityKor, ' ')) AS name
               FROM airport_codes
               UNION ALL
               SELECT *, 'suffix', split_part(nfc_normalize(trim(cityKor, ' ')), '/', -1)
               FROM airport_codes WHERE contains(cityKor, '/')) entry
      ON name = nfc_normalize(trim(place, ' ')) AND cityCode IS NOT NULL
    GROUP BY place, uses, entry.rule
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY entry.rule) = 1"""

RAW_WEATHER_COMPACTION = f"""
    SELECT o.* EXCLUDE (observed_at), observed_at::DATE AS obs_date, versions
    FROM {OBSERVATIONS} o
    JOIN (SELECT S, TM, count(*) AS versions FROM weather_infor GROUP BY ALL) USING (S, TM)"""

FLIGHT_STATUS_HISTORY = f"""
    SELECT UFID, (row_number() OVER loads)::INT AS version, loaded_at AS valid_from,
           lead(loaded_at) OVER loads AS valid_to, STD, ETD, RMK_KOR
    FROM (FROM {latest("flight_data", "UFID, loaded_at", FLIGHT_FIELDS)} WHERE UFID IS NOT NULL
          WINDOW earlier AS (PARTITION BY UFID ORDER BY loaded_at)
          QUALIFY row_number() OVER earlier = 1 OR list_bool_or(
              [{format_columns("STD ETD RMK_KOR", "@ IS DISTINCT FROM lag(@) OVER earlier")}]))
    WINDOW loads AS (PARTITION BY UFID ORDER BY loaded_at)"""
