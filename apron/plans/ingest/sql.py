"""DuckDB SQL equivalents of the ingest jobs' outputs."""

from apron.plans.analytics.sql import correlations_sql, pairs
from apron.sql import (
    CONGESTION_DEGREE,
    FLIGHT_FIELDS,
    HUBS,
    CONGESTION_LABEL,
    LANDING_HUBS,
    MEASURES,
    PARKING_FIELDS,
    PARKING_NUMERIC_FIELDS,
    SLACK,
    TIMED_WEATHER,
    WEATHER_FIELDS,
    select_by_position,
    day,
    parse_decimal,
    format_columns,
    parse_integer,
    get_latest_attempts,
    stamp,
)

CODE_FIELDS = "cityCode cityEng cityKor"
DOMESTIC_FIELDS = (
    "airlineKorean arrivalcity domesticArrivalTime domesticEddate domesticStartTime "
    "domesticStdate startcity"
)
INTERNATIONAL_FIELDS = (
    "airlineKorean airport city internationalStdatel internationalIoType internationalEddatel "
    "internationalTime internationalNum"
)

POLL_KEY = "request_key, run_ts"
# DuckDB has no XML parser, so this only detects truncated or concatenated responses.
IS_WELL_FORMED = "(instr(payload, '</response>') = greatest(length(payload) - 10, 1))"
_JSON = "if(json_valid(payload), payload, NULL)"
_RECORD_COUNT = f"if(json_type({_JSON}, '$.data') = 'ARRAY', json_array_length({_JSON}, '$.data'), NULL)"


def json_records_sql(pages: str) -> str:
    """Explode JSON pages into one row per flight record, keeping the page metadata."""
    return f"""(
    SELECT *, {format_columns(FLIGHT_FIELDS, "json_extract_string(record, '$.@') AS @")}
    FROM (SELECT * EXCLUDE (payload), unnest(json_extract({_JSON}, '$.data[*]')) AS record
          FROM {pages}))"""


def typed_flights_sql(records: str) -> str:
    """Select the eleven flight columns and cast them to their target types."""
    return f"""(
    SELECT * REPLACE ({day("FLIGHT_DATE")} AS FLIGHT_DATE,
                      {format_columns("STD ETD", f"coalesce(trunc({parse_decimal('@')}), 0)::BIGINT AS @")})
    FROM (SELECT {format_columns(FLIGHT_FIELDS, "nullif(@, '') AS @")} FROM {records}))"""


def fan_out_by_hub_sql(flights: str) -> str:
    """Emit one row per flight for each hub that is its origin or destination."""
    return f"""(
    FROM (SELECT *, unnest({HUBS}) AS target_airport FROM {flights})
    WHERE target_airport IN (BOARDING_KOR, ARRIVED_KOR))"""


def weather_lines_sql(pages: str) -> str:
    """Split pages into data lines with page metadata, ``line_no`` and a ``fields`` list."""
    return rf"""(
    SELECT *, regexp_extract_all(line, '\S+') AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT * EXCLUDE (payload), regexp_split_to_array(
                    regexp_replace(payload, '^\s+|\s+$', '', 'g'), '\r?\n')[4:-2] AS lines
                FROM {pages})))"""


def weather_records_sql(pages: str) -> str:
    """Parse data lines with exactly 27 fields into columns, keeping the page metadata."""
    return f"""(
    SELECT *, {select_by_position(WEATHER_FIELDS)} FROM {weather_lines_sql(pages)} WHERE len(fields) = 27)"""


def typed_weather_sql(records: str) -> str:
    """Filter weather records to known stations and cast them to their target types."""
    return f"""
    SELECT try_cast(r.S AS BIGINT) AS S, TM, {format_columns(MEASURES, parse_decimal("@") + " AS @")}
    FROM {records} r
    WHERE r.S IN ('110', '113', '182') OR r.S IN (SELECT S::VARCHAR FROM weather_airport_conn)"""


def decoded(expr: str) -> str:
    """Decode the XML entities in a SQL string expression, converting empty strings to null."""
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("amp", "&"),
    ):
        expr = f"replace({expr}, '&{entity};', '{character}')"
    return f"nullif({expr}, '')"


def xml_items_sql(pages: str, fields: str) -> str:
    """Explode XML pages into one row per item with page metadata, ``item_no`` and ``fields``."""
    field_expr = decoded("regexp_extract_all(flat, '<@>([^<]*)</@>|<@ ?/>', 1)[-1]")
    return rf"""(
    SELECT *, {format_columns(fields, field_expr + " AS @")}
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item_no, regexp_replace(
                     unnest(items), '<\w+>(<\w+>[^<]*</\w+>|<\w+ ?/>)+</\w+>', '', 'g') AS flat
          FROM (SELECT * EXCLUDE (payload),
                       regexp_extract_all(payload, '(?s)<item>(.*?)</item>|<item ?/>', 1) AS items
                FROM {pages} WHERE {IS_WELL_FORMED})))"""


def _expected_counts_sql(pages: str) -> str:
    total_count, page_size = (
        rf"try_cast(regexp_extract(payload, '<{tag}>(\d+)<', 1) AS BIGINT)"
        for tag in ("totalCount", "numOfRows")
    )
    return f"""(
    SELECT request_id, {total_count} AS total_count,
           greatest(ceil(total_count / {page_size}), 1)::BIGINT AS expected_pages
    FROM {get_latest_attempts(pages)}
    WHERE page_no = 1 AND {IS_WELL_FORMED} AND {total_count} >= 0 AND {page_size} > 0)"""


def _pages_in_range_sql(pages: str) -> str:
    return f"""(
    FROM {get_latest_attempts(pages)} JOIN {_expected_counts_sql(pages)} USING (request_id)
    WHERE page_no BETWEEN 1 AND expected_pages)"""


def parking_from_reported_sql(pages: str) -> str:
    """Parse the ``reported`` feed into one row per parking lot, keeping the page metadata."""
    fields = PARKING_FIELDS.replace("datetm", "sysGetdate sysGettime")
    successful_pages = f"(FROM {pages} WHERE feed = 'reported' AND http_status < 400)"
    return rf"""(
    SELECT * REPLACE (if(pct > 100, 100, pct) AS parkingCongestionDegree,
                      {format_columns("parkingOccupiedSpace parkingTotalSpace", parse_integer("@") + " AS @")}),
           if(regexp_full_match(sysGetdate, '\d\d\d\d-\d\d-\d\d')
              AND regexp_full_match(sysGettime, '\d\d:\d\d:\d\d'),
              regexp_replace(sysGetdate || sysGettime, '\D', '', 'g'), NULL)::BIGINT AS datetm
    FROM (SELECT *, try_cast(regexp_extract(parkingCongestionDegree, '^\d+') AS BIGINT) AS pct
          FROM {xml_items_sql(successful_pages, fields)}))"""


def parking_from_counts_sql(pages: str) -> str:
    """Parse the ``counts`` feed into one row per parking lot, keeping the page metadata."""
    successful_pages = f"(FROM {pages} WHERE feed = 'counts' AND http_status < 400)"
    return rf"""(
    SELECT * REPLACE (try_cast(regexp_extract(datetm, '^\d{{14}}') AS BIGINT) AS datetm),
           '인천국제공항' AS airportKor, floor AS parkingAirportCodeName,
           {parse_integer("parking")} AS parkingOccupiedSpace,
           {parse_integer("parkingarea")} AS parkingTotalSpace,
           parkingOccupiedSpace / nullif(parkingTotalSpace, 0) * 100 AS pct,
           {CONGESTION_LABEL} AS parkingCongestion, {CONGESTION_DEGREE} AS parkingCongestionDegree
    FROM {xml_items_sql(successful_pages, "floor parking parkingarea datetm")})"""


def landed_lines_sql(files: str) -> str:
    """Split CSV files into records with ``path``, ``folder_date`` and a ``fields`` list."""
    return rf"""(
    SELECT path, folder_date, list_transform(
               regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM (SELECT path, folder_date, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS text
          FROM {files})
    WHERE text <> '')"""


def landed_files_sql(dataset: str) -> str:
    """Select a dataset's fully written landing files (those ending in ``.csv``)."""
    return (
        f"(FROM landing_files WHERE dataset = '{dataset}' AND ends_with(path, '.csv'))"
    )


def landed_records_sql(dataset: str, fields: str, skipped: int = 0) -> str:
    """Select ``path``, ``folder_date`` and ``fields`` from records with a valid field count."""
    return f"""(
    SELECT path, folder_date, {select_by_position(fields, skipped + 1)}
    FROM {landed_lines_sql(landed_files_sql(dataset))}
    WHERE len(fields) = {skipped + len(fields.split())})"""


_RUN_STOP_PAGES = f"""(
    SELECT request_id, min(page_no)::INT AS stop_page,
           arg_min(CASE WHEN page_id IS NULL THEN 'missing' WHEN {_RECORD_COUNT} = 0 THEN 'empty'
                        ELSE 'error' END, page_no) AS stop_reason
    FROM (SELECT request_id, unnest(range(1, max(page_no) + 2)) AS page_no
          FROM flight_status_pages GROUP BY 1)
    LEFT JOIN {get_latest_attempts("flight_status_pages")} USING (request_id, page_no)
    WHERE coalesce({_RECORD_COUNT}, 0) = 0 GROUP BY 1)"""

RUN_RECORDS = json_records_sql(f"""(
    FROM {get_latest_attempts("flight_status_pages")} JOIN {_RUN_STOP_PAGES} USING (request_id)
    WHERE page_no < stop_page)""")

FEED_FLIGHTS = fan_out_by_hub_sql(typed_flights_sql(json_records_sql(f"""(
    FROM flight_status_pages WHERE {_RECORD_COUNT} IS NOT NULL
    QUALIFY page_id = min(page_id) OVER (PARTITION BY request_id, page_no))""")))

FEED_WEATHER = typed_weather_sql(f"""(
    FROM {weather_records_sql("weather_pages")} WHERE {stamp("TM")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY S, TM ORDER BY page_id, line_no) = 1)""")

DOMESTIC_SERVICES = xml_items_sql(
    _pages_in_range_sql("(FROM timetable_pages WHERE feed = 'domestic')"),
    DOMESTIC_FIELDS,
)
INTERNATIONAL_SERVICES = xml_items_sql(
    _pages_in_range_sql("(FROM timetable_pages WHERE feed = 'international')"),
    INTERNATIONAL_FIELDS,
)
_DOMESTIC_AT_HUBS = f"{DOMESTIC_SERVICES} WHERE startcity IN {LANDING_HUBS} OR arrivalcity IN {LANDING_HUBS}"
_INTERNATIONAL_AT_HUBS = f"{INTERNATIONAL_SERVICES} WHERE airport IN {LANDING_HUBS} OR city IN {LANDING_HUBS}"
_DIRECTORY = xml_items_sql(_pages_in_range_sql("airport_code_pages"), CODE_FIELDS)
_LANDED_PARKING = f"""(
    SELECT * REPLACE ({format_columns(PARKING_NUMERIC_FIELDS, parse_integer("@") + " AS @")})
    FROM {landed_records_sql("parking", PARKING_FIELDS)})"""
_SNAPSHOT_COLUMNS = (
    "request_key, strftime(run_ts + INTERVAL 9 HOURS, '%Y%m%d%H%M') AS snapshot"
)

FLIGHT_STATUS_LANDING = f"""
    SELECT run_ts::DATE AS run_date, {format_columns(FLIGHT_FIELDS, "coalesce(@, '') AS @")}
    FROM {RUN_RECORDS} WHERE BOARDING_KOR IN {LANDING_HUBS} OR ARRIVED_KOR IN {LANDING_HUBS}"""

FLIGHT_RAW_LOAD = f"""
    SELECT {format_columns(FLIGHT_FIELDS)}, NULL::DOUBLE AS DELAY_TIME, target_airport
    FROM {fan_out_by_hub_sql(typed_flights_sql(landed_records_sql("flight_data", FLIGHT_FIELDS)))}"""

_BACKFILL_RECORDS = f"""(
    FROM {RUN_RECORDS} WHERE {day("request_key")} IS NOT NULL
     AND {day("request_key")} NOT IN (
         SELECT d.FLIGHT_DATE FROM flight_data d WHERE d.FLIGHT_DATE IS NOT NULL))"""

FLIGHT_CATCH_UP = f"""
    SELECT FLIGHT_DATE, target_airport, count(loaded_at) AS rows_before,
           count(*) - count(loaded_at) AS rows_added, count(DISTINCT UFID) AS flights
    FROM (FROM flight_data UNION ALL BY NAME FROM {fan_out_by_hub_sql(typed_flights_sql(_BACKFILL_RECORDS))})
    GROUP BY ALL"""

WEATHER_HOURLY_LANDING = f"""
    SELECT strftime(run_ts + INTERVAL 9 HOURS, '%Y%m%d%H') AS run_hour, {format_columns(WEATHER_FIELDS)}
    FROM {weather_records_sql(get_latest_attempts("weather_pages", POLL_KEY))}"""

WEATHER_DAILY_LOAD = typed_weather_sql(
    landed_records_sql("weather", WEATHER_FIELDS, skipped=2)
)

AIRPORT_DIRECTORY = f"SELECT run_ts, {format_columns(CODE_FIELDS)} FROM {_DIRECTORY}"

AIRPORT_CODES_LANDING = (
    f"SELECT run_ts::DATE AS run_date, {format_columns(CODE_FIELDS)} FROM {_DIRECTORY}"
)

AIRPORT_CODES_REFRESH = f"""
    SELECT {format_columns(CODE_FIELDS)} FROM {landed_records_sql("airport_codes", CODE_FIELDS)}
    WHERE folder_date = (SELECT max(folder_date) FROM {landed_files_sql("airport_codes")})
    UNION ALL FROM airport_codes WHERE NOT EXISTS {landed_files_sql("airport_codes")}"""

DOMESTIC_TIMETABLE_LANDING = f"""
    SELECT run_ts::DATE AS run_date, {format_columns(DOMESTIC_FIELDS)} FROM {_DOMESTIC_AT_HUBS}"""

INTERNATIONAL_TIMETABLE_LANDING = f"""
    SELECT run_ts::DATE AS run_date, {format_columns(INTERNATIONAL_FIELDS)} FROM {_INTERNATIONAL_AT_HUBS}"""

HUB_TIMETABLE = f"""
    SELECT feed, {day("request_key")} AS service_date, {format_columns(DOMESTIC_FIELDS)}
    FROM {_DOMESTIC_AT_HUBS}
    UNION ALL BY NAME
    SELECT feed, {day("request_key")} AS service_date, {format_columns(INTERNATIONAL_FIELDS)}
    FROM {_INTERNATIONAL_AT_HUBS}"""

PARKING_REPORTED_LANDING = f"""
    SELECT {_SNAPSHOT_COLUMNS}, {format_columns(PARKING_FIELDS)}
    FROM {parking_from_reported_sql(get_latest_attempts("parking_pages", f"feed, {POLL_KEY}"))}"""

PARKING_COUNTS_LANDING = f"""
    SELECT {_SNAPSHOT_COLUMNS}, {format_columns(PARKING_FIELDS)}
    FROM {parking_from_counts_sql(get_latest_attempts("parking_pages", f"feed, {POLL_KEY}"))}"""

PARKING_RAW_LOAD = f"""
    SELECT split_part(split_part(path, '/', -1), '_', 1) AS site, {format_columns(PARKING_FIELDS)}
    FROM {_LANDED_PARKING}"""

FIRST_SNAPSHOT_PER_HOUR = f"""
    SELECT path, snapshot_hour, {format_columns(PARKING_FIELDS)}
    FROM (SELECT path, date_trunc('hour', {stamp("path[-16:-5]")}) AS snapshot_hour
          FROM {landed_files_sql("parking")} WHERE path[-17] = '_' AND snapshot_hour IS NOT NULL
          QUALIFY path = min(path) OVER (PARTITION BY path[:-17], snapshot_hour))
    JOIN {_LANDED_PARKING} USING (path)"""

FEEDS_TO_AIRLINE_CORR = correlations_sql(pairs(FEED_FLIGHTS, f"({FEED_WEATHER})"))

FETCH_REQUESTS = f"""
    WITH responses AS (
        SELECT *, row_number() OVER (PARTITION BY source, {POLL_KEY} ORDER BY page_id) AS attempts
        FROM (SELECT 'parking' AS source, * FROM parking_pages
              UNION ALL BY NAME SELECT 'weather' AS source, * FROM weather_pages))
    SELECT source, {POLL_KEY}, attempts::INT AS attempts,
           coalesce(http_status < 400, false) AS succeeded, page_id, http_status,
           length(payload) AS payload_chars
    FROM (SELECT source, {POLL_KEY}, if(http_status < 400, 1, 2) AS attempts
          FROM responses r WHERE r.attempts = 1)
    LEFT JOIN responses USING (source, {POLL_KEY}, attempts)"""


def _run_completeness_sql(source: str, pages: str) -> str:
    return f"""
    SELECT '{source}' AS source, request_id, total_count, expected_pages,
           coalesce(len(good), 0) AS good_pages,
           list_min(list_filter(range(1, coalesce(expected_pages, 1) + 1),
                                lambda n: NOT list_contains(coalesce(good, []), n)))
               AS first_bad_page,
           coalesce(items, 0)::BIGINT AS item_count,
           coalesce(first_bad_page IS NULL AND item_count = total_count, false) AS complete
    FROM (SELECT DISTINCT request_id FROM {pages})
    LEFT JOIN {_expected_counts_sql(pages)} USING (request_id)
    LEFT JOIN (SELECT request_id, list(page_no) AS good,
                      sum(len(regexp_extract_all(payload, '<item ?/?>'))) AS items
               FROM {_pages_in_range_sql(pages)} WHERE {IS_WELL_FORMED} AND contains(payload, '<body')
               GROUP BY 1) USING (request_id)"""


FETCH_COUNTED_PAGES = f"""
    {_run_completeness_sql("timetable", "timetable_pages")}
    UNION ALL {_run_completeness_sql("airport_codes", "airport_code_pages")}"""

FETCH_UNTIL_EMPTY = f"""
    SELECT request_id, stop_page, stop_reason, coalesce(records, 0) AS record_count
    FROM {_RUN_STOP_PAGES}
    LEFT JOIN (SELECT request_id, count(*) AS records FROM {RUN_RECORDS} GROUP BY 1)
    USING (request_id)"""


def _successful_pages_sql(pages: str) -> str:
    source = pages.removesuffix("_pages")
    return f"""(
    FROM {pages} WHERE page_id IN (
        SELECT page_id FROM ({FETCH_REQUESTS}) WHERE succeeded AND source = '{source}'))"""


FLIGHT_FEED_TO_DELAYS = f"""
    SELECT *, {SLACK} AS DELAY_TIME
    FROM {fan_out_by_hub_sql(typed_flights_sql(f"({FLIGHT_STATUS_LANDING})"))}"""

WEATHER_FEED_TO_RAW = typed_weather_sql(
    weather_records_sql(_successful_pages_sql("weather_pages"))
)

PARKING_FEED_TO_RAW = f"""
    SELECT request_key AS site, {format_columns(PARKING_FIELDS)}
    FROM {parking_from_reported_sql(_successful_pages_sql("parking_pages"))}
    UNION ALL
    SELECT 'INT', {format_columns(PARKING_FIELDS)} FROM {parking_from_counts_sql(_successful_pages_sql("parking_pages"))}"""

AIRPORT_CODES_FEED_TO_RAW = f"""
    WITH runs AS (
        FROM ({_run_completeness_sql("airport_codes", "airport_code_pages")})
        JOIN (SELECT request_id, min(run_ts)::DATE AS edition FROM airport_code_pages GROUP BY 1)
        USING (request_id)
    ), sound AS (
        SELECT edition FROM runs GROUP BY 1 HAVING bool_and(complete) AND sum(item_count) > 0)
    SELECT {format_columns(CODE_FIELDS)} FROM {_DIRECTORY} JOIN runs USING (request_id)
    WHERE edition = (SELECT max(edition) FROM sound)
    UNION ALL FROM airport_codes WHERE NOT EXISTS (FROM sound)"""

SCHEDULED_FETCH = f"""
    WITH days AS (
        SELECT unnest(generate_series(TIMESTAMP '2024-06-01', max(run_ts), INTERVAL 1 DAY))
            AS run_ts FROM flight_status_pages
    ), hours AS (
        SELECT unnest(generate_series(TIMESTAMP '2024-05-31 16:04', max(run_ts), INTERVAL 1 HOUR))
            AS run_ts FROM weather_pages
    ), polled(station) AS (
        SELECT unnest([110, 113, 182])
        UNION (SELECT S FROM weather_airport_conn INTERSECT SELECT S FROM weather_infor)
    ), pending(source, request_key, run_ts, asked_for) AS (
        SELECT 'flights', strftime(run_ts, '%Y%m%d'), run_ts, strftime(run_ts, '%Y%m%d')
        FROM days ANTI JOIN flight_data ON FLIGHT_DATE = run_ts::DATE
        UNION ALL
        SELECT 'weather', station::VARCHAR, run_ts,
               strftime(run_ts + INTERVAL 535 MINUTES, '%Y%m%d%H%M')
        FROM (FROM hours, polled) ANTI JOIN {TIMED_WEATHER} ON S = station
         AND observed_at BETWEEN run_ts + INTERVAL 476 MINUTES AND run_ts + INTERVAL 535 MINUTES
    ), answers AS (
        SELECT source, {POLL_KEY}, succeeded FROM ({FETCH_REQUESTS})
        UNION ALL
        SELECT 'flights', {POLL_KEY}, bool_and(stop_reason = 'empty')
        FROM flight_status_pages JOIN {_RUN_STOP_PAGES} USING (request_id) GROUP BY {POLL_KEY})
    SELECT source, {POLL_KEY}, asked_for,
           CASE succeeded WHEN true THEN 'fetched' WHEN false THEN 'failed' ELSE 'unanswered' END
               AS outcome
    FROM pending LEFT JOIN answers USING (source, {POLL_KEY})"""
