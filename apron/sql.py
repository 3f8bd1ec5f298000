"""Building blocks for the reference SQL queries that define each job's expected output.

Each job package has a ``sql`` module with one DuckDB query per job, written for clarity rather
than speed. The queries read the input tables by name, and the tests compare job output with them.
They parse XML with regular expressions, which is enough for the simple markup that the feeds send.
"""

# Hub names and field lists are duplicated on purpose, so the SQL can't inherit bugs from the jobs.
HUBS = "['인천', '서울/김포', '제주']"
LANDING_HUBS = "('김포', '인천', '제주')"

FLIGHT_FIELDS = "AIRLINE_KOREAN AIRPORT ARRIVED_KOR BOARDING_KOR FLIGHT_DATE IO LINE RMK_KOR STD ETD UFID"
WEATHER_FIELDS = (
    "S TM L_VIS R_VIS L_RVR R_RVR CH_MIN TA TD HM PS PA RN B1 B2 WD02 WD02_MAX WD02_MIN "
    "WS02 WS02_MAX WS02_MIN WD10 WD10_MAX WD10_MIN WS10 WS10_MAX WS10_MIN"
)
MEASURES = (
    "L_VIS L_RVR CH_MIN TA HM PA RN WS02 WS02_MAX WS02_MIN WS10 WS10_MAX WS10_MIN"
)
MODEL_MEASURES = "TA HM PA WS10"
PARKING_NUMERIC_FIELDS = (
    "parkingCongestionDegree parkingOccupiedSpace parkingTotalSpace datetm"
)
PARKING_FIELDS = (
    f"airportKor parkingAirportCodeName parkingCongestion {PARKING_NUMERIC_FIELDS}"
)
LOT_KEY = "airportKor, parkingAirportCodeName"


def format_columns(names: str, template: str = "@") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names.split())


def select_by_position(names: str, first: int = 1) -> str:
    """Build a select list that aliases the elements of the ``fields`` list by position."""
    return ", ".join(
        f"fields[{i}] AS {name}" for i, name in enumerate(names.split(), first)
    )


def parse_integer(text: str) -> str:
    """Return SQL that parses ``text`` as an integer, or null if invalid."""
    return (
        rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} AS BIGINT), NULL)"
    )


def parse_decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a decimal number, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


def stamp(text: str, time_format: str = "%Y%m%d%H%M") -> str:
    """Return SQL that parses a timestamp, or null unless it matches ``time_format`` exactly."""
    timestamp = f"try_strptime({text}, '{time_format}')"
    return f"if(strftime({timestamp}, '{time_format}') = {text}, {timestamp}, NULL)"


def day(text: str) -> str:
    """Return SQL that parses ``text`` as a yyyyMMdd date, or null if invalid."""
    return f"{stamp(text, '%Y%m%d')}::DATE"


def minutes(hhmm: str) -> str:
    """Return SQL that converts an HHmm time to minutes since midnight, or null if invalid."""
    is_valid = f"{hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60"
    return f"if({is_valid}, {hhmm} // 100 * 60 + {hhmm} % 100, NULL)"


def clock(text: str) -> str:
    """Return SQL that parses a four-digit HHmm time as an integer, or null if invalid."""
    return rf"if(regexp_full_match({text}, '([01]\d|2[0-3])[0-5]\d'), try_cast({text} AS INT), NULL)"


def normalize_gimpo(place: str) -> str:
    """Return SQL that replaces Gimpo's short place name with its full name."""
    return f"if({place} = '김포', '서울/김포', {place})"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, or null if either variable is constant."""
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = f"min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}"
    return f"if({both_vary}, corr({x}, {y}), NULL)"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between two ``[latitude, longitude]`` lists."""
    return f"""2 * 6371 * asin(sqrt(sin(radians({b}[1] - {a}[1]) / 2) ** 2
        + cos(radians({a}[1])) * cos(radians({b}[1])) * sin(radians({b}[2] - {a}[2]) / 2) ** 2))"""


def delay_category(delay: str) -> str:
    """Return SQL that maps a delay to its category label."""
    return f"""CASE WHEN {delay} < 0 THEN '~0' WHEN {delay} <= 10 THEN '0~10'
        WHEN {delay} <= 20 THEN '10~20' WHEN {delay} <= 30 THEN '20~30'
        WHEN {delay} > 30 THEN '30~' ELSE 'Unknown' END"""


def latest(relation: str, key: str, order: str) -> str:
    """Return a subquery that keeps the first row per key by ``order`` descending, nulls last."""
    order_by = format_columns(order, "@ DESC NULLS LAST")
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def get_latest_attempts(pages: str, request_key: str = "request_id, page_no") -> str:
    """Return a subquery that selects the latest response to each request."""
    return latest(pages, request_key, "page_id")


SLACK = """if(STD = 0 OR ETD = 0, 0,
    (floor(STD / 100) * 60 + STD % 100) - (floor(ETD / 100) * 60 + ETD % 100))::DOUBLE"""
DELAY = f"({minutes('ETD')} - {minutes('STD')})"
ROLLOVER_DELAY = f"""if(STD = 0 OR ETD = 0, NULL,
    {DELAY} + CASE WHEN {DELAY} > 720 THEN -1440 WHEN {DELAY} < -720 THEN 1440 ELSE 0 END)"""
READ_AT = stamp("datetm::VARCHAR", "%Y%m%d%H%M%S")

# Congestion label and degree of a car park. Both expect its occupancy percentage in column ``pct``.
CONGESTION_LABEL = "CASE WHEN pct <= 90 THEN '원활' WHEN pct <= 95 THEN '혼잡' WHEN pct > 95 THEN '만차' END"
CONGESTION_DEGREE = "if(pct > 95, 100, trunc(pct))::BIGINT"

FLIGHTS = f"""(
    SELECT *, {ROLLOVER_DELAY} AS delay,
           FLIGHT_DATE + to_minutes(nullif({minutes("STD")}, 0)) AS scheduled_at
    FROM {latest("flight_data", "UFID", f"loaded_at {FLIGHT_FIELDS} target_airport")}
    WHERE UFID IS NOT NULL)"""

TIMED_WEATHER = f"""(
    SELECT *, {stamp("TM")} AS observed_at FROM weather_infor WHERE observed_at IS NOT NULL)"""
OBSERVATIONS = latest(TIMED_WEATHER, "S, TM", f"loaded_at {MEASURES}")

TIMED_PARKING = f"""(
    SELECT *, {READ_AT} AS read_at, parkingOccupiedSpace AS cars, parkingTotalSpace AS spaces
    FROM parking_data
    WHERE airportKor IS NOT NULL AND parkingAirportCodeName IS NOT NULL AND read_at IS NOT NULL)"""
PARKING_READINGS = f"""(
    FROM {latest(TIMED_PARKING, f"{LOT_KEY}, datetm", f"loaded_at {PARKING_FIELDS}")}
    WHERE cars >= 0 AND spaces > 0)"""

MAIN_STATIONS = (
    "(SELECT AIRPORT_CODE AS AIRPORT, min(S) AS S FROM weather_airport_conn GROUP BY 1)"
)
AIRPORT_POSITIONS = """(
    SELECT iata_code, max([latitude_deg, longitude_deg]) AS spot FROM airport_coordinates
    WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180 GROUP BY 1)"""
