"""Test column expressions against hand-computed expected values."""

import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from apron.functions import congestion, delays, text, times
from apron.functions.geo import great_circle_km
from apron.functions.units import scale_weather_units
from tests.building import make_df


def check(spark, func, input_types: str, cases: dict) -> None:
    """Assert that ``func`` maps each key of ``cases``, typed as ``input_types``, to its value."""
    schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types.split()))
    df = make_df(
        spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
    )
    values = [value for (value,) in df.select(func(*df.columns)).collect()]
    assert dict(zip(cases, values, strict=True)) == cases


# Inputs: scheduled and estimated time (HHMM).
# Expected: schedule slack, delay in minutes, raw HHMM difference and delay with midnight rollover.
DELAY_CASES = [
    (900, 900, 0, 0, 0, 0),
    (955, 1000, -5, 5, 45, 5),
    (2350, 10, 1420, -1420, -2340, 20),
    (10, 2350, -1420, 1420, 2340, -20),
    (100, 1300, -720, 720, 1200, 720),
    (1300, 100, 720, -720, -1200, -720),
    (100, 1301, -721, 721, 1201, -719),
    (900, 0, 0, -540, -900, None),
    (0, None, 0, None, None, None),
    (900, None, None, None, None, None),
    (2400, 975, 825, None, -1425, None),
    (-130, 100, -210, None, 230, None),
]


@pytest.mark.parametrize(
    ("definition", "index"),
    [
        (delays.schedule_slack_minutes, 2),
        (delays.delay_minutes, 3),
        (delays.hhmm_difference, 4),
        (delays.rollover_delay, 5),
    ],
)
def test_delay_definitions(spark, definition, index):
    check(
        spark,
        definition,
        "bigint bigint",
        {case[:2]: case[index] for case in DELAY_CASES},
    )


def test_delay_category_upper_bounds_are_inclusive(spark):
    cases = {
        -1: "~0",
        0: "0~10",
        10: "0~10",
        11: "10~20",
        20: "10~20",
        30: "20~30",
        31: "30~",
    }
    check(spark, delays.delay_category, "bigint", cases | {None: "Unknown"})


def test_parse_minute_stamp_requires_valid_twelve_digit_timestamp(spark):
    valid = {
        "202402292359": datetime(2024, 2, 29, 23, 59),
        "202403100230": datetime(2024, 3, 10, 2, 30),
        "099901010000": datetime(999, 1, 1),
    }
    invalid = [
        "202302290000",
        "202406012400",
        "202406011260",
        "2024060112",
        "202406011200.1",
    ]
    invalid += [
        "+20240601120",
        " 20240601120",
        "20240601120\n",
        "000001010000",
        "",
        None,
    ]
    check(spark, times.parse_minute_stamp, "string", valid | dict.fromkeys(invalid))


def test_parse_second_stamp_rejects_leap_seconds(spark):
    invalid = dict.fromkeys(
        [20240601235960, 202406011200, -20240601120000, 2**63 - 1, None]
    )
    valid = {20240601235959: datetime(2024, 6, 1, 23, 59, 59)}
    check(spark, times.parse_second_stamp, "bigint", valid | invalid)


def test_at_clock_time_combines_date_and_hhmm(spark):
    day = date(2024, 6, 1)
    cases = {(day, 0): datetime(2024, 6, 1), (day, 930): datetime(2024, 6, 1, 9, 30)}
    invalid = dict.fromkeys([(day, 2400), (day, 975), (day, -1), (None, 930)])
    check(spark, times.at_clock_time, "date bigint", cases | invalid)


def test_flight_id_timestamp_parses_date_from_id(spark):
    cases = {
        ("20240531ICN1", 5): datetime(2024, 5, 31, 0, 5),
        ("nan", 5): None,
        ("20240230X", 5): None,
    }
    check(spark, times.flight_id_timestamp, "string bigint", cases)


def test_pack_datetime_validates_format_only(spark):
    cases = {("2024-13-40", "25:61:00"): 20241340256100, ("20240601", "09:30:00"): None}
    check(
        spark,
        times.pack_datetime,
        "string string",
        cases | {("2024-06-01", None): None},
    )


def test_time_slots_and_partition_keys_ignore_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 34, 56)
    check(
        spark,
        times.time_slot,
        "timestamp_ntz",
        {dst_gap_time: datetime(2024, 3, 10, 2, 30)},
    )
    keys = ("20240310", "2024031002", "202403100234")
    check(spark, times.partition_keys, "timestamp_ntz", {dst_gap_time: keys})


def test_observation_window_is_last_full_local_hour(spark):
    window = datetime(2024, 6, 2), datetime(2024, 6, 2, 0, 59)
    check(
        spark,
        times.observation_window,
        "timestamp_ntz",
        {datetime(2024, 6, 1, 16, 4, 30): window},
    )


def test_congestion_from_counts(spark):
    cases = {
        (29, 100): (28, "원활"),
        (90, 100): (90, "원활"),
        (181, 200): (90, "혼잡"),
        (95, 100): (95, "혼잡"),
        (96, 100): (100, "만차"),
        (-3, 200): (-1, "원활"),
        (5, 0): (None, None),
        (None, 100): (None, None),
    }
    check(spark, congestion.congestion_level, "bigint bigint", cases)


def test_parses_reported_percentages(spark):
    cases = {
        "87.5%": 87,
        "100%": 100,
        "104%": 100,
        "5.0%": 5,
        "9" * 30: 100,
        "-": None,
        " 5": None,
    }
    check(spark, congestion.reported_degree, "string", cases)


def test_numeric_parsing_is_strict(spark):
    invalid = dict.fromkeys(["///", "NaN", "Infinity", "1f", " 1", "1\n", "", None])
    check(
        spark,
        text.to_decimal,
        "string",
        {"-9999": -9999, "0930": 930, "0.1": 0.1} | invalid,
    )
    check(
        spark,
        text.to_integer,
        "string",
        {"-1": -1, "1.0": None, "9" * 20: None} | invalid,
    )


def test_clean_name_trims_and_normalises_to_nfc(spark):
    check(
        spark,
        text.clean_name,
        "string",
        {unicodedata.normalize("NFD", " 제주 "): "제주", None: None},
    )


def test_humidity_is_not_scaled(spark):
    weather_df = make_df(spark, "TA double, HM double", [(215.0, 60.0)])
    assert scale_weather_units(weather_df).first() == (21.5, 60)


def test_great_circle_distance_handles_antimeridian(spark):
    position_type = "struct<lat: double, lon: double>"
    endpoints = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((90.0, 0.0), (-90.0, 0.0)),
        ((1.0, 1.0), None),
    ]
    routes_df = make_df(spark, f"a {position_type}, b {position_type}", endpoints)
    distances = routes_df.select(F.round(great_circle_km("a", "b"), 1)).collect()
    assert distances == [(111.2,), (20015.1,), (None,)]
