"""Tests for physical plan properties that results on small datasets can't reveal."""

import re

import pytest

from apron.jobs import discover_jobs
from apron.operators.current import get_current_flights
from apron.plans.analytics.delays import long_delays_with_weather
from apron.plans.analytics.flight_weather import flight_weather
from apron.plans.weather.per_flight import flight_weather_asof, flight_weather_summary
from apron.sources.runs import extract_records_until_empty
from apron.sources.tables import read_weather_inputs
from tests.building import INCHEON_STATION, flight, input_table, observation


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_lookups(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "join_weather_lookback",
        "join_weather_at_schedule",
        "attach_coordinates",
        "flight_weather_asof",
        "flight_weather_summary",
        "delay_category_weather",
        "missed_connections",
        "nearest_station",
        "route_summary",
        "timetable_vs_flown",
        "weather_gap_fill",
    ],
)
def test_jobs_use_jvm_equi_joins_without_broadcast(
    large_lookups, tiny_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](large_lookups, tiny_dir))
    for operator in ("CartesianProduct", "Broadcast", "SinglePartition"):
        assert operator not in plan
    # The only Python UDF is the fallback parser for XML pages that Spark would parse incorrectly.
    python_udfs = re.findall(r"\) \w*Python\w*\n.*\nArguments: \[(.*)", plan)
    assert ("Python" in plan) == bool(python_udfs) == (name == "timetable_vs_flown")
    assert all(
        udf.startswith("read_pages(CASE WHEN NOT is_plain") for udf in python_udfs
    )


def test_lookback_join_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(flight_weather(*read_weather_inputs(spark, tiny_dir)))
    assert (
        "struct<S:bigint,TM:string,TA:double,HM:double,PA:double,WS10:double>" in plan
    )
    assert "Not(EqualTo(AIRLINE_KOREAN,nan))" in plan
    assert "RMK_KOR" not in plan


def test_duplicate_flights_are_dropped_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(get_current_flights(read_weather_inputs(spark, tiny_dir)[0]))
    assert "row_number(), 1, Partial" in plan


def test_delay_report_is_sorted_only_in_job_result(spark, tiny_dir, plan_of):
    report_df = long_delays_with_weather(*read_weather_inputs(spark, tiny_dir))
    assert "rangepartitioning" not in plan_of(report_df)
    rows = discover_jobs()["long_delays_with_weather"](spark, tiny_dir).collect()
    sort_keys = [(row.DEPARTURE_AP, -row.DELAY_TIME, row.STD) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.fixture(params=["true", "false"], ids=["forced", "by_default"])
def small_limits(request, large_lookups):
    """Return a session in which AQE treats a few thousand rows per key as a skewed partition.

    Runs with and without ``forceOptimizeSkewedJoin``, since a caller's session may not set it.
    """
    large_lookups.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", request.param)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_lookups.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    large_lookups.conf.set("spark.sql.shuffle.partitions", "16")
    return large_lookups


def find_skew_joins(df, capsys) -> list[str]:
    """Execute ``df`` and return the plan lines for joins where AQE split a skewed partition."""
    df.collect()
    df.explain()
    return [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join(skew=true)" in line
    ]


@pytest.mark.parametrize(
    ("job", "time_key"),
    [
        (flight_weather, "_bin"),
        (flight_weather_summary, "actual_time"),
        (flight_weather_asof, "scheduled_at"),
    ],
)
def test_flights_in_single_minute_trigger_skew_join(
    small_limits, capsys, job, time_key
):
    flights_df = input_table(
        small_limits, "flight_data", [flight(str(n)) for n in range(20_000)]
    )
    weather_df = input_table(small_limits, "weather_infor", [observation()])
    stations_df = input_table(small_limits, "weather_airport_conn", [INCHEON_STATION])
    skew_joins = find_skew_joins(job(flights_df, weather_df, stations_df), capsys)
    assert any(f"[{time_key}#" in join for join in skew_joins)
    assert any("[AIRPORT#" in join for join in skew_joins)


def test_pages_in_single_request_trigger_skew_join(small_limits, capsys):
    pages_df = small_limits.range(1, 8000, 1, 8).selectExpr(
        "id div 10000 AS request_id", "id AS page_no", "array(struct(id)) AS records"
    )
    assert find_skew_joins(extract_records_until_empty(pages_df), capsys)
