"""Tests for batch job recovery, idempotent reruns and incremental loads."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from apron.jobs import discover_jobs
from apron.sinks.releases import read_published
from apron.sources.tables import read_input
from tests import building as build
from tests.building import row_multiset, write_inputs
from tests.comparing import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.side_by_side import get_selected_names, run_concurrently
from tests.stopping import stopping_writes

JOBS = discover_jobs()


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def restarted_jobs(request, spark, odd_dir, tmp_path_factory):
    """Return each job's results after an interruption at every write and after a further rerun."""
    root = tmp_path_factory.mktemp("restarted")

    def run_with_restarts(name: str):
        def run_job():
            return JOBS[name](spark, odd_dir, str(root / name)).toArrow()

        return fault_injector.run(run_job, root / name), run_job()

    with stopping_writes() as fault_injector:
        return run_concurrently(run_with_restarts, get_selected_names(request))


@pytest.mark.parametrize(
    "name",
    [
        "flight_status_landing",
        "weather_hourly_landing",
        "domestic_timetable_landing",
        "parking_reported_landing",
        "weather_daily_load",
        "parking_raw_load",
        "airport_codes_refresh",
        "flight_catch_up",
        "flight_map",
        "flight_feed_to_delays",
        "weather_feed_to_raw",
        "parking_feed_to_raw",
    ],
)
def test_restarts_and_reruns_are_idempotent(odd_dir, restarted_jobs, name):
    expected = run_duckdb_query(odd_dir, get_reference_sql(JOBS[name]))
    after_restarts, after_rerun = restarted_jobs[name].result()
    assert_same_rows(after_restarts, expected)
    assert_same_rows(after_rerun, expected)


def test_daily_run_resumes_without_rewriting_completed_tables(spark, odd_dir, tmp_path):
    run_daily = JOBS["daily_analytics"]
    output_dir = str(tmp_path)
    assert (
        run_daily(spark, odd_dir, output_dir, stop_after="flight_weather").count() == 3
    )
    assert read_published(spark, output_dir, "airline_weather_corr") is None
    partial_run_files = list_files(tmp_path)

    counts = row_multiset(run_daily(spark, odd_dir, output_dir))
    full_run_files = list_files(tmp_path)
    assert partial_run_files < full_run_files
    assert row_multiset(run_daily(spark, odd_dir, output_dir)) == counts
    assert list_files(tmp_path) == full_run_files


def test_load_ingests_late_files_once_and_quarantines_malformed_lines(spark, tmp_path):
    record = "가항공,ICN,가나,인천,20240601,O,국내,출발,0930,930.0,"
    early_file = build.landed_file(
        "a/flight_data/2024/06/01/f.csv", f"header\n{record}A\ntoo,short\n"
    )
    late_file = build.landed_file(
        "b/flight_data/2024/06/01/f.csv", f"header\n{record}B\n"
    )
    output_dir = str(tmp_path / "out")
    for run_index, files in enumerate(([early_file], [early_file, late_file])):
        JOBS["flight_raw_load"](
            spark,
            write_inputs(tmp_path / str(run_index), landing_files=files),
            output_dir,
        )

    raw_df = read_input(spark, f"{output_dir}/raw", "flight_data")
    assert row_multiset(raw_df, "UFID", "STD", "ETD") == Counter(
        [("A", 930, 930), ("B", 930, 930)]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/flight_data_lines")
    assert row_multiset(quarantine_df, "path", "raw_line") == Counter(
        [(early_file["path"], "too,short")]
    )


def test_landing_reports_incomplete_runs(spark, tmp_path):
    nonempty = build.json_payload(build.flight_record())
    empty = build.json_payload()
    pages = [
        build.page(request_id, nonempty, request_id=request_id)
        for request_id in (1, 2, 3)
    ]
    pages += [
        build.page(4, empty, page_no=2),
        build.page(5, "{", request_id=2, page_no=2),
    ]
    input_dir = write_inputs(tmp_path / "in", flight_status_pages=pages)
    assert JOBS["flight_status_landing"](spark, input_dir, str(tmp_path)).count() == 3
    report_df = spark.read.parquet(f"{tmp_path}/reports/flight_status_runs")
    assert set(row_multiset(report_df, "request_id", "stop_reason")) == {
        (2, "error"),
        (3, "missing"),
    }


def test_landing_overwrites_only_requested_date_partition(spark, tmp_path):
    payload = build.json_payload(build.flight_record())
    pages = [
        build.page(n, payload, request_id=n, run_ts=datetime(2024, 6, n))
        for n in (1, 2)
    ]
    input_dir = write_inputs(tmp_path / "in", flight_status_pages=pages)
    run_landing = JOBS["flight_status_landing"]
    landing_dir = tmp_path / "landing" / "flight_data"
    run_landing(spark, input_dir, str(tmp_path))
    original_files = set(landing_dir.rglob("*.csv"))

    assert run_landing(spark, input_dir, str(tmp_path), date(2024, 6, 2)).count() == 2
    assert {path.parent.name for path in original_files if path.exists()} == {
        "run_date=2024-06-01"
    }


def test_backfilled_rows_do_not_mask_later_missing_dates(spark, tmp_path):
    june_3_payload = build.json_payload(build.flight_record(FLIGHT_DATE="20240603"))
    pages = [
        build.page(day, june_3_payload, request_id=day, request_key=f"2024060{day}")
        for day in (1, 2, 3)
    ]
    input_dir = write_inputs(
        tmp_path / "in", flight_status_pages=pages, flight_data=[build.flight()]
    )
    for end_date, added_count in ((date(2024, 6, 2), 1), (None, 2)):
        summary_df = JOBS["flight_catch_up"](spark, input_dir, str(tmp_path), end_date)
        assert set(row_multiset(summary_df)) == {
            (build.DAY, "인천", 1, 0, 1),
            (date(2024, 6, 3), "인천", 0, added_count, 1),
        }


def test_refresh_preserves_airport_codes_without_new_snapshot(spark, tmp_path):
    input_dir = write_inputs(tmp_path, airport_codes=[{"cityCode": "ICN"}])
    assert JOBS["airport_codes_refresh"](spark, input_dir).collect() == [
        ("ICN", None, None)
    ]


def test_flight_map_backfills_loads_from_missed_runs(spark, tmp_path):
    flights = [
        build.flight(str(day), loaded_at=datetime(2024, 6, day)) for day in (1, 2, 3, 4)
    ]
    for load_count in (2, 4):
        input_dir = write_inputs(
            tmp_path / str(load_count), flight_data=flights[:load_count]
        )
        assert JOBS["flight_map"](spark, input_dir, str(tmp_path)).count() == load_count
