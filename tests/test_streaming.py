"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

import re
from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from apron.jobs import discover_jobs
from apron.schemas import FLIGHTS
from apron.sinks.daily import VersionedDays
from apron.sources.tables import scan_table
from apron.streaming.flights import (
    read_delay_windows,
    update_delay_windows,
    upsert_map_batch,
)
from apron.streaming.ingest import ingest_flight_pages
from apron.streaming.parking import ALERTS, update_alerts
from tests import building as build
from tests.building import row_multiset, input_table, write_rows
from tests.odd_tables import build_edge_case_tables
from tests.side_by_side import get_selected_names, run_concurrently
from tests.stopping import stopping_writes

STREAMED_TABLES = {
    "flights": ["flight_status_pages"],
    "weather": ["weather_pages"],
    "parking": ["parking_pages"],
    "flight_map": ["flight_data"],
    "delay_windows": ["flight_data"],
    "flight_weather": ["flight_data", "weather_infor"],
    "airline_weather_corr": ["flight_data"],
    "weather_hourly": ["weather_infor"],
    "parking_board": ["parking_data"],
    "parking_alerts": ["parking_data"],
}


@pytest.fixture(scope="module")
def resumed_streams(request, spark, odd_dir, tmp_path_factory):
    """Return each stream's output after two batches, the second interrupted at every write."""
    root = tmp_path_factory.mktemp("resumed")
    tables = build_edge_case_tables()
    jobs = discover_jobs()

    def write_input_batch(name: str, batch_id: int) -> None:
        for table in STREAMED_TABLES[name]:
            folder = root / name / "streams" / name / table
            write_rows(
                folder / f"{batch_id}.parquet", table, tables[table][batch_id::2]
            )
            (folder / "_SUCCESS").touch()

    def run_with_restarts(name: str):
        run_stream = partial(jobs[f"stream_{name}"], spark, odd_dir, str(root / name))
        write_input_batch(name, 0)
        run_stream()
        write_input_batch(name, 1)
        return fault_injector.run(run_stream, root / name).toArrow()

    with stopping_writes() as fault_injector:
        return run_concurrently(run_with_restarts, get_selected_names(request))


def apply_batches(spark, update, source: str, table: str, *batches: list[dict]) -> None:
    """Apply each batch twice to simulate a replay after a failure just before commit."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            update(input_table(spark, source, rows), batch_id, table)


def test_late_arriving_earlier_attempt_replaces_ingested_page(spark, tmp_path):
    def make_page(page_id: int, flight_date: str) -> dict:
        return build.page(
            page_id,
            build.json_payload(
                build.flight_record(str(page_id), FLIGHT_DATE=flight_date)
            ),
        )

    table = str(tmp_path / "table")
    batches = (
        [make_page(5, "junk")],
        [make_page(3, "20240602"), build.page(1, "{")],
        [make_page(4, "20240601")],
    )
    apply_batches(spark, ingest_flight_pages, "flight_status_pages", table, *batches)
    assert row_multiset(scan_table(spark, table, FLIGHTS), "UFID") == Counter([("3",)])
    assert row_multiset(scan_table(spark, f"{table}.quarantine"), "page_id") == Counter(
        [(1,)]
    )


def test_flight_update_retracts_previous_windows(spark, tmp_path):
    table = str(tmp_path / "table")
    updated_flight = build.flight(
        FLIGHT_DATE=date(2024, 6, 5), ETD=1245, loaded_at=datetime(2024, 6, 6)
    )
    apply_batches(
        spark,
        update_delay_windows,
        "flight_data",
        table,
        [build.flight()],
        [updated_flight],
        [build.flight()],
    )
    window_starts = [
        datetime(2024, 6, 5, *hour_minute)
        for hour_minute in ((11, 15), (11, 30), (11, 45), (12, 0))
    ]
    assert row_multiset(read_delay_windows(spark, table)) == Counter(
        ("ICN", start, 1, 1, 45) for start in window_starts
    )


def test_late_reading_merges_alert_sessions_across_midnight(spark, tmp_path):
    table = str(tmp_path / "table")
    batches = (
        [build.reading(700), build.reading(730)],
        [build.reading(715), build.reading(700, parkingOccupiedSpace=120)],
    )
    apply_batches(spark, update_alerts, "parking_data", table, *batches)
    expected_alert = datetime(2024, 6, 1, 23, 40), datetime(2024, 6, 2, 0, 10), 3, 120
    assert row_multiset(scan_table(spark, table, ALERTS), *ALERTS.names[2:]) == Counter(
        [expected_alert]
    )


def upsert_without_positions(flights, batch_id: int, table: str) -> None:
    lookup_names = ("airport_codes", "airport_coordinates")
    lookups = [input_table(flights.sparkSession, name, []) for name in lookup_names]
    upsert_map_batch(flights, batch_id, table, *lookups)


def hourly_flight(hour: int) -> dict:
    return build.flight(f"20240601{hour}", STD=1200 + 100 * hour)


@pytest.mark.parametrize(
    ("update", "source", "row", "written"),
    [
        (upsert_without_positions, "flight_data", hourly_flight, 1),
        (update_delay_windows, "flight_data", hourly_flight, 1 + 4),
    ],
)
def test_late_record_writes_only_changed_rows(
    spark, tmp_path, update, source, row, written
):
    table = str(tmp_path / "table")
    update(input_table(spark, source, [row(hour) for hour in range(1, 9)]), 0, table)
    existing_files = set(tmp_path.rglob("*.parquet"))
    update(input_table(spark, source, [row(0), row(5)]), 1, table)
    assert all(path.exists() for path in existing_files)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == written


def test_late_page_reads_only_partitions_of_replaced_page(spark, tmp_path):
    def make_page(page_id: int, day: int) -> dict:
        record = build.flight_record(str(page_id), FLIGHT_DATE=f"2024060{day}")
        return build.page(page_id, build.json_payload(record), request_id=day)

    table = tmp_path / "table"
    make_pages_df = partial(input_table, spark, "flight_status_pages")
    ingest_flight_pages(
        make_pages_df([make_page(5, 1), make_page(6, 2)]), 0, str(table)
    )
    (other_day_file,) = (table / "FLIGHT_DATE=2024-06-02").rglob("*.parquet")
    other_day_file.write_text("Corrupted on purpose, so that reading it would fail.")
    ingest_flight_pages(make_pages_df([make_page(3, 1)]), 1, str(table))
    assert row_multiset(
        scan_table(spark, f"{table}/FLIGHT_DATE=2024-06-01"), "UFID"
    ) == Counter([("3",)])


def make_attempt_page(page_id: int, request_id: int) -> dict:
    payload = build.json_payload(build.flight_record(str(page_id)))
    return build.page(page_id, payload, request_id=request_id)


def test_batch_reads_only_ledger_partitions_for_its_runs(spark, tmp_path):
    table = str(tmp_path / "table")
    make_pages_df = partial(input_table, spark, "flight_status_pages")
    ingest_flight_pages(make_pages_df([make_attempt_page(1, 1)]), 0, table)
    (old_ledger_file,) = (tmp_path / "table.pages").rglob("*.parquet")
    old_ledger_file.write_text("Corrupted on purpose, so that reading it would fail.")
    ingest_flight_pages(make_pages_df([make_attempt_page(2, 1000)]), 1, table)
    assert row_multiset(scan_table(spark, table, FLIGHTS), "UFID") == Counter(
        [("1",), ("2",)]
    )


def test_ledger_compaction_preserves_page_lineage(spark, tmp_path, monkeypatch):
    make_compacting_table = partial(VersionedDays, max_batches=1)
    monkeypatch.setattr("apron.streaming.ingest.VersionedDays", make_compacting_table)
    table = str(tmp_path / "table")
    batches = (
        [make_attempt_page(5, 1)],
        [make_attempt_page(6, 2)],
        [make_attempt_page(3, 1), make_attempt_page(7, 2)],
    )
    apply_batches(spark, ingest_flight_pages, "flight_status_pages", table, *batches)
    assert row_multiset(scan_table(spark, table, FLIGHTS), "UFID") == Counter(
        [("3",), ("6",)]
    )
    compacted_df = scan_table(spark, f"{table}.pages").filter("batch_id < 2")
    assert row_multiset(compacted_df, "page_id", "accepted_in", "batch_id") == Counter(
        [(5, 0, 1), (6, 1, 1)]
    )
