"""End-to-end job tests on small synthetic inputs, with hand-computed results, quarantines and reports."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from apron.jobs import discover_jobs
from apron.plans.ingest.schedules import Schedule
from apron.plans.models.delays import (
    HazardLimits,
    build_hazard_features,
    long_delay_classifier,
)
from apron.plans.models.regimes import weather_regimes
from apron.sources.fetch import calling, calling_in_order
from apron.sources.tables import read_weather_inputs
from tests import building as build
from tests.building import (
    DAY,
    INCHEON_STATION,
    NOON,
    row_multiset,
    flight,
    observation,
    page,
    reading,
)
from tests.side_by_side import get_selected_names, run_concurrently

JOBS, EXAMPLES = discover_jobs(), {}
SPECIAL_CHARS_TEXT = ' NA, "인"\n2 '


class ExampleWorkspace:
    """Manage the input and output directories of a single example."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.root = str(folder / "out")

    def given(self, **tables):
        tables = {"weather_airport_conn": [INCHEON_STATION]} | tables
        self.input_dir = build.write_inputs(self.folder / "in", **tables)

    def run(self, name, *columns, **options):
        return row_multiset(JOBS[name](self.spark, self.input_dir, **options), *columns)

    def store(self, name, *columns, **options):
        return self.run(name, *columns, output_dir=self.root, **options)

    def read(self, path, *columns):
        return row_multiset(self.spark.read.parquet(f"{self.root}/{path}"), *columns)


def example(check):
    EXAMPLES[check.__name__] = check
    return check


def rows(*expected):
    return Counter(row if isinstance(row, tuple) else (row,) for row in expected)


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def make_listing_page(page_id, *items, total=None, **overrides):
    payload = build.xml_payload(
        *(build.xml_item(**item) for item in items), total=total
    )
    return page(page_id, payload, **overrides)


def flight_loaded_on(day, **overrides):
    return flight(str(day), loaded_at=datetime(2024, 6, day)) | overrides


WEATHER_PAGES = [
    page(
        1,
        build.weather_payload(build.weather_line('1,"2', TA="7"), "short"),
        request_key="113",
    ),
    page(2, None, request_key="110", http_status=503),
]
PARKING_PAGES = [
    make_listing_page(
        1,
        {"floor": SPECIAL_CHARS_TEXT, "parking": 29, "parkingarea": 100},
        feed="counts",
    ),
    make_listing_page(
        2, {"parkingCongestionDegree": "104%"}, feed="reported", request_key="CJU"
    ),
    page(3, "<response>", feed="reported", request_key="GMP"),
    page(4, None, feed="counts", request_key="T2", http_status=None),
]


@example
def a_backfill_leaves_the_six_tables_readable_by_name(trial):
    trial.spark = trial.spark.newSession()
    trial.spark.conf.set("spark.apron.database", "dashboard")
    flights = [flight_loaded_on(2, ETD=1230), flight_loaded_on(3, ETD=1220)]
    trial.given(flight_data=flights, weather_infor=[observation()])
    totals = trial.store("analytics_backfill")
    assert len(totals) == 18 and totals >= rows(
        ("flight_weather", "backfilled", date(2024, 6, 2), 1, 30),
        ("flight_weather", "current", date(2024, 6, 3), 2, 50),
        ("flight_map", "backfilled", date(2024, 6, 2), 1, None),
    )
    row_counts = {
        "flight_data": 2,
        "up_30m_with_weather": 1,
        "flight_weather": 2,
        "flight_map": 2,
    }
    row_counts |= {"airline_weather_corr": 1, "airline_weather_regr": 5}
    reader_session = trial.spark.newSession()
    assert {
        name: reader_session.table(f"dashboard.{name}").count() for name in row_counts
    } == row_counts


@example
def scheduled_requests_are_fetched_once_and_can_be_landed(trial):
    trial.given(
        flight_data=[flight()], weather_infor=[observation(), observation(S=110)]
    )
    payload = build.weather_payload(build.weather_line("1", "182"))
    call_log = trial.folder / "calls"

    def fake_fetch_weather(request):
        with call_log.open("a") as log_file:
            log_file.write(request["request_key"])
        return 200, payload

    options = {
        "flight_schedule": Schedule(datetime(2024, 6, 1), 1440, datetime(2024, 6, 2)),
        "weather_schedule": Schedule(at(-476), 60, at(-476)),
        "fetch_flights": calling_in_order(lambda request: (503, "<html>"), 1),
        "fetch_weather": calling(fake_fetch_weather, 1),
    }
    for _ in range(2):
        outcomes = trial.store("scheduled_fetch", "asked_for", "outcome", **options)
        assert outcomes == rows(("20240602", "failed"), ("202406011259", "fetched"))
    assert call_log.read_text() == "182"
    trial.input_dir = f"{trial.root}/fetched"
    assert trial.store("weather_hourly_landing", "run_hour", "S") == rows(
        ("2024060113", "182")
    )


@example
def flights_go_from_pages_to_delays_date_by_date(trial):
    def make_daily_page(day, **overrides):
        payload = build.json_payload(
            build.flight_record(ETD="0945", RMK_KOR=SPECIAL_CHARS_TEXT, **overrides)
        )
        return page(day, payload, request_id=day, run_ts=datetime(2024, 6, day))

    trial.given(
        flight_status_pages=[
            make_daily_page(1),
            make_daily_page(2, ARRIVED_KOR="서울/김포"),
        ]
    )
    for day, hubs in ((1, ["인천"]), (2, ["인천", "인천", "서울/김포"])):
        columns = "target_airport", "RMK_KOR", "DELAY_TIME"
        delays = trial.store(
            "flight_feed_to_delays", *columns, run_date=date(2024, 6, day)
        )
        assert delays == rows(*((hub, SPECIAL_CHARS_TEXT, -15) for hub in hubs))


@example
def weather_goes_from_pages_to_raw_rows(trial):
    trial.given(weather_pages=WEATHER_PAGES)
    assert trial.store("weather_feed_to_raw", run_date=DAY) == rows()
    assert trial.store("weather_feed_to_raw", "S", "TM", "TA") == rows((113, '1,"2', 7))
    assert trial.read("quarantine/weather_pages", "page_id", "line") == rows(
        (1, "short")
    )
    assert trial.read("reports/failed_weather_pages", "request_key") == rows("110")


@example
def parking_goes_from_pages_to_raw_rows(trial):
    trial.given(parking_pages=PARKING_PAGES)
    columns = "site", "parkingAirportCodeName", "parkingCongestionDegree"
    expected = rows(("INT", SPECIAL_CHARS_TEXT, 28), ("CJU", None, 100))
    assert trial.store("parking_feed_to_raw", *columns) == expected
    assert trial.read("quarantine/parking_reported_pages", "page_id") == rows(3)


@example
def only_a_sound_edition_replaces_the_directory(trial):
    complete_page = make_listing_page(1, {"cityEng": SPECIAL_CHARS_TEXT}, {})
    incomplete_page = make_listing_page(
        2, {"cityCode": "NEW"}, total=2, request_id=2, run_ts=datetime(2025, 1, 1)
    )
    trial.given(
        airport_code_pages=[complete_page, incomplete_page],
        airport_codes=[{"cityCode": "OLD"}],
    )
    job = "airport_codes_feed_to_raw"
    assert trial.store(job, run_date=date(2025, 1, 1)) == rows(("OLD", None, None))
    assert trial.store(job) == rows(
        (None, SPECIAL_CHARS_TEXT, None), (None, None, None)
    )
    assert trial.read("reports/unsound_airport_code_editions", "run_date") == rows(
        date(2025, 1, 1)
    )


@example
def later_loads_never_show_in_a_dates_map(trial):
    trial.given(flight_data=[flight_loaded_on(day) for day in (1, 2, 3)])
    run_date = date(2024, 6, 2)
    assert trial.store("flight_map_changes", "UFID", run_date=run_date) == rows("2")
    assert trial.store("flight_map", "UFID", run_date=run_date) == rows("1", "2")


@example
def the_upsert_keeps_the_latest_load_even_with_smaller_values(trial):
    trial.given(
        flight_data=[
            flight_loaded_on(1, UFID="A", ETD=1300),
            flight_loaded_on(2, UFID="A", ETD=1205),
        ]
    )
    assert trial.run("upsert_by_key", "ETD") == rows(1205)


@example
def long_delays_compare_packed_clocks(trial):
    flights = [flight(STD=1155, ETD=1200)] * 2 + [
        flight(ETD=1229),
        flight(STD=900, ETD=1000),
    ]
    trial.given(flight_data=flights, weather_infor=[observation(-5), observation()])
    assert trial.store("long_delays_with_weather") == rows(
        (at(-5), "인천", 45, 3, 60, 1010, 20, 0)
    )


@example
def international_services_keep_their_text(trial):
    service = {
        "airport": "김포",
        "internationalTime": "0005",
        "internationalStdate": "misspelt",
    }
    pages = [
        make_listing_page(
            1, service, {"airport": "서울/김포"}, total=11, feed="international"
        )
    ]
    trial.given(timetable_pages=pages)
    columns = "run_date", "internationalTime", "internationalStdatel"
    landed = trial.store("international_timetable_landing", *columns)
    assert landed == rows((date(2024, 6, 2), "0005", None))


@example
def incheons_congestion_is_derived_and_failed_polls_are_listed(trial):
    trial.given(parking_pages=PARKING_PAGES, weather_pages=WEATHER_PAGES)
    columns = "snapshot", "parkingCongestion", "parkingCongestionDegree"
    assert trial.store("parking_counts_landing", *columns) == rows(
        ("202406020905", "원활", 28)
    )
    assert trial.read("quarantine/parking_counts_pages", "page_id", "fault") == rows(
        (4, "failed")
    )
    trial.store("fetch_requests")
    assert trial.read("reports/failed_polls", "request_key") == rows("T2", "110")


@example
def streams_quarantine_what_they_cannot_read(trial):
    trial.given(parking_pages=PARKING_PAGES[2:3], weather_pages=WEATHER_PAGES[:1])
    for feed, faults in (
        ("weather", ["invalid time", "field count"]),
        ("parking", ["malformed"]),
    ):
        assert trial.store(f"stream_{feed}") == rows()
        assert trial.read(f"streams/{feed}/table.quarantine", "fault") == rows(*faults)


@example
def rows_without_a_time_are_quarantined(trial):
    trial.given(weather_infor=[observation(), observation(TM="junk")])
    assert trial.store("raw_weather_compaction", "TM") == rows("202406011200")
    assert trial.read("quarantine/weather_without_time", "TM") == rows("junk")
    trial.store("raw_table_quality")
    assert ("junk",) in trial.read("quarantine/weather_infor_rows", "TM")


@example
def parking_time_is_split_at_midnight(trial):
    uncongested_reading = reading(
        725, parkingOccupiedSpace=51, parkingCongestion="원활"
    )
    trial.given(parking_data=[reading(715), uncongested_reading])
    assert sorted(row[2:] for row in trial.run("parking_daily_usage")) == [
        (DAY, 300, 300, pytest.approx(0.99), 0, 0),
        (date(2024, 6, 2), 1200, 300, pytest.approx(0.63), 0, 48),
    ]


@example
def an_outage_counts_the_flights_at_its_ends(trial):
    flights = [flight(str(std), STD=std) for std in (1200, 1201, 1204, 1205)]
    trial.given(
        flight_data=flights, weather_infor=[observation(n) for n in (0, 5, 5, 6)]
    )
    assert trial.run("weather_outages") == rows((113, at(1), at(4), 4, 2))


@example
def the_peak_hour_is_the_earliest_of_the_busiest(trial):
    etd_by_std = {1100: 1100, 1200: 1210, 1259: 1319, 1300: 1300}
    trial.given(
        flight_data=[
            flight(str(std), STD=std, ETD=etd) for std, etd in etd_by_std.items()
        ]
    )
    assert trial.run("airport_peak_hour") == rows(("ICN", DAY, NOON, 2, 2, 15))


@example
def a_transfer_takes_45_minutes(trial):
    field_names = "startcity", "arrivalcity", "domesticStartTime", "domesticArrivalTime"
    legs = [
        "김포 가 0800 0900",
        "가 나 0944 1000",
        "가 나 0945 1100",
        "김포 나 1100 1200",
    ]
    items = [dict(zip(field_names, leg.split(), strict=True)) for leg in legs]
    trial.given(timetable_pages=[make_listing_page(1, *items, feed="domestic")])
    expected = rows((DAY, "서울/김포", "가", 900, 1), (DAY, "서울/김포", "나", 1100, 2))
    assert trial.run("timetable_earliest_arrival") == expected


@example
def tied_values_share_their_rank(trial):
    flights = [flight(str(n), STD=1200 + 100 * n, ETD=1201 + 101 * n) for n in range(3)]
    weather = [
        observation(60 * n, TA=ta, HM=-n * n) for n, ta in enumerate([1.0, 1.0, 900.0])
    ]
    trial.given(flight_data=flights, weather_infor=weather)
    correlations = {
        row[1]: row[3] for row in trial.run("airline_weather_rank_corr") if row[2] == 3
    }
    assert correlations == pytest.approx(
        {"TA": math.sqrt(3) / 2, "HM": -1, "PA": None, "WS10": None}
    )


@example
def a_leg_joins_the_reports_of_its_two_ends(trial):
    arrival = flight(
        "20240601CJUICNX1", IO="I", STD=1310, ETD=1314, AIRLINE_KOREAN="나항공"
    )
    trial.given(
        flight_data=[flight("20240601ICNCJUX1"), arrival, flight("20240601ICNCJU")]
    )
    expected_leg = (
        "20240601",
        "ICN",
        "CJU",
        "X1",
        "가항공",
        NOON,
        at(70),
        10,
        4,
        70,
        6,
    )
    assert trial.run("flight_legs") == rows(expected_leg)


@example
def stale_weather_is_flagged_by_a_limit_that_can_be_set(trial):
    trial.given(flight_data=[flight()], weather_infor=[observation(-200)])
    job = "delay_cause_attribution"
    assert trial.run(job, "has_weather") == rows(False)
    assert trial.run(
        job, "has_weather", limits=HazardLimits(stale_minutes=200)
    ) == rows(True)


@example
def a_fit_that_has_not_converged_fails(trial):
    days = [date(2024, 6, 1 + n % 2) for n in range(20)]
    flights = [
        flight(str(n), FLIGHT_DATE=day, STD=1130 + n) for n, day in enumerate(days)
    ]
    trial.given(
        flight_data=flights,
        weather_infor=[observation(60 * n, TA=n) for n in range(30)],
    )
    inputs = read_weather_inputs(trial.spark, trial.input_dir)
    with pytest.raises(ArithmeticError, match="converge"):
        long_delay_classifier(build_hazard_features(*inputs), trial.root, max_steps=1)
    with pytest.raises(ArithmeticError, match="converge"):
        weather_regimes(inputs[1], trial.root, starts=1, max_steps=1)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        EXAMPLES[name](ExampleWorkspace(spark, folder / name))

    return run_concurrently(run_example, get_selected_names(request))


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(outcomes, name):
    outcomes[name].result()
