"""Tests for sort, shuffle and broadcast behaviour that cannot be verified from job output."""

import math
import re
from collections import Counter
from datetime import datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from apron.jobs import discover_jobs
from apron.operators.bootstrap import bootstrap_correlation
from apron.operators.moments import summarise
from apron.operators.weather_joins import summarise_lookback
from apron.plans.analytics.flight_weather import (
    select_model_observations,
    get_station_departures,
)
from apron.plans.quality.raw_tables import find_invalid_rows
from apron.session import TASK_BYTES_SETTING, TASK_ROWS_SETTING
from apron.sources.tables import read_input
from apron.streaming.flights import (
    read_live_map,
    update_delay_windows,
    upsert_map_batch,
)
from tests import building as build

JOBS = discover_jobs()


def capture_physical_plans(spark, action) -> list[str]:
    """Run ``action`` and return the physical plans of the queries it executes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    first_id = get_last_execution_id() + 1
    action()
    executions = [
        store.execution(i) for i in range(first_id, get_last_execution_id() + 1)
    ]
    return [
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    ]


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in the final executed plan, in top-down order."""
    tree = re.split(r"== Initial Plan ==|\n\n", plan)[0]
    return re.findall(r"- (?:\* )?(\w+)", tree)


@pytest.fixture(scope="module")
def pair_dir(tmp_path_factory) -> str:
    return build.write_inputs(
        tmp_path_factory.mktemp("pair"),
        flight_data=[build.flight()],
        weather_infor=[build.observation()],
        weather_airport_conn=[build.INCHEON_STATION],
    )


def assert_no_sort_after_join(spark, job_name: str, input_dir: str) -> None:
    plans = capture_physical_plans(spark, lambda: JOBS[job_name](spark, input_dir))
    write_plans = [
        get_plan_operators(plan) for plan in plans if "DELAY_CATEGORY" in plan
    ]
    join_plans = [ops for ops in write_plans if "SortMergeJoin" in ops]
    assert join_plans
    assert all(ops.index("SortMergeJoin") < ops.index("Sort") for ops in join_plans)


def test_adjusted_delay_uses_airline_as_only_join_key(spark, pair_dir):
    plans = capture_physical_plans(
        spark, lambda: JOBS["airline_adjusted_delay"](spark, pair_dir)
    )
    join_keys = re.findall(r"Left keys \[\d+\]: \[(\w+)#", "".join(plans))
    assert set(join_keys) == {"AIRLINE_KOREAN"}


def count_shuffles_by(column: str, plan: str) -> int:
    """Count the distinct shuffles in ``plan`` whose partitioning keys include ``column``."""
    keys = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\), ", plan)
    return len({key for key in keys if f"{column}#" in key})


@pytest.mark.parametrize("broadcast_keys", [0, 1, 100])
def test_route_upsert_shuffles_by_key_once(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("apron.sinks.daily._MAX_BROADCAST_KEYS", broadcast_keys)
    table = str(tmp_path / "table")
    stale = {"ARRIVED_KOR": "x", "loaded_at": datetime(2024, 6, 1)}
    lookups = [
        build.input_table(spark, n, [])
        for n in ("airport_codes", "airport_coordinates")
    ]

    def upsert(batch_id: int, *rows: dict) -> None:
        upsert_map_batch(
            build.input_table(spark, "flight_data", rows), batch_id, table, *lookups
        )

    upsert(0, build.flight(None), build.flight(), build.flight("20240601B", **stale))
    late_rows = (
        build.flight(None, **stale),
        build.flight(**stale),
        build.flight("20240601B"),
    )
    plans = capture_physical_plans(spark, lambda: upsert(1, *late_rows))
    assert count_shuffles_by("UFID", "".join(plans)) == 1
    assert build.row_multiset(read_live_map(spark, table), "ARRIVED_KOR") == Counter(
        {("제주",): 3}
    )


def test_small_table_leaves_session_config_unchanged(spark, pair_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_input(session, pair_dir, "flight_data")
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    [
        "airline_weather_regr",
        "airline_weather_regr_text",
        "airline_weather_corr",
        "raw_table_quality",
        "flight_status_history",
        "keep_first_per_key",
    ],
)
def test_large_table_increases_partition_count_not_size(spark, sample_dir, name):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "64k")
    JOBS[name](session, sample_dir)
    flights = session.read.parquet(f"{sample_dir}/flight_data.parquet")
    assert flights.rdd.getNumPartitions() > 2
    assert (
        session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "65536"
    )
    assert (
        int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        > 8
    )


def capture_revision_plans(
    spark, update_fn, source: str, table: str, old_row: dict, new_row: dict
) -> list[str]:
    update_fn(build.input_table(spark, source, [old_row]), 0, table)
    return capture_physical_plans(
        spark, lambda: update_fn(build.input_table(spark, source, [new_row]), 1, table)
    )


def test_delay_monitor_shuffles_flights_once_to_upsert_and_once_to_aggregate(
    spark, tmp_path
):
    table = str(tmp_path / "table")
    versions = (build.flight(), build.flight(ETD=1250))
    plans = capture_revision_plans(
        spark, update_delay_windows, "flight_data", table, *versions
    )
    assert count_shuffles_by("UFID", "".join(plans)) == 2


def test_bootstrap_resamples_avoid_shuffle_and_are_independent_of_chunk_size(
    spark, monkeypatch
):
    df = spark.range(40).selectExpr(
        "'p' AS k", "id % 11 AS b", "id AS x", "id * id % 7 AS y"
    )
    unchunked_df = bootstrap_correlation(df, "k", ["b"], "x", "y")
    assert (
        count_shuffles_by(
            "number", "".join(capture_physical_plans(spark, unchunked_df.collect))
        )
        == 0
    )
    monkeypatch.setattr("apron.operators.bootstrap._SLAB_BLOCKS", 4)
    (chunked_row,) = bootstrap_correlation(df, "k", ["b"], "x", "y").collect()
    assert chunked_row.conf_low < chunked_row.conf_high
    assert chunked_row[1:] == pytest.approx(unchunked_df.first()[1:])


@pytest.fixture
def busy_hour(spark):
    """Departures at 12:40, 12:45 and 12:50, and an observation for each minute of that hour."""
    flights = [build.flight(ETD=hhmm) for hhmm in (1240, 1245, 1250)]
    weather = [build.observation(minute) for minute in range(60)]
    stations = build.input_table(spark, "weather_airport_conn", [build.INCHEON_STATION])
    return (
        get_station_departures(
            build.input_table(spark, "flight_data", flights), stations
        ),
        select_model_observations(build.input_table(spark, "weather_infor", weather)),
    )


def test_lookback_window_is_aggregated_in_one_bin_with_inclusive_bounds(
    spark, busy_hour
):
    minute = F.minute("observed_at")
    windows = summarise_lookback(*busy_hour, F.count("*"), F.min(minute), F.max(minute))
    plan = "".join(capture_physical_plans(spark, windows.collect))
    assert set(re.findall(r"explode\(sequence\(.*?(\w+)#", plan)) == {"observed_at"}
    assert build.row_multiset(windows.drop("departs_at", "S")) == Counter(
        [(31, 10, 40), (31, 15, 45), (31, 20, 50)]
    )


def test_summary_aggregation_buffer_has_no_separate_count_for_mean(spark):
    df = build.make_df(
        spark, "k long, x double", [(1, 1.0), (1, 4.0), (1, None), (2, None)]
    )
    summaries = df.groupBy("k").agg(summarise("x").alias("summary"))
    plan = "".join(capture_physical_plans(spark, summaries.collect))
    assert set(re.findall(r"partial_.*\nAggregate Attributes \[(\d+)\]", plan)) == {"7"}
    assert build.row_multiset(summaries, "summary.n", "summary.mean_0") == Counter(
        [(2, 2.5), (0, None)]
    )


def test_find_invalid_rows_groups_only_candidates_and_compares_full_rows(spark):
    hash_collisions = [(1.0, None), (None, 1.0)]
    duplicates = [(0.0, math.nan), (-0.0, None)]
    rows = [
        (*row, build.LOADED_AT)
        for row in [*hash_collisions, *duplicates, (2.0, 2.0), (-3.0, 3.0)]
    ]
    raw_df = build.make_df(spark, "a double, b double, loaded_at timestamp_ntz", rows)
    invalid_df = find_invalid_rows(raw_df, {"negative": F.col("a") < 0})
    ops = get_plan_operators(capture_physical_plans(spark, invalid_df.collect)[-1])
    assert "Filter" in ops[ops.index("HashAggregate") : ops.index("SortMergeJoin")]
    assert sorted(
        (row.a, row.b, row.copies, row.rules) for row in invalid_df.collect()
    ) == [(-3.0, 3.0, 1, ["negative"]), (0.0, None, 2, ["repeated"])]


def test_highly_compressed_table_is_partitioned_by_row_count(spark, tmp_path):
    path = tmp_path / "flight_data.parquet"
    build.write_rows(path, "flight_data", [build.flight()] * 20_000)
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, path.stat().st_size - 1)
    session.conf.set(TASK_ROWS_SETTING, 1000)
    flights = read_input(session, str(tmp_path), "flight_data")
    rows_per_task = build.row_multiset(flights.select(F.spark_partition_id()))
    assert rows_per_task.total() == 20_000
    # The footer takes up half of this small file, so only half of the tasks receive rows.
    assert max(rows_per_task.values()) <= 3000
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "20"
    )


def test_status_history_prunes_target_airport_column(spark, pair_dir):
    plan = "".join(
        capture_physical_plans(
            spark, JOBS["flight_status_history"](spark, pair_dir).collect
        )
    )
    assert "RMK_KOR" in plan
    assert "target_airport" not in plan


@pytest.fixture(scope="module")
def daily_plans(spark, pair_dir) -> list[str]:
    return capture_physical_plans(
        spark, lambda: JOBS["daily_analytics"](spark, pair_dir)
    )


def test_daily_run_writes_without_release_partition_column(daily_plans):
    plans = "".join(daily_plans)
    assert "InsertIntoHadoopFsRelation" in plans and "release#" not in plans


def test_daily_statistics_use_only_simple_aggregates_on_stored_pairs(daily_plans):
    scan_plans = [
        plan
        for plan in daily_plans
        if re.search(r"ReadSchema: .*DELAY_TIME.*WS10", plan)
    ]
    aggregates = [
        set(re.findall(r"partial_(\w+)\(", plan))
        for plan in scan_plans
        if "partial_" in plan
    ]
    assert aggregates == [{"count", "sum", "min", "max"}] * 2
