"""Test join, timeline and graph operators against brute-force implementations.

The random inputs include skewed keys and nulls.
"""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from apron.operators import graph, lookups, rows, timeline
from apron.operators.current import get_current_observations
from apron.operators.dedupe import upsert_by_key
from apron.operators.nearest import find_nearest_sites
from apron.operators.ranking import count_in_range
from apron.operators.weather_joins import join_weather_lookback
from apron.plans.analytics.flight_weather import flight_weather
from apron.plans.network.reach import compute_hub_route_hops
from tests.building import (
    INCHEON_STATION,
    NOON,
    row_multiset,
    flight,
    make_df,
    input_table,
    observation,
)


@pytest.fixture
def chance():
    return random.Random(0)


def at(minutes: int):
    return NOON + timedelta(minutes=minutes)


@pytest.mark.parametrize("minutes", [0, 7, 30])
def test_lookback_join_matches_brute_force(spark, chance, minutes):
    flights, weather = (
        [
            (chance.choice([1, 1, 1, 2, None]), at(chance.randrange(660, 780)))
            for _ in range(150)
        ]
        for _ in range(2)
    )
    joined_df = join_weather_lookback(
        make_df(spark, "S long, departs_at timestamp_ntz", [*flights, (1, None)]),
        make_df(spark, "S long, observed_at timestamp_ntz", [*weather, (1, None)]),
        minutes,
    )
    assert row_multiset(joined_df, "S", "departs_at", "observed_at") == Counter(
        (station, departs_at, observed_at)
        for station, departs_at in flights
        for weather_station, observed_at in weather
        if station
        and station == weather_station
        and timedelta() <= departs_at - observed_at <= timedelta(minutes=minutes)
    )


def test_midnight_rollover_joins_next_day_weather(spark):
    tables = (
        input_table(spark, "flight_data", [flight(STD=2350, ETD=10)]),
        input_table(spark, "weather_infor", [observation(-715), observation(725)]),
        input_table(spark, "weather_airport_conn", [INCHEON_STATION]),
    )
    assert set(row_multiset(flight_weather(*tables), "DELAY_TIME", "TM")) == {
        (-1420, at(-715))
    }
    assert set(
        row_multiset(flight_weather(*tables, rollover=True), "DELAY_TIME", "TM")
    ) == {(20, at(725))}


def test_asof_join_matches_across_multi_day_gaps(spark, chance):
    states = {
        (chance.choice([1, 2]), at(chance.randrange(0, 40_000, 500))) for _ in range(20)
    }
    events = [
        (chance.choice([1, 2, 3, None]), at(chance.randrange(-500, 50_000, 250)))
        for _ in range(300)
    ]
    joined_df = timeline.join_asof(
        make_df(spark, "k int, asked timestamp_ntz", events),
        make_df(spark, "k int, known timestamp_ntz", list(states)),
        ["k"],
        "asked",
        "known",
    )
    assert row_multiset(joined_df, "k", "asked", "known") == Counter(
        (
            key,
            event_time,
            max((t for k, t in states if k == key and t <= event_time), default=None),
        )
        for key, event_time in events
    )


def test_intervals_merge_across_day_boundaries(spark):
    offsets = [
        (0, 0),
        (15, 15),
        (31, 31),
        (700, 4000),
        (2000, 2000),
        (4010, 4010),
        (9000, 9000),
    ]
    intervals = [(1, at(start), at(end), 1) for start, end in offsets]
    schema = "k int, started_at timestamp_ntz, ended_at timestamp_ntz, n long"
    merged_df = timeline.merge_intervals(
        make_df(spark, schema, intervals), ["k"], 15, {"n": F.sum}
    )
    expected = [(0, 15, 2), (31, 31, 1), (700, 4010, 3), (9000, 9000, 1)]
    assert row_multiset(merged_df) == Counter(
        (1, at(start), at(end), n) for start, end, n in expected
    )


@pytest.mark.parametrize("reach", [(45, 180), (-7, 3), (0, 0)])
def test_range_counts_match_brute_force(spark, chance, reach):
    def random_point() -> tuple:
        return chance.choice("aab"), chance.randrange(-200, 200), chance.randrange(8)

    probes = [(*random_point(), probe_id) for probe_id in range(200)]
    points = [(*random_point(), chance.randrange(1, 4)) for _ in range(400)]
    counts_df = count_in_range(
        make_df(spark, "k string, x long, y long, number int", probes),
        make_df(spark, "k string, x long, y long, weight long", points),
        ["k"],
        reach,
    )
    expected = set()
    for key, x, y, probe_id in probes:
        if matches := [
            p for p in points if p[0] == key and reach[0] <= p[1] - x <= reach[1]
        ]:
            expected.add(
                (
                    probe_id,
                    sum(p[3] for p in matches),
                    sum(p[3] for p in matches if p[2] < y),
                )
            )
    assert (
        set(row_multiset(counts_df.groupBy("number").sum("near", "below"))) == expected
    )


@pytest.mark.parametrize("site_count", [1, 200])
def test_nearest_site_matches_brute_force(spark, chance, site_count):
    def random_position() -> tuple[float, float]:
        return chance.uniform(-90, 90), chance.uniform(-180, 180)

    def to_cartesian(position) -> tuple:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    site_positions = [(0.0, 179.9), *(random_position() for _ in range(site_count - 1))]
    sites = list(enumerate(site_positions * 2))
    places = list(
        enumerate(
            [
                (0.0, -179.9),
                (0.0, -0.1),
                (90.0, 0.0),
                *(random_position() for _ in range(60)),
            ]
        )
    )
    position_field = "position struct<lat: double, lon: double>"
    nearest_df = find_nearest_sites(
        make_df(spark, f"place int, {position_field}", places),
        make_df(spark, f"site int, {position_field}", sites),
        "place",
        "site",
    )
    assert set(row_multiset(nearest_df, "place", "site")) == {
        (
            place,
            min(
                (math.dist(to_cartesian(pos), to_cartesian(site_pos)), site)
                for site, site_pos in sites
            )[1],
        )
        for place, pos in places
    }


def test_pagerank_matches_linear_system_solution(spark, chance):
    weights = {
        (chance.randrange(12), chance.randrange(30)): chance.randrange(1, 500)
        for _ in range(70)
    }
    weights |= {(0, 40): 1, (40, 41): 1, (41, 40): 1, (50, 51): 1}
    edges_df = make_df(
        spark,
        "src int, dst int, weight long",
        [(*edge, w) for edge, w in weights.items()],
    )
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert dict(graph.pagerank(edges_df).collect()) == pytest.approx(
        dict(zip(nodes, scores, strict=True)), rel=5e-5
    )


def test_connected_components_span_long_chains_within_each_key(spark):
    chain = [("a", node, node + 1) for node in range(150)]
    edges_df = make_df(
        spark, "k string, src int, dst int", [*chain, ("a", 901, 900), ("b", 150, 900)]
    )
    components_df = graph.connected_components(edges_df, ["k"])
    expected = {("a", 0, 151): 151, ("a", 900, 2): 2, ("b", 150, 2): 2}
    assert row_multiset(components_df, "k", "component", "component_size") == Counter(
        expected
    )


def test_route_hops_have_no_depth_limit(spark):
    airports = ["인천", *"abcdefghijkl"]
    legs = [
        flight(BOARDING_KOR=a, ARRIVED_KOR=b) for a, b in pairwise([*airports, "인천"])
    ]
    hops_df = compute_hub_route_hops(input_table(spark, "flight_data", legs))
    assert set(row_multiset(hops_df)) == {
        ("인천", b, n, a) for n, (a, b) in enumerate(pairwise(airports), 1)
    }


def test_upsert_prefers_new_rows_and_is_idempotent(spark):
    updates_df = make_df(spark, "k string, v int", [("a", 1), ("a", 2), (None, 3)])
    existing_df = make_df(
        spark, "k string, v int", [("a", 9), (None, 9), ("b", 4), ("b", None)]
    )
    merged_df = upsert_by_key(updates_df, existing_df, ["k"])
    assert (
        row_multiset(merged_df)
        == row_multiset(upsert_by_key(updates_df, merged_df, ["k"]))
        == Counter([("a", 2), (None, 3), ("b", 4)])
    )


def test_observation_tie_break_treats_nan_as_null(spark):
    observations = [
        observation(TA=math.nan),
        observation(TA=1.0),
        observation(1, TA=math.nan),
    ]
    assert set(
        row_multiset(
            get_current_observations(input_table(spark, "weather_infor", observations)),
            "TA",
        )
    ) == {(1.0,), (None,)}


def test_explode_by_hub_emits_one_row_per_flight_and_hub(spark):
    routes = [("인천", "제주"), ("제주", "제주"), ("김포", "부산"), (None, "서울/김포")]
    exploded_df = rows.explode_by_hub(
        make_df(spark, "BOARDING_KOR string, ARRIVED_KOR string", routes)
    )
    assert row_multiset(exploded_df, "target_airport") == Counter(
        {("인천",): 1, ("제주",): 2, ("서울/김포",): 1}
    )


def test_projections_handle_missing_columns(spark):
    df = make_df(spark, "b string, a string", [(None, "x")])
    assert rows.select_existing_columns(df, ["a", "z", "b"]).first() == ("x", None)
    assert rows.select_with_default(df, ["a", "z", "b"]).first() == ("x", "", "")


def test_origin_is_arrival_airport_unless_swapped(spark):
    route_df = make_df(
        spark, "ARRIVED_CODE string, BOARDING_CODE string", [("CJU", "???")]
    )
    coords_df = input_table(
        spark, "airport_coordinates", [{"iata_code": "CJU", "latitude_deg": 33.5}]
    )
    for swap_ends, expected in ((False, (33.5, None)), (True, (None, 33.5))):
        enriched_df = lookups.attach_coordinates(route_df, coords_df, swap_ends)
        assert enriched_df.select("origin_lat", "destination_lat").first() == expected
