"""Test jobs with no reference SQL against brute-force implementations or holdout data."""

from collections import Counter
from contextlib import suppress
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pandas as pd
import pytest

from apron import sql
from apron.jobs import discover_jobs
from apron.plans.analytics.sql import FLIGHT_WEATHER
from apron.plans.models.delays import run_delay_cause_attribution
from apron.plans.weather.sql import FLIGHT_WEATHER_SUMMARY
from apron.schemas import AIRLINE, LOT, MODEL_MEASURES
from tests import brute_force
from tests.building import INCHEON_STATION, flight, observation, write_inputs
from tests.comparing import run_duckdb_query, get_reference_sql
from tests.side_by_side import run_concurrently

MEASURES = list(MODEL_MEASURES)
TERMS = ["const", *MEASURES]
MEASURED_FLIGHTS = (
    f"FROM {sql.FLIGHTS} WHERE delay IS NOT NULL AND AIRLINE_KOREAN <> 'nan'"
)
DATED_FLIGHTS = (
    f"FROM {sql.FLIGHTS} WHERE delay IS NOT NULL AND FLIGHT_DATE IS NOT NULL"
)
NAMED_SUMMARY = f"FROM ({FLIGHT_WEATHER_SUMMARY}) WHERE AIRLINE_KOREAN <> 'nan'"

# Random data has no signal to learn, so model accuracy is evaluated only on the sample tables.
ON_SAMPLES = pytest.mark.parametrize("input_dir", ["sample_dir"], indirect=True)


@pytest.fixture(scope="module")
def result_of(spark, input_dir):
    """Run the jobs with no reference SQL and return a function that gets a result by job name."""
    jobs = {
        name: job for name, job in discover_jobs().items() if not get_reference_sql(job)
    }
    futures = run_concurrently(
        lambda name: jobs[name](spark, input_dir).toArrow(), jobs
    )
    return lambda name: futures[name].result().to_pandas()


def select(input_dir: str, query: str) -> pd.DataFrame:
    return run_duckdb_query(input_dir, query).to_pandas()


def assert_quantiles(
    estimates, values: np.ndarray, levels: dict[str, float], tol: float
) -> None:
    for name, level in levels.items():
        assert estimates[name] in values
        assert np.mean(values < estimates[name]) <= level + tol
        assert np.mean(values <= estimates[name]) >= level - tol


@pytest.mark.parametrize(
    "job",
    ["airline_weather_regr", "ols_coefficient_table", "airline_weather_regr_text"],
)
def test_regression_table(result_of, input_dir, job):
    table = (
        result_of(job).set_index([AIRLINE, "x"]).replace("null", "nan").astype(float)
    )
    airline_groups = select(input_dir, FLIGHT_WEATHER).dropna().groupby(AIRLINE)
    assert len(table) == 5 * len(airline_groups)
    for airline, group in airline_groups:
        x = group[MEASURES].to_numpy()
        y = group.DELAY_TIME.to_numpy(float)
        brute_force.assert_least_squares(table.loc[airline].loc[TERMS], x, y)


def test_coefficients_and_fit_statistics_match_regression_table(result_of):
    table = result_of("ols_coefficient_table")
    coefs, stats = (
        result_of(job).set_index(AIRLINE).sort_index()
        for job in ("grouped_ols", "ols_fit_statistics")
    )
    np.testing.assert_allclose(
        coefs, table.pivot(index=AIRLINE, columns="x", values="coef")[TERMS]
    )
    np.testing.assert_allclose(stats, table.groupby(AIRLINE).first()[stats.columns])


def test_adjusted_delay_matches_ridge_solution(result_of, input_dir):
    flights = select(input_dir, MEASURED_FLIGHTS).dropna(
        subset=["AIRPORT", "FLIGHT_DATE"]
    )
    airline_dummies = pd.get_dummies(flights[AIRLINE], dtype=float)
    design = np.hstack(
        [
            airline_dummies,
            pd.get_dummies(flights.AIRPORT + flights.FLIGHT_DATE.astype(str)),
        ]
    )
    centred = (flights.delay - flights.delay.mean()).to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centred
    )
    airline_effects = effects[: airline_dummies.shape[1]]

    result = result_of("airline_adjusted_delay").set_index(AIRLINE).sort_index()
    np.testing.assert_allclose(
        result[["flights", "mean_delay"]],
        flights.groupby(AIRLINE).delay.agg(["size", "mean"]),
    )
    expected = (
        flights.delay.mean()
        + airline_effects
        - (airline_dummies @ airline_effects).mean()
    )
    np.testing.assert_allclose(result.adjusted_delay, expected, rtol=1e-4)


def test_holdout_errors(result_of, input_dir):
    flights = select(input_dir, NAMED_SUMMARY).dropna(subset=MEASURES)
    result = result_of("airline_regr_holdout").set_index(AIRLINE)
    assert set(result.index) == set(flights[AIRLINE])
    for airline, group in flights.groupby(AIRLINE):
        is_test = group.FLIGHT_DATE == flights.FLIGHT_DATE.max()
        train = group[~is_test]
        test = group[is_test]
        metrics = [np.nan] * 3
        if len(train) >= 10 and len(test):
            coefs = brute_force.fit_least_squares(
                train[MEASURES].to_numpy(), train.delay.to_numpy(float)
            )
            errors = test.delay - coefs[0] - test[MEASURES] @ coefs[1:]
            baseline_errors = test.delay - train.delay.mean()
            metrics = [
                np.sqrt(np.mean(errors**2)),
                np.mean(np.abs(errors)),
                np.sqrt(np.mean(baseline_errors**2)),
            ]
        np.testing.assert_allclose(
            result.loc[airline], [len(train), len(test), *metrics], 1e-6
        )


def test_robust_regression_minimises_huber_loss(result_of, input_dir):
    flights = select(input_dir, NAMED_SUMMARY).dropna(subset=MEASURES)
    result = result_of("airline_weather_robust_regr").set_index(AIRLINE)
    assert result.flights.to_dict() == flights.groupby(AIRLINE).size().to_dict()
    for airline, group in flights.groupby(AIRLINE):
        count, loss, intercept, *slopes = result.loc[airline]
        x = group[MEASURES].to_numpy()
        y = group.delay.to_numpy(float)
        min_loss = brute_force.min_huber_loss(x, y) if count >= 10 else np.nan
        np.testing.assert_allclose(
            [loss, brute_force.huber_loss(y - intercept - x @ slopes)], min_loss, 1e-6
        )


def test_bootstrap_intervals(result_of, input_dir):
    flights = select(input_dir, NAMED_SUMMARY).dropna(subset="WS10")
    result = result_of("airline_corr_bootstrap").set_index(AIRLINE)
    assert result.flights.to_dict() == flights.groupby(AIRLINE).size().to_dict()
    within_tolerance = []
    for airline, group in flights.groupby(AIRLINE):
        row = result.loc[airline]
        block_ids = group.groupby(["AIRPORT", "FLIGHT_DATE"]).ngroup().to_numpy()
        x = group.WS10.to_numpy()
        y = group.delay.to_numpy(float)
        assert row.blocks == block_ids.max() + 1
        if row.blocks < 5 or not (np.ptp(x) and np.ptp(y)):
            assert np.isnan([row.conf_low, row.conf_high]).all()
        else:
            assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
            within_tolerance.append(
                brute_force.is_near_bootstrap_interval(
                    row.conf_low, row.conf_high, x, y, block_ids
                )
            )
    assert np.mean(within_tolerance) >= 0.9


def test_airport_pagerank(result_of, input_dir):
    edges = select(
        input_dir,
        """SELECT BOARDING_KOR AS src, ARRIVED_KOR AS dst, count(DISTINCT UFID) AS weight
           FROM flight_data WHERE src <> dst AND 'nan' NOT IN (src, dst)
           GROUP BY ALL HAVING weight > 0""",
    )
    airports = sorted({*edges.src, *edges.dst})
    weights = edges.pivot(index="src", columns="dst", values="weight")
    weights = weights.reindex(index=airports, columns=airports).fillna(0)
    transitions = weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(airports))
    expected = np.linalg.matrix_power(
        0.85 * transitions.to_numpy() + 0.15 / len(airports), 500
    )[0]

    result = result_of("airport_pagerank").sort_values("place")
    np.testing.assert_allclose(result.score, expected, 5e-5)
    np.testing.assert_array_equal(result.links_out, (weights > 0).sum(axis=1))
    np.testing.assert_array_equal(result.links_in, (weights > 0).sum(axis=0))


def test_delay_quantiles(result_of, input_dir):
    flights = select(input_dir, MEASURED_FLIGHTS)
    groups = {"all": flights, **dict(list(flights.groupby(AIRLINE)))}
    result = result_of("delay_quantiles").fillna("all").set_index(AIRLINE)
    assert result.flights.to_dict() == {
        name: len(group) for name, group in groups.items()
    }
    for name, group in groups.items():
        assert_quantiles(
            result.loc[name],
            group.delay.to_numpy(),
            {"p50": 0.5, "p90": 0.9, "p99": 0.99},
            0.005,
        )


def test_weather_percentiles(result_of, input_dir):
    observations = select(input_dir, f"FROM {sql.OBSERVATIONS}")
    groups = (
        observations.melt("S", [*MEASURES, "L_VIS"]).dropna().groupby(["S", "variable"])
    )
    result = result_of("weather_percentiles").set_index(["S", "measure"])
    assert result.observations.to_dict() == groups.size().to_dict()
    for key, group in groups:
        assert_quantiles(
            result.loc[key],
            group.value.to_numpy(),
            {"p05": 0.05, "p50": 0.5, "p95": 0.95},
            0.01,
        )


def test_sketches_deduplicate_flights_across_hubs(result_of, input_dir):
    exact_counts = select(
        input_dir,
        """SELECT ['hub_day', 'hub', 'day', 'all'][1 + grouping(target_airport, FLIGHT_DATE)]
                      AS level,
                  target_airport, FLIGHT_DATE, count(*) AS row_count, count(DISTINCT UFID) AS truth
           FROM flight_data WHERE UFID IS NOT NULL AND FLIGHT_DATE IS NOT NULL
           GROUP BY CUBE (target_airport, FLIGHT_DATE)""",
    )
    joined = result_of("distinct_flights_sketch").merge(exact_counts, how="outer")
    assert (
        abs(joined.flights - joined.truth) <= np.maximum(0.05 * joined.truth, 2)
    ).all()


def test_field_inventory(result_of, input_dir):
    def flatten_fields(element, prefix=""):
        for tag, child in {
            c.tagName: c for c in element.childNodes if c.localName
        }.items():
            nested = list(flatten_fields(child, f"{prefix}{tag}/"))
            yield from nested or [
                (prefix + tag, "".join(c.data for c in child.childNodes) or None)
            ]

    pages = select(
        input_dir,
        """FROM timetable_pages UNION ALL BY NAME FROM parking_pages
           UNION ALL BY NAME SELECT *, 'airport_codes' AS feed FROM airport_code_pages""",
    )
    item_counts, rows = Counter(), []
    for page in pages.itertuples():
        with suppress(ExpatError):
            for item in minidom.parseString(page.payload or "").getElementsByTagName(
                "item"
            ):
                item_counts[page.feed] += 1
                rows += [
                    (page.feed, *field, page.run_ts) for field in flatten_fields(item)
                ]
    groups = pd.DataFrame(rows, columns=["feed", "path", "text", "run"]).groupby(
        ["feed", "path"]
    )
    expected = {
        key: (
            len(g),
            g.text.count(),
            g.text.nunique(),
            len(g) / item_counts[key[0]],
            g.run.min(),
            g.run.max(),
        )
        for key, g in groups
    }
    result = result_of("xml_field_inventory").itertuples(index=False)
    assert {row[:2]: row[2:] for row in result} == expected


@ON_SAMPLES
def test_weather_regimes_clustering_quality(result_of, input_dir):
    result = result_of("weather_regimes").sort_values(["S", "hour_start"])
    observations = select(input_dir, f"FROM {sql.OBSERVATIONS}").dropna(subset=MEASURES)
    hourly_groups = observations.groupby(["S", observations.observed_at.dt.floor("h")])
    means = hourly_groups[MEASURES].mean().to_numpy()
    np.testing.assert_allclose(result[MEASURES], means)

    points = (means - means.mean(axis=0)) / means.std(axis=0)
    labels = result.regime.to_numpy()
    distances = brute_force.squared_distances(points, labels)
    assert set(labels) == set(range(6))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.choose(labels, distances.T).sum() <= 1.15 * brute_force.best_k_means_cost(
        points, 6
    )


@ON_SAMPLES
def test_classifier_outperforms_base_rate_on_holdout_day(result_of, input_dir):
    flights = select(input_dir, DATED_FLIGHTS).set_index("UFID")
    is_long_delay = flights.delay >= 30
    is_test = flights.FLIGHT_DATE == flights.FLIGHT_DATE.max()
    result = result_of("long_delay_classifier").set_index("UFID")
    assert result.long_delay.to_dict() == is_long_delay[is_test].to_dict()

    def log_loss(probability) -> float:
        return -np.log(np.where(result.long_delay, probability, 1 - probability)).mean()

    ranks = result.probability.rank()[result.long_delay]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
    assert roc_auc >= 0.7
    assert log_loss(result.probability) < log_loss(is_long_delay[~is_test].mean())


@ON_SAMPLES
def test_forecast_outperforms_per_lot_mean_on_holdout_day(result_of, input_dir):
    hourly = select(
        input_dir,
        f"""SELECT {sql.LOT_KEY}, date_trunc('hour', read_at) AS hour_start, avg(cars / spaces) AS truth
            FROM {sql.PARKING_READINGS} GROUP BY ALL""",
    )
    train = hourly[hourly.hour_start < hourly.hour_start.max().normalize()]
    baseline = train.groupby(list(LOT)).truth.mean().rename("usual")
    result = (
        result_of("parking_forecast").merge(hourly, how="left").join(baseline, on=LOT)
    )
    assert len(result) == 24 * len(baseline)
    assert (result.forecast >= 0).all()
    np.testing.assert_allclose(result.actual, result.truth)
    assert (
        abs(result.forecast - result.actual).mean()
        <= 0.7 * abs(result.usual - result.actual).mean()
    )


def test_attributed_minutes_sum_to_delay(result_of, input_dir):
    result = result_of("delay_cause_attribution").set_index("UFID")
    flights = select(input_dir, DATED_FLIGHTS).set_index("UFID")
    assert result.delay.to_dict() == flights.delay.to_dict()
    attributions = result[["weather_minutes", "congestion_minutes", "airline_minutes"]]
    assert (attributions >= 0).all(axis=None)
    np.testing.assert_allclose(
        attributions.sum(axis=1), result.delay.clip(lower=0), atol=1e-9
    )


def test_synthetic_wind_delay_is_attributed_to_weather(spark, tmp_path):
    hours = range(12)
    windy = {hour: hour % 3 == 0 for hour in hours}
    input_dir = write_inputs(
        tmp_path,
        flight_data=[
            flight(str(h), STD=1200 + 100 * h, ETD=1205 + 100 * h + 40 * windy[h])
            for h in hours
        ],
        weather_infor=[observation(60 * h, WS10=100.0 * windy[h]) for h in hours],
        weather_airport_conn=[INCHEON_STATION],
    )
    result = run_delay_cause_attribution(spark, input_dir).toPandas()
    np.testing.assert_allclose(result.weather_minutes, result.delay - 5, atol=1e-9)
    np.testing.assert_allclose(result.airline_minutes, 5)
