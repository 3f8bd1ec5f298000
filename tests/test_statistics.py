"""Tests for correlation, regression and resampling against NumPy and statistical tables."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apron.operators import regression
from apron.operators.bootstrap import bootstrap_correlation
from apron.operators.correlation import grouped_correlation
from apron.operators.linear_models import f_survival, pseudo_inverse, t_critical
from apron.operators.moments import (
    estimate_origin,
    pool_summaries,
    summarise,
    summarise_groups,
)
from apron.operators.robust_regression import fit_grouped_huber
from apron.plans.analytics.airline_weather import (
    airline_weather_corr,
    airline_weather_regr,
    cast_all_to_string,
    build_correlation_table,
    delay_weather_summaries,
)
from apron.plans.analytics.flight_weather import run_flight_weather
from apron.schemas import AIRLINE, MODEL_MEASURES
from apron.sources.tables import read_weather_inputs
from tests import brute_force
from tests.building import make_df

XY_SCHEMA = "k string, a double, b double, y double"


def make_point_rows(key: str, *columns) -> list[tuple]:
    return [(key, *map(float, values)) for values in zip(*columns, strict=True)]


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 12.706205), (10, 2.228139), (120, 1.979930), (10**12, 1.959964)],
)
def test_student_t_critical_values(degrees, critical):
    assert t_critical(0.05, degrees) == pytest.approx(critical, rel=1e-6)


@given(st.floats(0, 500), st.integers(1, 10**15))
def test_f_survival_matches_closed_form_for_two_numerator_dof(statistic, degrees):
    expected = math.exp(-degrees / 2 * math.log1p(2 * statistic / degrees))
    assert f_survival(statistic, 2, degrees) == pytest.approx(expected, rel=1e-6, abs=0)


@pytest.mark.parametrize("t", [0.5, 2, 30])
def test_student_t_tail_converges_to_normal(t):
    normal_tail = math.erfc(t / math.sqrt(2))
    assert f_survival(t * t, 1, 10**12) == pytest.approx(normal_tail, rel=1e-6, abs=0)


def test_f_survival_matches_reference_table_and_underflows_to_zero():
    assert f_survival(2.866081, 4, 20) == pytest.approx(0.05, rel=1e-5)
    assert f_survival(1e4, 4, 10**6) == 0


@given(st.integers(0, 1000), st.integers(1, 6))
def test_pseudo_inverse_matches_numpy(seed, num_rows):
    data = np.random.default_rng(seed).integers(-3, 4, (num_rows, 4)) * [
        1.0,
        10.0,
        0.0,
        1.0,
    ]
    inverse, rank = pseudo_inverse(data.T @ data)
    assert rank == np.linalg.matrix_rank(data)
    np.testing.assert_allclose(
        inverse, np.linalg.pinv(data.T @ data, 1e-12), 1e-6, 1e-9
    )


def test_correlation_is_pairwise_and_null_where_undefined(spark):
    rows = [
        ("p", 1.0, 0.1, 1.0),
        ("p", 2.0, 0.1, 3.0),
        ("p", 3.0, 0.1, 2.0),
        ("p", 9.0, 5.0, None),
    ]
    rows += [("p", math.nan, None, 7.0), ("single", 1.0, 1.0, 1.0)]
    actual = grouped_correlation(
        make_df(spark, XY_SCHEMA, rows).repartition(3), "k", "y", ["a", "b"]
    )
    assert actual.orderBy("k").collect() == [
        ("p", 5, pytest.approx(0.5), None),
        ("single", 1, None, None),
    ]


def test_pooled_moments_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=300)
    y = rng.normal(size=300)
    group_ids = rng.integers(40, size=300)
    grouped = make_df(
        spark, XY_SCHEMA, make_point_rows("p", x + 1e9, group_ids, y)
    ).groupBy("k", "b")
    pooled = (
        pool_summaries(grouped.agg(summarise("a", "y").alias("summary")), ["k"], 2)
        .first()
        .summary
    )
    expected = np.cov(x, y, bias=True)
    assert (pooled.n, pooled.cov_0_0, pooled.cov_0_1) == pytest.approx(
        (300, *expected[0]), abs=1e-6
    )


def assert_close(actual, expected, *keys: str) -> None:
    """Assert that two DataFrames are approximately equal, including their struct fields."""
    frames = [
        df.orderBy(*keys).toArrow().flatten().to_pandas() for df in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("centre", [0.0, 1e7, -1e300])
def test_summaries_are_independent_of_origin(spark, centre):
    a, b, y = np.random.default_rng(3).normal(size=(3, 50))
    rows = (
        make_point_rows("near", a, b, y)
        + make_point_rows("far", a + 1e7, b, y)
        + make_point_rows(None, a, b, y + 1e6)
    )
    rows += make_point_rows("constant", 0 * a + 0.1, b, y) + make_point_rows(
        "narrow", 5 + a / 1e6, b, y
    )
    rows += [
        ("near", None, 9.0, 1.0),
        ("near", 9.0, None, 1.0),
        ("near", 9.0, 9.0, None),
    ]
    rows += [("empty", None, 1.0, None), ("endless", math.inf, math.nan, 1.0)]
    df = make_df(spark, XY_SCHEMA, rows)
    summary_columns = {"of_a": ["a", "y"], "of_b": ["b", "y"]}
    actual = summarise_groups(
        df, "k", summary_columns, {"a": centre, "b": 0.5, "y": -1.0}
    )
    assert_close(actual, summarise_groups(df, "k", summary_columns), "k")


def test_estimated_origin_is_always_finite(spark):
    rows = [("p", a, None, math.nan) for a in (-math.inf, 1.0, 2.0, 1e9, None)]
    assert estimate_origin(make_df(spark, XY_SCHEMA, rows), ["a", "b", "y"]) == {
        "a": 2,
        "b": 0,
        "y": 0,
    }
    assert estimate_origin(make_df(spark, XY_SCHEMA, []), ["a"]) == {"a": 0}


def test_airline_weather_statistics_match_centred_moment_results(spark, input_dir):
    joined_df = run_flight_weather(spark, input_dir)
    model_args = (AIRLINE, "DELAY_TIME", MODEL_MEASURES)
    correlations = grouped_correlation(joined_df, *model_args).select(
        *MODEL_MEASURES, AIRLINE
    )
    assert_close(airline_weather_corr(joined_df), correlations, AIRLINE)
    coefficients = regression.ols_coefficient_table(joined_df, *model_args)
    assert_close(airline_weather_regr(joined_df), coefficients, AIRLINE, "x")


def test_correlation_is_shift_invariant(spark, odd_dir):
    flights, weather, stations = read_weather_inputs(spark, odd_dir)
    weather = weather.withColumn("PA", F.col("TA") + 1e10)
    correlations = build_correlation_table(
        delay_weather_summaries(flights, weather, stations)
    ).toPandas()
    np.testing.assert_allclose(correlations.PA, correlations.TA, 1e-6)


def test_ols_handles_degenerate_groups(spark):
    a = np.arange(8.0)
    noise = np.array([1, -1, 2, 0, -2, 1, 0, 3])
    groups = {
        "ordinary": (a, a**2, a + noise),
        "collinear": (a, 2 * a + 1, a + noise),
        "one constant": (a, np.full(8, 0.1), noise),
        "all constant": (np.full(8, 0.1), np.full(8, 7), noise),
        "constant outcome": (a, a**2, np.full(8, 0.3)),
        "perfect": (a, a**2, 3 * a + 1),
        "single": ([1], [2], [3]),
    }
    rows = [
        row for key, columns in groups.items() for row in make_point_rows(key, *columns)
    ]
    df = make_df(spark, XY_SCHEMA, [*rows, ("incomplete", None, 1.0, 1.0)])
    coefficients = regression.ols_coefficient_table(df, "k", "y", ["a", "b"]).toPandas()
    assert set(coefficients.k) == set(groups)
    for key, (*xs, y) in groups.items():
        actual = (
            coefficients[coefficients.k == key].set_index("x").loc[["const", "a", "b"]]
        )
        brute_force.assert_least_squares(
            actual, np.column_stack(xs), np.array(y, float)
        )


def test_string_cast_formats_missing_and_infinite_values(spark):
    df = make_df(
        spark, "a double, b double, c double, n long", [(-math.inf, math.nan, None, 12)]
    )
    assert cast_all_to_string(df).first() == ("inf", "null", "null", "12")


def test_huber_fit_minimises_loss(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(10_000, 5, 40)
    b = rng.normal(size=40)
    groups = {
        "few outliers": (a, b, 2 * b + rng.standard_cauchy(40)),
        "only outliers": (a[:10], b[:10], rng.normal(0, 300, 10)),
        "collinear": (a, 3 * a, rng.normal(0, 30, 40)),
        "constant": (a, b, np.full(40, 7.0)),
    }
    rows = [
        row for key, columns in groups.items() for row in make_point_rows(key, *columns)
    ]
    fits = {
        fit.k: fit
        for fit in fit_grouped_huber(
            make_df(spark, XY_SCHEMA, rows), "k", "y", ["a", "b"], 10
        ).collect()
    }
    assert fits["constant"].loss == 0
    for key, (*xs, y) in groups.items():
        fit, x = fits[key], np.column_stack(xs)
        assert fit.loss == pytest.approx(
            brute_force.huber_loss(y - fit.intercept - x @ fit.slopes)
        )
        assert fit.loss == pytest.approx(
            brute_force.min_huber_loss(x, y), abs=1e-9, rel=1e-6
        )


def test_bootstrap_interval_approximates_reference_and_is_deterministic(spark):
    rng = np.random.default_rng(2)
    block_ids = np.repeat(np.arange(7), [1, 2, 3, 5, 8, 13, 21])
    x = rng.normal(size=7)[block_ids] + rng.normal(size=block_ids.size)
    y = x + rng.normal(size=7)[block_ids] + rng.normal(size=block_ids.size)
    rows = (
        make_point_rows("many", x, block_ids, y)
        + make_point_rows("few", x, block_ids % 4, y)
        + make_point_rows("flat", x, block_ids, 0 * y)
    )

    def compute_intervals(num_partitions: int) -> dict:
        df = make_df(spark, XY_SCHEMA, rows).repartition(num_partitions)
        results = bootstrap_correlation(df, "k", ["b"], "a", "y").collect()
        return {row.k: (row.conf_low, row.conf_high) for row in results}

    intervals = compute_intervals(1)
    assert intervals["few"] == intervals["flat"] == (None, None)
    assert brute_force.is_near_bootstrap_interval(*intervals["many"], x, y, block_ids)
    assert compute_intervals(5)["many"] == pytest.approx(intervals["many"])
