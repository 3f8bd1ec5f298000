"""Gap filling, spike detection and percentiles for each station's per-minute time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.times import bin_start
from apron.operators.current import get_current_observations
from apron.operators.timeline import explode_overlapping_bins
from apron.schemas import MODEL_MEASURES
from apron.sources.tables import read_input

_SPIKE_CHECK_MEASURES = ("TA", "PA", "WS10")


def weather_gap_fill(weather: DataFrame, max_gap: int = 30) -> DataFrame:
    """Resample observations to one-minute intervals and linearly interpolate missing values.

    Gaps of more than ``max_gap`` minutes between rows, or between non-null values, are not filled.
    Neighbouring values are computed on the observed rows only, before missing minutes are added.
    """
    bin_window = Window.partitionBy("bin", "S")
    lookback_window = bin_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Look ahead with a preceding frame in descending order, which Spark evaluates in one pass.
    lookahead_window = bin_window.orderBy(F.desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    minute = F.col("minute")
    grid_minute = F.col("filled")

    neighbour_cols = {"next_minute": F.last(minute).over(lookahead_window)}
    for name in MODEL_MEASURES:
        non_null_minute = F.when(F.col(name).isNotNull(), minute)
        for suffix, window in (("from", lookback_window), ("to", lookahead_window)):
            neighbour_cols[f"{name}_{suffix}"] = F.last(name, True).over(window)
            neighbour_cols[f"{name}_{suffix}_minute"] = F.last(
                non_null_minute, True
            ).over(window)

    def interpolate(name: str) -> Column:
        start_value = F.col(f"{name}_from")
        end_value = F.col(f"{name}_to")
        start = F.col(f"{name}_from_minute")
        end = F.col(f"{name}_to_minute")
        interpolated = start_value + (end_value - start_value) * (
            grid_minute - start
        ) / (end - start)
        return (
            F.when(grid_minute == start, start_value)
            .when(end - start <= max_gap, interpolated)
            .alias(name)
        )

    next_minute = F.col("next_minute")
    fill_end = F.when(next_minute - minute <= max_gap, next_minute - 1).otherwise(
        minute
    )
    return (
        explode_overlapping_bins(
            get_current_observations(weather), "observed_at", max_gap
        )
        .withColumns(neighbour_cols)
        .filter("home")
        .withColumn("filled", F.explode(F.sequence(minute, fill_end)))
        .select(
            "S",
            bin_start(grid_minute).alias("TM"),
            (grid_minute == minute).alias("observed"),
            *map(interpolate, MODEL_MEASURES),
        )
    )


def detect_weather_sensor_spikes(
    weather: DataFrame,
    radius: int = 15,
    threshold: float = 100,
    min_neighbours: int = 5,
) -> DataFrame:
    """Return readings that deviate from the rolling median by more than ``threshold``.

    The window extends ``radius`` minutes either side of each reading. A spike can only occur in a
    time bin whose value range exceeds ``threshold``. This rules out most bins, so the expensive
    rolling median is computed only for the rest.
    """
    binned = explode_overlapping_bins(
        get_current_observations(weather), "observed_at", radius, 8 * radius
    )
    bin_window = Window.partitionBy("bin", "S")

    def mask_stable_bins(name: str) -> Column:
        value_range = F.max(name).over(bin_window) - F.min(name).over(bin_window)
        return F.when(value_range > threshold, F.col(name)).alias(name)

    candidate_cols = map(mask_stable_bins, _SPIKE_CHECK_MEASURES)
    id_cols = ["bin", "S", "home", "minute", "observed_at"]
    readings = binned.select(*id_cols, *candidate_cols).unpivot(
        id_cols, None, "measure", "reading"
    )

    rolling_window = (
        Window.partitionBy("bin", "S", "measure")
        .orderBy("minute")
        .rangeBetween(-radius, radius)
    )
    exceeds_threshold = F.abs(F.col("reading") - F.col("local_median")) > threshold
    return (
        readings.filter("reading IS NOT NULL")
        .withColumns(
            {
                "local_median": F.percentile("reading", 0.5).over(rolling_window),
                "neighbours": F.count("*").over(rolling_window),
            }
        )
        .filter(
            F.col("home") & (F.col("neighbours") >= min_neighbours) & exceeds_threshold
        )
        .select(
            "S",
            F.col("observed_at").alias("TM"),
            "measure",
            "reading",
            "local_median",
            "neighbours",
        )
    )


def weather_percentiles(weather: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles per station and measure.

    The relative rank error is 1 / ``accuracy``.
    """
    quantile_levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

    def build_percentile_struct(measure: str) -> Column:
        quantiles = F.percentile_approx(
            measure, list(quantile_levels.values()), accuracy
        )
        percentile_cols = [
            quantiles[index].alias(name) for index, name in enumerate(quantile_levels)
        ]
        return F.struct(F.count(measure).alias("observations"), *percentile_cols).alias(
            measure
        )

    return (
        get_current_observations(weather)
        .groupBy("S")
        .agg(*map(build_percentile_struct, [*MODEL_MEASURES, "L_VIS"]))
        .unpivot("S", None, "measure", "range")
        .select("S", "measure", "range.*")
        .filter("observations > 0")
    )


def run_weather_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample each station's time series to one-minute intervals, interpolating short gaps."""
    return weather_gap_fill(read_input(spark, input_dir, "weather_infor"))


def run_weather_sensor_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect temperature, pressure and wind speed spikes relative to the rolling median."""
    return detect_weather_sensor_spikes(read_input(spark, input_dir, "weather_infor"))


def run_weather_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of each weather measure per station."""
    return weather_percentiles(read_input(spark, input_dir, "weather_infor"))
