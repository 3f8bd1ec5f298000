"""Station outages and low-visibility periods, their impact on flights, and fallback stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import count_where, sum_where
from apron.functions.times import add_minutes, minutes_between
from apron.operators.current import (
    get_current_flights,
    get_current_observations,
    filter_timestamped_observations,
)
from apron.operators.lookups import (
    get_positions_by_code,
    get_primary_stations,
    get_station_listings,
)
from apron.operators.nearest import find_nearest_sites
from apron.operators.timeline import range_join, merge_intervals, with_previous_value
from apron.sources.tables import read_input, read_weather_inputs
from apron.workspace import materialize


def _aggregate_station_traffic(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate flights per station and scheduled minute, across all of the station's airports."""
    return (
        get_current_flights(flights)
        .join(get_station_listings(stations).distinct(), "AIRPORT")
        .groupBy("S", "scheduled_at")
        .agg(
            F.count("*").alias("flights"),
            count_where(F.col("cancelled")).alias("cancelled"),
            F.count("delay").alias("measured"),
            F.sum("delay").alias("delay_minutes"),
        )
        .filter("scheduled_at IS NOT NULL")
    )


def weather_outages(
    flights: DataFrame, weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each gap in a station's time series with the number of flights scheduled during it.

    Observations and flights are unioned into one timeline and grouped by previous observation.
    Each gap's group holds any flights at unobserved minutes and the observation that ends the gap.
    """
    observations = filter_timestamped_observations(weather).selectExpr(
        "S", "observed_at AS time", "observed_at"
    )
    traffic = _aggregate_station_traffic(flights, stations).selectExpr(
        "S", "scheduled_at AS time", "flights"
    )
    timeline = materialize(
        observations.unionByName(traffic, allowMissingColumns=True)
        .groupBy("S", "time")
        .agg(
            F.max("observed_at").alias("observed_at"), F.sum("flights").alias("flights")
        )
    )
    gap_start = add_minutes("previous", 1)
    gap_flight_count = sum_where(F.col("observed_at").isNull(), "flights")
    gaps = (
        with_previous_value(timeline, ["S"], "time", "observed_at")
        .filter(
            F.col("previous").isNotNull() & ~gap_start.eqNullSafe(F.col("observed_at"))
        )
        .groupBy("S", "previous")
        .agg(F.max("observed_at").alias("resumed"), gap_flight_count.alias("flights"))
    )
    return gaps.filter("resumed IS NOT NULL").select(
        "S",
        gap_start.alias("gap_start"),
        add_minutes("resumed", -1).alias("gap_end"),
        minutes_between(gap_start, "resumed").alias("missing_minutes"),
        "flights",
    )


def low_visibility_impact(
    flights: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    threshold_metres: float = 1000,
    max_gap: int = 10,
) -> DataFrame:
    """Find periods with visibility below ``threshold_metres`` and summarise the affected flights.

    Each period includes its scheduled flight count, cancellation count and mean delay.
    """
    low_visibility = get_current_observations(weather).filter(
        (F.col("L_VIS") >= 0) & (F.col("L_VIS") < threshold_metres)
    )
    point_intervals = low_visibility.selectExpr(
        "S", "observed_at AS started_at", "observed_at AS ended_at", "L_VIS AS min_vis"
    )
    periods = materialize(
        merge_intervals(point_intervals, ["S"], max_gap, {"min_vis": F.min})
    )

    traffic = _aggregate_station_traffic(flights, stations)
    flight_stats = (
        range_join(
            periods, traffic, ["S"], ("started_at", "ended_at"), "scheduled_at", 60
        )
        .groupBy("S", "started_at")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
            F.try_divide(F.sum("delay_minutes"), F.sum("measured")).alias("mean_delay"),
        )
    )
    return periods.join(flight_stats, ["S", "started_at"], "left").fillna(
        0, ["flights", "cancelled"]
    )


def nearest_station(
    flights: DataFrame, weather: DataFrame, stations: DataFrame, coords: DataFrame
) -> DataFrame:
    """Find the nearest airport with observations for each reporting airport that has none."""
    active_stations = stations.join(weather.select("S").distinct(), "S", "left_semi")
    positions = get_positions_by_code(coords).withColumnRenamed("iata_code", "AIRPORT")
    airports = materialize(
        flights.filter("AIRPORT IS NOT NULL")
        .groupBy("AIRPORT")
        .agg(F.count("*").alias("flight_rows"))
        .join(get_primary_stations(active_stations), "AIRPORT", "full")
        .join(positions, "AIRPORT", "left")
    )
    unmatched_airports = airports.filter("S IS NULL").drop("S")
    site = F.struct(F.col("AIRPORT").alias("station_airport"), "S").alias("site")
    candidate_sites = airports.dropna(subset=["S", "position"]).select(site, "position")
    nearest_sites = find_nearest_sites(
        unmatched_airports.dropna(subset="position"), candidate_sites, "AIRPORT", "site"
    )
    return unmatched_airports.join(nearest_sites, "AIRPORT", "left").select(
        "AIRPORT", "flight_rows", "site.*", "distance_km"
    )


def run_weather_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the gaps in each station's time series and count the flights scheduled during them."""
    return weather_outages(*read_weather_inputs(spark, input_dir))


def run_low_visibility_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each station's low-visibility periods, with the delays and cancellations during them."""
    return low_visibility_impact(*read_weather_inputs(spark, input_dir))


def run_nearest_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find a fallback weather station for every airport that has no observations of its own."""
    coords = read_input(spark, input_dir, "airport_coordinates")
    return nearest_station(*read_weather_inputs(spark, input_dir), coords)
