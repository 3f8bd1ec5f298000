"""Route metrics, aggregated by origin and destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.geo import great_circle_km
from apron.functions.text import is_known_name
from apron.operators.current import get_current_flights
from apron.operators.lookups import get_positions_by_code, get_positions_by_place
from apron.schemas import AIRLINE
from apron.sources.tables import read_input, read_map_inputs

ROUTE_KEY = ("BOARDING_KOR", "ARRIVED_KOR")


def route_summary(flights: DataFrame, codes: DataFrame, coords: DataFrame) -> DataFrame:
    """Compute departure and airline counts, mean delay and great-circle distance per route."""
    airline = F.when(is_known_name(AIRLINE), F.col(AIRLINE))
    routes = (
        get_current_flights(flights)
        .filter("departs")
        .dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct(airline).alias("airlines"),
            F.avg("delay").alias("mean_delay"),
        )
    )
    positions = get_positions_by_place(codes, get_positions_by_code(coords)).select(
        "cityKor", "position"
    )
    return (
        routes.join(positions.toDF("BOARDING_KOR", "start"), "BOARDING_KOR", "left")
        .join(positions.toDF("ARRIVED_KOR", "end"), "ARRIVED_KOR", "left")
        .select(*routes.columns, great_circle_km("start", "end").alias("distance_km"))
    )


def find_busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all flight rows with a route.

    Route cardinality is low, so partial aggregation is as cheap as a sketch and gives exact counts.
    """
    counts = (
        flights.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("row_estimate"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_estimate")).scalar()
    )
    return with_total.filter(F.col("row_estimate") / F.col("total_rows") >= min_share)


def run_route_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each route for the map: departures, airlines, mean delay and distance."""
    return route_summary(*read_map_inputs(spark, input_dir))


def run_busiest_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the routes that account for a large share of all flight rows."""
    return find_busiest_routes(read_input(spark, input_dir, "flight_data"))
