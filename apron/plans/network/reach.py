"""Centrality, connectivity and reachability in the flight network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import count_where
from apron.functions.text import is_known_name, normalize_place_name
from apron.functions.times import hhmm_to_minutes, parse_hhmm
from apron.operators.graph import (
    connected_components,
    propagate_until_converged,
    pagerank,
)
from apron.operators.rows import drop_missing_key
from apron.plans.ingest.timetables import DOMESTIC_FEED, parse_timetable_services
from apron.schemas import AIRLINE
from apron.sources.tables import read_input
from apron.vocabulary import HUBS
from apron.workspace import materialize


def _build_route_edges(flights: DataFrame) -> DataFrame:
    """Return flight rows as ``src`` to ``dst`` edges, excluding unknown places and self-loops."""
    edges = flights.withColumnsRenamed({"BOARDING_KOR": "src", "ARRIVED_KOR": "dst"})
    return edges.filter(is_known_name("src") & is_known_name("dst")).filter(
        "src != dst"
    )


def _get_hub_source_nodes(
    edges: DataFrame, hubs: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return one traversal source node per group for each hub with an outgoing edge."""
    hub_edges = edges.filter(F.col("src").isin(*hubs))
    return hub_edges.selectExpr(*group_cols, "src AS hub", "src AS node").distinct()


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each place's in-degree, out-degree and PageRank weighted by distinct flight count."""
    flights_with_id = _build_route_edges(flights).filter("UFID IS NOT NULL")
    edges = materialize(
        flights_with_id.groupBy("src", "dst").agg(
            F.count_distinct("UFID").alias("weight")
        )
    )
    degrees = (
        edges.unpivot([], ["src", "dst"], "end", "node")
        .groupBy("node")
        .agg(
            count_where(F.col("end") == "src").alias("links_out"),
            count_where(F.col("end") == "dst").alias("links_in"),
        )
    )
    return pagerank(edges).join(degrees, "node").withColumnRenamed("node", "place")


def compute_hub_route_hops(flights: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Find the shortest path length (``legs``) and predecessor for each hub and reachable place.

    Ties are broken by the lexicographically smallest predecessor.
    """
    edges = materialize(_build_route_edges(flights).select("src", "dst").distinct())
    source_nodes = _get_hub_source_nodes(edges, hubs).withColumn(
        "label", F.expr("struct(0 AS legs, hub AS previous_place)")
    )
    next_label = F.expr("struct(label.legs + 1 AS legs, node AS previous_place)")
    reachable = propagate_until_converged(source_nodes, edges, [], next_label)
    return reachable.filter("node != hub").select(
        "hub", F.col("node").alias("place"), "label.*"
    )


def find_airline_network_components(flights: DataFrame) -> DataFrame:
    """Assign each place an airline serves to a connected component of that airline's network."""
    edges = drop_missing_key(_build_route_edges(flights), AIRLINE)
    return connected_components(edges, [AIRLINE]).withColumnRenamed("node", "place")


def timetable_earliest_arrival(
    services: DataFrame, hubs: Sequence[str] = HUBS, min_layover_minutes: int = 45
) -> DataFrame:
    """Find the earliest same-day arrival and its minimum leg count per date, hub and place.

    Each iteration adds one leg, so an arrival time is first reached with its minimum leg count.
    """
    legs = services.select(
        "service_date",
        normalize_place_name("startcity").alias("src"),
        normalize_place_name("arrivalcity").alias("dst"),
        parse_hhmm("domesticStartTime").alias("leaves"),
        parse_hhmm("domesticArrivalTime").alias("arrives"),
    )
    legs = materialize(legs.distinct().dropna().filter("leaves < arrives"))
    initial_label = F.expr("struct(-1 AS arrival_clock, 0 AS legs)")
    source_nodes = _get_hub_source_nodes(legs, hubs, "service_date").withColumn(
        "label", initial_label
    )

    layover_minutes = hhmm_to_minutes("leaves") - hhmm_to_minutes("label.arrival_clock")
    can_connect = (F.col("label.legs") == 0) | (layover_minutes >= min_layover_minutes)
    next_label = F.when(
        can_connect, F.expr("struct(arrives AS arrival_clock, label.legs + 1 AS legs)")
    )
    reachable = propagate_until_converged(
        source_nodes, legs, ["service_date"], next_label
    ).filter("node != hub")
    return reachable.select(
        "service_date", "hub", F.col("node").alias("place"), "label.*"
    )


def run_airport_pagerank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the places in the flight network by PageRank."""
    return airport_pagerank(read_input(spark, input_dir, "flight_data"))


def run_hub_route_hops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the fewest flights needed to get from each hub to every reachable place."""
    return compute_hub_route_hops(read_input(spark, input_dir, "flight_data"))


def run_airline_network_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return find_airline_network_components(read_input(spark, input_dir, "flight_data"))


def run_timetable_earliest_arrival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the earliest arrival from each hub at every place in the domestic timetable."""
    pages = read_input(spark, input_dir, "timetable_pages")
    return timetable_earliest_arrival(parse_timetable_services(pages, DOMESTIC_FEED))
