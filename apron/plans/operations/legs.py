"""Merge each flight's departure and arrival reports into one leg."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import minutes_between
from apron.operators.current import get_current_flights
from apron.schemas import AIRLINE
from apron.sources.tables import read_input
from apron.vocabulary import ARRIVAL, DEPARTURE


def flight_legs(flights: DataFrame) -> DataFrame:
    """Return departure delay, arrival delay and recovered minutes per leg reported at either end.

    A flight ID concatenates the leg's date, reporting airport, other airport and flight number.
    Each leg therefore has at most one report per direction, so a single aggregation pairs them.
    """
    is_departure = F.col("departs")
    reporting_airport = F.substring("UFID", 9, 3)
    other_airport = F.substring("UFID", 12, 3)

    def get_reported_value(col_name: str, from_departure: bool) -> Column:
        return F.max(F.when(is_departure == from_departure, F.col(col_name)))

    airline = F.when(
        F.bool_or(is_departure), get_reported_value(AIRLINE, True)
    ).otherwise(F.max(AIRLINE))
    return (
        get_current_flights(flights)
        .filter(F.col("IO").isin(DEPARTURE, ARRIVAL) & (F.length("UFID") > 14))
        .groupBy(
            F.substring("UFID", 1, 8).alias("leg_day"),
            F.when(is_departure, reporting_airport)
            .otherwise(other_airport)
            .alias("origin"),
            F.when(is_departure, other_airport)
            .otherwise(reporting_airport)
            .alias("destination"),
            F.substr("UFID", F.lit(15)).alias("flight_no"),
        )
        .agg(
            airline.alias(AIRLINE),
            get_reported_value("scheduled_at", True).alias("scheduled_out"),
            get_reported_value("scheduled_at", False).alias("scheduled_in"),
            get_reported_value("delay", True).alias("departure_delay"),
            get_reported_value("delay", False).alias("arrival_delay"),
        )
        .withColumn("planned_minutes", minutes_between("scheduled_out", "scheduled_in"))
        .withColumn(
            "recovered_minutes", F.col("departure_delay") - F.col("arrival_delay")
        )
    )


def run_flight_legs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Separate each leg's departure delay from the time gained or lost en route."""
    return flight_legs(read_input(spark, input_dir, "flight_data"))
