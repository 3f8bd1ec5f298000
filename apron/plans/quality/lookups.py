"""Join key audits for the airport code, coordinate and station lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.text import clean_name
from apron.operators.rows import union_batches
from apron.sources.tables import read_inputs, read_map_inputs


def _explode_place_names(flights: DataFrame) -> DataFrame:
    return flights.select(
        F.explode(F.array("ARRIVED_KOR", "BOARDING_KOR")).alias("place")
    )


def find_lookup_mismatches(source_keys: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return source keys with zero or multiple lookup matches. Each input has a single column."""
    source_counts = (
        source_keys.toDF("value")
        .dropna()
        .groupBy("value")
        .agg(F.count("*").alias("uses"))
    )
    lookup_counts = (
        lookup_keys.toDF("value").groupBy("value").agg(F.count("*").alias("matches"))
    )
    return (
        source_counts.join(lookup_counts, "value", "left")
        .fillna(0, "matches")
        .filter("matches != 1")
        .select(F.col("value").cast("string").alias("lookup_value"), "matches", "uses")
    )


def suggest_airport_name_repairs(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Suggest an airport lookup entry for each place name that has no exact match.

    The ``rule`` is ``cleaned`` if the names match after cleaning, and otherwise ``suffix`` if the
    place matches the text after an entry's last slash, e.g. 김포 in 서울/김포.
    """
    place_counts = (
        _explode_place_names(flights)
        .dropna()
        .groupBy("place")
        .agg(F.count("*").alias("uses"))
    )
    unmatched = place_counts.join(
        codes, F.col("place") == F.col("cityKor"), "left_anti"
    )

    suffix = F.when(
        F.col("cleaned").contains("/"), F.substring_index("cleaned", "/", -1)
    )
    name_variants = (
        codes.dropna(subset=["cityKor", "cityCode"])
        .withColumn("cleaned", clean_name("cityKor"))
        .withColumn("suffix", suffix)
        .unpivot(["cityCode", "cityKor"], ["cleaned", "suffix"], "rule", "name")
    )
    candidates_by_rule = name_variants.groupBy("name", "rule").agg(
        F.count_distinct("cityCode").alias("candidates"),
        F.min(F.struct("cityCode", "cityKor")).alias("entry"),
    )
    suggestion = F.struct("rule", "candidates", "entry.cityCode", "entry.cityKor")
    suggestions = candidates_by_rule.groupBy("name").agg(
        F.max_by(suggestion, F.col("rule") == "cleaned").alias("best")
    )
    return (
        unmatched.withColumn("name", clean_name("place"))
        .join(suggestions, "name", "left")
        .select("place", "uses", "best.*")
        .fillna({"rule": "none", "candidates": 0})
    )


def run_dimension_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the join keys that would drop rows, produce nulls or duplicate rows in a lookup."""
    flights, codes, coords = read_map_inputs(spark, input_dir)
    weather, stations = read_inputs(
        spark, input_dir, "weather_infor", "weather_airport_conn"
    )
    lookups = {
        "place": (_explode_place_names(flights), codes.select("cityKor")),
        "coordinates": (codes.select("cityCode"), coords.select("iata_code")),
        "station": (flights.select("AIRPORT"), stations.select("AIRPORT_CODE")),
        "airport": (weather.select("S"), stations.select("S")),
    }
    audits = [
        find_lookup_mismatches(*join_sides).select(F.lit(name).alias("lookup"), "*")
        for name, join_sides in lookups.items()
    ]
    return union_batches(*audits)


def run_airport_name_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest an airport lookup entry for each place name that the route map can't match."""
    return suggest_airport_name_repairs(
        *read_inputs(spark, input_dir, "flight_data", "airport_codes")
    )
