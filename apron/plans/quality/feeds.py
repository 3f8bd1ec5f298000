"""Feed profiling and checks for data loss during ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import prevent_filter_pushdown, count_where, sum_where
from apron.functions.text import clean_name, normalize_place_name
from apron.functions.times import (
    minutes_between,
    observation_window,
    parse_minute_stamp,
)
from apron.operators.rows import union_batches
from apron.schemas import text_schema
from apron.sources.runs import (
    POLL_KEY,
    get_latest_attempts,
    parse_open_ended_pages,
    extract_records_until_empty,
)
from apron.sources.station_text import parse_station_text_lines
from apron.sources.tables import read_input, read_inputs
from apron.sources.xml_trees import ITEM_PATH, count_field_values
from apron.vocabulary import HUBS, LANDING_HUBS
from apron.workspace import materialize

_ENDPOINT_COLUMNS = ("BOARDING_KOR", "ARRIVED_KOR")


def xml_field_inventory(pages: DataFrame) -> DataFrame:
    """Count occurrences, non-null values and distinct values per feed and item field path."""
    value_counts = (
        pages.select("feed", "run_ts", F.inline(count_field_values(F.col("payload"))))
        .groupBy("feed", F.col("path").alias("field_path"), "text")
        .agg(
            F.sum("items").alias("items"),
            F.min("run_ts").alias("first"),
            F.max("run_ts").alias("last"),
        )
    )
    field_stats = value_counts.groupBy("feed", "field_path").agg(
        F.sum("items").alias("item_count"),
        sum_where(F.col("text").isNotNull(), "items").alias("filled_count"),
        F.count("text").alias("distinct_values"),
        F.min("first").alias("first_run"),
        F.max("last").alias("last_run"),
    )
    total_items = F.max("item_count").over(Window.partitionBy("feed"))
    return (
        field_stats.withColumn("share", F.col("item_count") / total_items)
        .filter(F.col("field_path") != ITEM_PATH)
        .select(
            "feed",
            "field_path",
            "item_count",
            "filled_count",
            "distinct_values",
            "share",
            "first_run",
            "last_run",
        )
    )


def compute_weather_window_coverage(pages: DataFrame) -> DataFrame:
    """Measure coverage of the requested observation window for each hourly weather request."""
    latest = get_latest_attempts(pages, POLL_KEY).select(*POLL_KEY, "payload")
    with_window = latest.withColumn("window", observation_window("run_ts"))
    is_valid_station_line = ~F.col("rejected") & (F.col("S") == F.col("request_key"))
    lines = parse_station_text_lines(with_window, keep_empty_pages=True).withColumn(
        "minute",
        prevent_filter_pushdown(
            F.when(is_valid_station_line, parse_minute_stamp("TM"))
        ),
    )
    minute = F.col("minute")
    start = F.col("window.start")
    end = F.col("window.end")
    minute_in_window = F.when(minute.between(start, end), minute)
    return lines.groupBy(
        *POLL_KEY, start.alias("window_start"), end.alias("window_end")
    ).agg(
        F.count_distinct(minute_in_window).alias("minutes_seen"),
        count_where(~minute.between(start, end)).alias("outside_lines"),
        count_where(F.col("line").isNotNull() & minute.isNull()).alias("bad_lines"),
        minutes_between(F.max(minute_in_window), end).alias("lag_minutes"),
    )


def compute_hub_spelling_loss(pages: DataFrame) -> DataFrame:
    """Count records reaching the raw table under three matching rules, per request date and hub.

    ``two_lists`` applies the hub filters of both the landing and load jobs, ``one_list`` applies
    only the load filter, and ``repaired`` applies the load filter to normalized names.
    """
    parsed = materialize(parse_open_ended_pages(pages, text_schema(_ENDPOINT_COLUMNS)))
    routes = (
        extract_records_until_empty(parsed, "request_key")
        .groupBy("request_key", *_ENDPOINT_COLUMNS)
        .count()
    )
    normalized_endpoints = F.array(
        *[normalize_place_name(clean_name(c)) for c in _ENDPOINT_COLUMNS]
    )

    hub, (boarding, arrival) = F.col("hub"), map(F.col, _ENDPOINT_COLUMNS)
    matches_hub = hub.isin(boarding, arrival)
    match_rules = {
        "two_lists": matches_hub
        & (boarding.isin(*LANDING_HUBS) | arrival.isin(*LANDING_HUBS)),
        "one_list": matches_hub,
        "repaired": F.array_contains("repaired_ends", hub),
    }
    return (
        routes.withColumn("repaired_ends", normalized_endpoints)
        .withColumn("hub", F.explode(F.lit(list(HUBS))))
        .groupBy("request_key", "hub")
        .agg(
            *[
                sum_where(rule, "count").alias(name)
                for name, rule in match_rules.items()
            ]
        )
    )


def run_xml_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the fields in the XML feeds to detect schema drift, such as new or misspelt fields."""
    timetables, parking, codes = read_inputs(
        spark, input_dir, "timetable_pages", "parking_pages", "airport_code_pages"
    )
    feeds = timetables, parking, codes.withColumn("feed", F.lit("airport_codes"))
    return xml_field_inventory(
        union_batches(*[df.select("feed", "run_ts", "payload") for df in feeds])
    )


def run_weather_window_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check weather response coverage to find lagging stations and incomplete hours."""
    return compute_weather_window_coverage(
        read_input(spark, input_dir, "weather_pages")
    )


def run_hub_spelling_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how many flights are dropped because of inconsistent hub name spellings."""
    return compute_hub_spelling_loss(
        read_input(spark, input_dir, "flight_status_pages")
    )
