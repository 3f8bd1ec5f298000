"""Validation, compaction and history of the append-only raw tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.functions.columns import nan_to_null
from apron.functions.text import is_known_name
from apron.functions.times import (
    extract_date,
    is_valid_hhmm,
    parse_minute_stamp,
    parse_second_stamp,
)
from apron.operators.current import (
    filter_identified_flights,
    filter_timestamped_observations,
)
from apron.operators.dedupe import deduplicate_by_key
from apron.operators.join_sides import hint_sort_merge, allow_skew_split
from apron.operators.rows import union_batches
from apron.schemas import AIRLINE, LOT, MODEL_MEASURES, WEATHER_MEASURES
from apron.sinks.tables import replace_table, stage_parquet
from apron.sources.tables import (
    read_validated_inputs,
    read_input,
    scan_or_empty,
    table_path,
)
from apron.workspace import resolve_output_folder

Rules = Mapping[str, Column]


def _violates(constraint: Column) -> Column:
    return ~constraint.eqNullSafe(True)


def build_flight_rules() -> Rules:
    """Return the violation predicates for raw flight rows."""
    return {
        "no_id": _violates(is_known_name("UFID")),
        "no_airline": _violates(is_known_name(AIRLINE)),
        "no_date": F.col("FLIGHT_DATE").isNull(),
        "bad_clock": _violates(is_valid_hhmm("STD") & is_valid_hhmm("ETD")),
        "zero_clock": (F.col("STD") == 0) | (F.col("ETD") == 0),
    }


def build_weather_rules() -> Rules:
    """Return the violation predicates for raw weather rows with a ``listed`` station flag."""
    return {
        "bad_time": parse_minute_stamp("TM").isNull(),
        "no_measure": F.expr(" OR ".join(f"{name} IS NULL" for name in MODEL_MEASURES)),
        "unknown_station": _violates(F.col("listed")),
    }


def build_parking_rules() -> Rules:
    """Return the violation predicates for raw parking rows."""
    occupied = F.col("parkingOccupiedSpace")
    total = F.col("parkingTotalSpace")
    return {
        "no_lot": F.col(LOT[0]).isNull() | F.col(LOT[1]).isNull(),
        "bad_time": parse_second_stamp("datetm").isNull(),
        "bad_count": _violates((occupied >= 0) & (total > 0)),
        "over_capacity": (total > 0) & (occupied > total),
    }


def _find_violation_candidates(
    df: DataFrame, data_columns: Sequence[str], rules: Rules
) -> DataFrame:
    """Return rows that violate a rule or share their ``data_columns`` hash with another row."""
    hashed = df.withColumn("_hash", F.xxhash64(*data_columns))
    duplicate_hashes = (
        hashed.groupBy("_hash")
        .agg((F.count("*") > 1).alias("_shared"))
        .filter("_shared")
    )
    flagged = hashed.join(
        hint_sort_merge(allow_skew_split(duplicate_hashes)), "_hash", "left"
    )
    return flagged.filter(reduce(or_, rules.values(), F.col("_shared")))


def find_invalid_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return each distinct invalid or duplicate (``repeated``) row with its violated ``rules``.

    Rows that differ only in ``loaded_at`` are deduplicated and counted in ``copies``.
    Most rows are valid and unique, so scan tasks aggregate only hashes rather than holding full
    rows in memory. The remaining candidates are then compared in full.
    """
    data_columns = raw.drop("loaded_at").columns
    normalized = raw.withColumns(
        {c: nan_to_null(c) for c, dtype in raw.dtypes if dtype == "double"}
    )
    deduplicated = (
        _find_violation_candidates(normalized, data_columns, rules)
        .groupBy(data_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    checks = {**rules, "repeated": F.col("copies") > 1}
    violated_rules = F.concat_ws(
        ",", *[F.when(check, name) for name, check in checks.items()]
    )
    invalid_rows = deduplicated.withColumn("rules", violated_rules).filter(
        F.col("rules") != ""
    )
    return invalid_rows.withColumn("rules", F.split("rules", ","))


def count_rule_violations(
    raw: DataFrame, invalid_rows: DataFrame, rules: Rules
) -> DataFrame:
    """Count ``total_rows`` and ``bad_rows`` per rule. First occurrences are not duplicates."""
    totals = raw.agg(F.count("*").alias("total_rows"))
    rule_names = F.explode(F.lit([*rules, "repeated"])).alias("rule")
    violation_count = F.col("copies") - (F.col("rule") == "repeated").cast("bigint")
    by_rule = invalid_rows.withColumn("rule", F.explode("rules")).groupBy("rule")
    return (
        totals.select(rule_names, "total_rows")
        .join(by_rule.agg(F.sum(violation_count).alias("bad_rows")), "rule", "left")
        .fillna(0, "bad_rows")
    )


def compact_weather(weather: DataFrame) -> DataFrame:
    """Return the latest row per station and valid minute, with a count of its ``versions``."""
    latest = F.max(F.struct("loaded_at", *WEATHER_MEASURES)).alias("latest")
    return (
        filter_timestamped_observations(weather)
        .groupBy("observed_at", "S", "TM")
        .agg(latest, F.count("*").alias("versions"))
        .select(
            "S",
            "TM",
            "latest.*",
            extract_date("observed_at").alias("obs_date"),
            "versions",
        )
        .select(*weather.columns, "obs_date", "versions")
    )


def flight_status_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's scheduled time, estimated time and remark.

    Flights are deduplicated to one row per load before sorting. The hub is last in column order,
    so it never breaks a tie between two statuses and is excluded from the sorts.
    """
    status_columns = ("STD", "ETD", "RMK_KOR")
    deduplicated = deduplicate_by_key(
        filter_identified_flights(flights), ["UFID", "loaded_at"]
    )
    window = Window.partitionBy("id_hash", "UFID").orderBy("loaded_at")
    unchanged = F.struct(*status_columns).eqNullSafe(
        F.lag(F.struct(*status_columns)).over(window)
    )
    return (
        deduplicated.withColumn("id_hash", F.xxhash64("UFID"))
        .withColumn("unchanged", unchanged)
        .filter("NOT unchanged")
        .select(
            "UFID",
            F.row_number().over(window).alias("version"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(window).alias("valid_to"),
            *status_columns,
        )
    )


def run_raw_table_quality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the three raw tables, quarantine invalid rows and count violations per rule."""
    root = resolve_output_folder(spark, output_dir)
    table_names = ("flight_data", "weather_infor", "parking_data")
    flights, weather, parking, stations = read_validated_inputs(
        spark, input_dir, *table_names, "weather_airport_conn"
    )
    known_stations = stations.select("S", F.lit(True).alias("listed")).distinct()
    tables = (
        flights,
        weather.join(allow_skew_split(known_stations), "S", "left"),
        parking,
    )
    rule_sets = build_flight_rules(), build_weather_rules(), build_parking_rules()

    reports = []
    for name, raw, rules in zip(table_names, tables, rule_sets, strict=True):
        invalid_rows = replace_table(
            find_invalid_rows(raw, rules), f"{root}/quarantine/{name}_rows"
        )
        counts = count_rule_violations(raw, invalid_rows, rules)
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return union_batches(*reports)


def run_raw_weather_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the weather table to the latest row per station and minute, partitioned by date."""
    root = resolve_output_folder(spark, output_dir)
    weather = read_input(spark, input_dir, "weather_infor")
    invalid_timestamp_rows = weather.filter(parse_minute_stamp("TM").isNull())
    replace_table(invalid_timestamp_rows, f"{root}/quarantine/weather_without_time")

    output_path = table_path(f"{root}/compacted", "weather_infor")
    compacted = compact_weather(weather)
    stage_parquet(compacted, output_path, ["obs_date"])
    return scan_or_empty(spark, output_path, compacted.schema)


def run_flight_status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a versioned status history from the repeated loads of each flight."""
    return flight_status_history(read_input(spark, input_dir, "flight_data"))
