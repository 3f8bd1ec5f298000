"""Route map of origin and destination coordinates per flight and hub, upserted daily."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.times import extract_date, flight_id_timestamp
from apron.operators.dedupe import deduplicate_by_key, replace_keys
from apron.operators.lookups import (
    attach_airport_codes,
    attach_coordinates,
    get_positions_by_code,
    get_positions_by_place,
)
from apron.schemas import DATE, DATETIME, DOUBLE, TEXT, build_schema
from apron.sinks.releases import (
    publish_snapshot,
    get_published_date,
    read_published,
    write_snapshot,
)
from apron.sources.tables import (
    get_last_load_date,
    filter_loaded_as_of,
    read_map_inputs,
)
from apron.workspace import materialize, resolve_output_folder

MAP_KEY = ("UFID", "target_airport")
FLIGHT_MAP_SCHEMA = build_schema(
    UFID=TEXT,
    ARRIVED_KOR=TEXT,
    BOARDING_KOR=TEXT,
    origin_lat=DOUBLE,
    origin_lon=DOUBLE,
    destination_lat=DOUBLE,
    destination_lon=DOUBLE,
    ETD=DATETIME,
    FLIGHT_DATE=DATE,
    target_airport=TEXT,
)


def get_latest_routes(
    flights: DataFrame,
    codes: DataFrame,
    coords: DataFrame,
    swap_endpoints: bool = False,
) -> DataFrame:
    """Return the route map columns and ``loaded_at`` for the latest row per flight and hub.

    If a place has several positions, the maximum is used. The lookups are deduplicated to that
    position first, so the joins can't fan out and can run after the flights are deduplicated.
    """
    latest = deduplicate_by_key(_select_route_columns(flights), MAP_KEY, "loaded_at")
    return _build_flight_map_rows(latest, codes, coords, swap_endpoints)


def get_route_versions(
    flights: DataFrame, codes: DataFrame, coords: DataFrame
) -> DataFrame:
    """Return the same columns as ``get_latest_routes`` for every flight row.

    The maximum row per key is its latest version.
    """
    return _build_flight_map_rows(_select_route_columns(flights), codes, coords)


def _select_route_columns(flights: DataFrame) -> DataFrame:
    return flights.select(
        *MAP_KEY,
        "ARRIVED_KOR",
        "BOARDING_KOR",
        flight_id_timestamp("UFID", "ETD").alias("ETD"),
        "FLIGHT_DATE",
        "loaded_at",
    )


def _build_flight_map_rows(
    routes: DataFrame, codes: DataFrame, coords: DataFrame, swap_endpoints: bool = False
) -> DataFrame:
    positions = get_positions_by_code(coords, on_globe=False)
    coords_by_code = positions.select("iata_code", "position.*").toDF(
        "iata_code", "latitude_deg", "longitude_deg"
    )
    with_codes = attach_airport_codes(routes, get_positions_by_place(codes, positions))
    return attach_coordinates(with_codes, coords_by_code, swap_endpoints).select(
        *FLIGHT_MAP_SCHEMA.names, "loaded_at"
    )


def flight_map(
    flights: DataFrame,
    codes: DataFrame,
    coords: DataFrame,
    existing: DataFrame | None = None,
    swap_endpoints: bool = False,
) -> DataFrame:
    """Build the route map for ``flights`` and upsert it into ``existing``, if given."""
    routes = get_latest_routes(flights, codes, coords, swap_endpoints).drop("loaded_at")
    return (
        routes
        if existing is None
        else replace_keys(materialize(routes), existing, MAP_KEY)
    )


def flight_map_changes(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return the keys that ``new_map`` inserts or updates relative to ``old_map``."""
    key = F.struct(*MAP_KEY).alias("key")
    values = F.struct(
        *[name for name in FLIGHT_MAP_SCHEMA.names if name not in MAP_KEY]
    )
    after = new_map.select(key, values.alias("new"))
    before = old_map.select(key, values.alias("old")).join(after, "key", "left_semi")
    return (
        after.join(before, "key", "left")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "key.*",
            F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
            F.col("old.ETD").alias("old_etd"),
            F.col("new.ETD").alias("new_etd"),
        )
    )


def _is_loaded_before(day: date) -> Column:
    return extract_date("loaded_at") < day


def run_flight_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert the flights loaded since the last published date into the route map.

    If no map exists, it is bootstrapped from the rows loaded before the run date. Rows loaded after
    the run date are always excluded, so a date before the published one triggers a full rebuild.
    """
    flights, codes, coords = read_map_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    flights = filter_loaded_as_of(flights, run_date)

    def upsert(batch: DataFrame, day: date) -> DataFrame:
        existing = read_published(spark, root, "flight_map")
        return publish_snapshot(
            flight_map(batch, codes, coords, existing), root, "flight_map", day
        )

    published_date = get_published_date(spark, root, "flight_map")
    if published_date and published_date > run_date:
        return publish_snapshot(
            flight_map(flights, codes, coords), root, "flight_map", run_date
        )
    if published_date is None:
        upsert(
            flights.filter(_is_loaded_before(run_date)), run_date - timedelta(days=1)
        )
    return upsert(
        flights.filter(~_is_loaded_before(published_date or run_date)), run_date
    )


def run_flight_map_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Report the route map rows inserted or updated by the run date's upsert."""
    flights, codes, coords = read_map_inputs(spark, input_dir)
    root = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_last_load_date(flights)
    flights = filter_loaded_as_of(flights, run_date)
    history = flight_map(flights.filter(_is_loaded_before(run_date)), codes, coords)
    old_map = write_snapshot(
        history, root, "flight_map_states", run_date - timedelta(days=1)
    )
    updates = materialize(
        flight_map(flights.filter(~_is_loaded_before(run_date)), codes, coords)
    )
    write_snapshot(
        replace_keys(updates, old_map, MAP_KEY), root, "flight_map_states", run_date
    )
    return flight_map_changes(old_map, updates)
