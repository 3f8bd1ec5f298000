"""Ingest the two parking occupancy feeds into the raw parking table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.times import (
    extract_date,
    hour_start,
    parse_minute_stamp,
    partition_keys,
    to_local_time,
)
from apron.operators.dedupe import keep_first_per_key
from apron.operators.records import (
    parking_from_counts,
    parking_from_reported,
    cast_parking_records,
)
from apron.plans.ingest.loading import LandedDataset, load_new_files
from apron.schemas import (
    COUNTED_LOT,
    DATE,
    PARKING,
    REPORTED_LOT,
    TEXT,
    extend_schema,
    text_schema,
)
from apron.sinks.landing import append_csv
from apron.sinks.partitions import rebalance_for_write
from apron.sinks.tables import append_new_keys
from apron.sources.landing import (
    parse_csv_records,
    filter_completed_files,
    scan_landing_csv,
)
from apron.sources.runs import POLL_KEY, has_success_status, get_latest_attempts
from apron.sources.tables import read_input, read_pages
from apron.sources.xml_pages import (
    parse_nested_xml_pages,
    parse_xml_pages,
    explode_items,
)
from apron.workspace import cached, resolve_output_folder

LANDED_PARKING = LandedDataset(
    name="parking",
    record=text_schema(PARKING.names),
    table="parking_data",
    schema=StructType([*text_schema(["site"]), *PARKING]),
    partition_cols=("site", "folder_date"),
)

_LANDED_SNAPSHOT_SCHEMA = extend_schema(
    PARKING, snapshot=TEXT, request_key=TEXT, run_date=DATE
)
_PARTITION_COLUMNS = ("request_key", "run_date")
_TIMESTAMPED_PATH_PATTERN = r"(?s)\A(.*_)(\d{12})\.csv\z"


@dataclass(frozen=True)
class ParkingFeed:
    """A parking feed's response parser and its mapping to the seven parking columns."""

    name: str
    item: StructType
    parser: Callable[[DataFrame, StructType], DataFrame]
    normalise: Callable[[DataFrame], DataFrame]

    def own_pages(self, pages: DataFrame) -> DataFrame:
        """Filter ``pages`` to this feed."""
        return pages.filter(F.col("feed") == self.name)

    def parse(self, pages: DataFrame) -> DataFrame:
        """Parse pages into ``items``. Only invalid pages get a ``fault`` and keep their payload."""
        fault = F.when(~has_success_status(), "failed").when(
            ~F.col("well_formed"), "malformed"
        )
        payload = F.when(fault.isNotNull(), F.col("payload"))
        return self.parser(pages, self.item).withColumns(
            {"fault": fault, "payload": payload}
        )

    def rows(self, parsed_pages: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode valid pages into parking rows with ``item_no`` and ``passthrough_cols``."""
        items = explode_items(parsed_pages.filter("fault IS NULL"), *passthrough_cols)
        return self.normalise(items).select(
            *PARKING.names, "item_no", *passthrough_cols
        )


REPORTED_FEED = ParkingFeed(
    "reported", REPORTED_LOT, parse_xml_pages, parking_from_reported
)
COUNTS_FEED = ParkingFeed(
    "counts", COUNTED_LOT, parse_nested_xml_pages, parking_from_counts
)


def get_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed and malformed pages to quarantine."""
    return parsed_pages.filter("fault IS NOT NULL").select(
        "page_id", *POLL_KEY, "http_status", "fault", "payload"
    )


def land_parking_snapshots(pages: DataFrame, feed: ParkingFeed, root: str) -> DataFrame:
    """Land new snapshots partitioned by request key and local date; return all landed snapshots.

    Pages are rebalanced before being exploded into rows, so each snapshot is written to a single
    file and lands atomically.
    """
    spark = pages.sparkSession
    landing_path = f"{root}/landing/parking_{feed.name}"
    quarantine_path = f"{root}/quarantine/parking_{feed.name}_pages"
    local_run_ts = to_local_time("run_ts")
    time_cols = {
        "run_date": extract_date(local_run_ts),
        "snapshot": partition_keys(local_run_ts)["minute"],
    }

    pages = feed.own_pages(pages)
    min_run_date = pages.agg(F.min(time_cols["run_date"])).scalar()
    landed = scan_landing_csv(spark, landing_path, _LANDED_SNAPSHOT_SCHEMA).filter(
        F.col("run_date") >= min_run_date
    )
    polls = get_latest_attempts(pages, POLL_KEY).withColumns(time_cols)
    pending = polls.join(landed, ["request_key", "snapshot"], "left_anti")

    with cached(feed.parse(pending)) as parsed_pages:
        append_new_keys(get_invalid_pages(parsed_pages), quarantine_path, ["page_id"])
        rows = feed.rows(
            rebalance_for_write(parsed_pages, _PARTITION_COLUMNS),
            "snapshot",
            *_PARTITION_COLUMNS,
        )
        append_csv(rows.drop("item_no"), landing_path, _PARTITION_COLUMNS)

    landed = scan_landing_csv(spark, landing_path, _LANDED_SNAPSHOT_SCHEMA)
    return landed.select("request_key", "snapshot", *PARKING.names)


def site_parking_rows(records: DataFrame) -> DataFrame:
    """Cast landed records and derive ``site`` from the file name prefix."""
    file_name = F.substring_index("path", "/", -1)
    return cast_parking_records(records).withColumn(
        "site", F.substring_index(file_name, "_", 1)
    )


def get_first_snapshot_per_hour(files: DataFrame) -> DataFrame:
    """Return the records of the earliest timestamped file for each path prefix and clock hour."""
    file_timestamp = F.regexp_extract("path", _TIMESTAMPED_PATH_PATTERN, 2)
    timestamped_files = (
        filter_completed_files(files, LANDED_PARKING.name)
        .withColumns(
            {
                "series": F.regexp_extract("path", _TIMESTAMPED_PATH_PATTERN, 1),
                "stamp": file_timestamp,
            }
        )
        .withColumn("snapshot_hour", hour_start(parse_minute_stamp("stamp")))
        .filter("snapshot_hour IS NOT NULL")
    )
    earliest_files = keep_first_per_key(
        timestamped_files, ["series", "snapshot_hour"], [F.asc("stamp")]
    )
    records = parse_csv_records(earliest_files, LANDED_PARKING.record).filter(
        "NOT rejected"
    )
    return cast_parking_records(records).select("path", "snapshot_hour", *PARKING.names)


def run_parking_reported_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land parking snapshots for the airports that report their own congestion."""
    pages = read_pages(spark, input_dir, "parking_pages", run_date)
    return land_parking_snapshots(
        pages, REPORTED_FEED, resolve_output_folder(spark, output_dir)
    )


def run_parking_counts_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land Incheon's parking snapshots, deriving congestion from occupancy counts."""
    pages = read_pages(spark, input_dir, "parking_pages", run_date)
    return land_parking_snapshots(
        pages, COUNTS_FEED, resolve_output_folder(spark, output_dir)
    )


def run_parking_raw_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each landed parking file exactly once to its site's partition of the raw table."""
    files = read_input(spark, input_dir, "landing_files")
    return load_new_files(
        files,
        LANDED_PARKING,
        site_parking_rows,
        resolve_output_folder(spark, output_dir),
    )


def run_first_snapshot_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample the landed parking files to the first snapshot per site and hour."""
    return get_first_snapshot_per_hour(read_input(spark, input_dir, "landing_files"))
