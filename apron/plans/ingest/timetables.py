"""Parse domestic and international timetable responses and land them as CSV."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.times import parse_day_stamp
from apron.operators.rows import filter_either_endpoint
from apron.plans.ingest.counted_feeds import land_paginated_feed
from apron.schemas import DOMESTIC_SERVICE, INTERNATIONAL_SERVICE
from apron.sources.runs import counted_pages
from apron.sources.tables import read_input, read_pages
from apron.sources.xml_pages import explode_items
from apron.vocabulary import LANDING_HUBS
from apron.workspace import resolve_output_folder


@dataclass(frozen=True)
class TimetableFeed:
    """A timetable feed's name, record schema and two route endpoint columns."""

    feed: str
    service: StructType
    ends: tuple[str, str]

    def own_pages(self, pages: DataFrame) -> DataFrame:
        """Filter pages to this feed."""
        return pages.filter(F.col("feed") == self.feed)

    def at_hubs(
        self, services: DataFrame, hubs: Sequence[str] = LANDING_HUBS
    ) -> DataFrame:
        """Filter to services whose origin or destination is a hub."""
        return filter_either_endpoint(services, *self.ends, hubs)


DOMESTIC_FEED = TimetableFeed(
    "domestic", DOMESTIC_SERVICE, ("startcity", "arrivalcity")
)
INTERNATIONAL_FEED = TimetableFeed(
    "international", INTERNATIONAL_SERVICE, ("airport", "city")
)


def parse_timetable_services(pages: DataFrame, config: TimetableFeed) -> DataFrame:
    """Parse a feed's services and add the requested ``service_date`` (null if invalid)."""
    parsed_pages = counted_pages(config.own_pages(pages), config.service)
    dated_pages = parsed_pages.withColumn(
        "service_date", parse_day_stamp("request_key")
    )
    return explode_items(dated_pages, "service_date").drop("item_no")


def get_hub_services(
    pages: DataFrame, config: TimetableFeed, hubs: Sequence[str] = LANDING_HUBS
) -> DataFrame:
    """Return a feed's services whose origin or destination is a hub."""
    return config.at_hubs(parse_timetable_services(pages, config), hubs)


def land_timetable(pages: DataFrame, config: TimetableFeed, root: str) -> DataFrame:
    """Land a feed's hub services as date-partitioned CSV and return all landed rows."""
    dataset = f"{config.feed}_timetable"
    return land_paginated_feed(
        config.own_pages(pages), config.service, root, dataset, config.at_hubs
    )


def run_domestic_timetable_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land domestic hub services as date-partitioned CSV."""
    pages = read_pages(spark, input_dir, "timetable_pages", run_date)
    return land_timetable(
        pages, DOMESTIC_FEED, resolve_output_folder(spark, output_dir)
    )


def run_international_timetable_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land international hub services as date-partitioned CSV."""
    pages = read_pages(spark, input_dir, "timetable_pages", run_date)
    return land_timetable(
        pages, INTERNATIONAL_FEED, resolve_output_folder(spark, output_dir)
    )


def run_hub_timetable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the union of domestic and international hub services without landing them."""
    pages = read_input(spark, input_dir, "timetable_pages")
    domestic, international = (
        get_hub_services(pages, config).select(F.lit(config.feed).alias("feed"), "*")
        for config in (DOMESTIC_FEED, INTERNATIONAL_FEED)
    )
    return domestic.unionByName(international, allowMissingColumns=True)
