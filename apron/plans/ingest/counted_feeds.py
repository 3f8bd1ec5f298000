"""Shared logic for landing the paginated XML timetable and airport directory feeds as CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.functions.times import extract_date
from apron.operators.rows import select_existing_columns
from apron.schemas import DATE, extend_schema
from apron.sinks.landing import write_landing_csv
from apron.sinks.partitions import (
    rebalance_for_write,
    overwrite_partitions,
    get_rerun_partitions,
)
from apron.sources.landing import scan_landing_csv
from apron.sources.runs import counted_pages, find_unusable_pages
from apron.sources.xml_pages import explode_items
from apron.workspace import cached


def land_paginated_feed(
    pages: DataFrame,
    item_schema: StructType,
    root: str,
    dataset: str,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda items: items,
) -> DataFrame:
    """Land the items that pass ``filter_fn``, partitioned by ``run_date``; return all landed rows.

    Expected pages that are missing or unreadable are written to the dataset's report.
    """
    landing_path = f"{root}/landing/{dataset}"
    report_path = f"{root}/reports/{dataset}_pages"
    columns = ["run_date", *item_schema.names]
    pages = pages.withColumn("run_date", extract_date("run_ts"))
    rerun_partitions = get_rerun_partitions(pages.select("run_date"), landing_path)

    with cached(counted_pages(pages, item_schema)) as parsed_pages:
        items = select_existing_columns(
            filter_fn(explode_items(parsed_pages, "run_date")), columns
        )
        write_landing_csv(
            rebalance_for_write(items, ["run_date"]),
            landing_path,
            covering=rerun_partitions,
        )
        runs = pages.groupBy("request_id").agg(F.min("run_date").alias("run_date"))
        overwrite_partitions(
            find_unusable_pages(runs, parsed_pages),
            report_path,
            ["run_date"],
            rerun_partitions,
        )

    landed = scan_landing_csv(
        pages.sparkSession, landing_path, extend_schema(item_schema, run_date=DATE)
    )
    return landed.select(columns)
