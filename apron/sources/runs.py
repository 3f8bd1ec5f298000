"""Select the responses to process for each paginated run, identified by ``request_id``.

Runs can be heavily skewed, so they are only aggregated and joined. A run is never sorted or
collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.operators.dedupe import keep_first_per_key
from apron.operators.join_sides import allow_skew_split
from apron.sources.json_pages import parse_json_pages
from apron.sources.xml_pages import parse_xml_pages

# Key columns for a run, a page within a run, and a single-page poll.
RUN_KEY = ("request_id",)
PAGE_KEY = (*RUN_KEY, "page_no")
POLL_KEY = ("request_key", "run_ts")


def has_success_status() -> Column:
    """Return whether a response was received with a non-error HTTP status."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def get_latest_attempts(pages: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return the latest recorded response to each request, regardless of status."""
    return keep_first_per_key(pages, request_key, [F.desc("page_id")])


def find_first_bad_pages(
    pages: DataFrame, fault: Column, run_key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return each run's lowest ``page_no``, starting at 1, that has a ``fault`` or is ``missing``.

    ``pages`` must have at most one row per page, and ``fault`` must be null for valid pages. The
    first missing page is either page 1 or follows a recorded page, so only those are checked.
    """

    def build_state(page_no: Column, is_recorded: bool, page_fault: Column) -> Column:
        status = F.struct(
            F.lit(is_recorded).alias("recorded"), page_fault.alias("fault")
        )
        return F.struct(
            page_no.cast("bigint").alias("page_no"), status.alias("verdict")
        )

    page_no = F.col("page_no").cast("bigint")
    missing = F.lit("missing")
    page_states = F.array(
        build_state(page_no, True, fault),
        build_state(page_no + 1, False, missing),
        build_state(F.lit(1), False, missing),
    )
    return allow_skew_split(
        pages.select(*run_key, F.inline(page_states))
        .filter(F.col("page_no") >= 1)
        .groupBy(*run_key, "page_no")
        .agg(F.max("verdict")["fault"].alias("fault"))
        .filter(F.col("fault").isNotNull())
        .groupBy(*run_key)
        .agg(F.min(F.struct("page_no", "fault")).alias("first"))
        .select(*run_key, "first.*")
    )


def parse_open_ended_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the latest attempt at each JSON page, replacing its payload with ``records``."""
    return parse_json_pages(get_latest_attempts(pages, PAGE_KEY), schema).drop(
        "payload"
    )


def find_stop_pages(
    pages: DataFrame, record_count: Column, run_key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return each run's first page without records (``stop_page``) and its ``stop_reason``.

    The reason is ``empty`` for a normal end, ``missing``, or ``error`` if the count is null.
    """
    fault = F.when(record_count.isNull(), "error").when(record_count == 0, "empty")
    return find_first_bad_pages(pages, fault, run_key).select(
        *run_key,
        F.col("page_no").cast("int").alias("stop_page"),
        F.col("fault").alias("stop_reason"),
    )


def extract_records_until_empty(parsed: DataFrame, *page_cols: str) -> DataFrame:
    """Explode ``parse_open_ended_pages`` records before each stop page, keeping ``page_cols``."""
    stop_pages = find_stop_pages(parsed, F.array_size("records"))
    in_range = F.col("page_no").between(1, F.col("stop_page") - 1)
    return (
        parsed.join(stop_pages, "request_id")
        .filter(in_range)
        .select(*page_cols, F.inline("records"))
    )


def counted_pages(pages: DataFrame, item_schema: StructType) -> DataFrame:
    """Parse the latest attempt at each XML page within its run's expected page count.

    ``last_page`` is the count reported by the first page. Runs without a valid count are dropped.
    """
    first_pages = get_latest_attempts(pages.filter(F.col("page_no") == 1), PAGE_KEY)
    page_counts = parse_xml_pages(first_pages, item_schema).select(
        "request_id", F.col("expected_pages").alias("last_page")
    )
    latest_attempts = get_latest_attempts(pages, PAGE_KEY).join(
        page_counts, "request_id"
    )
    expected = latest_attempts.filter(F.col("page_no").between(1, F.col("last_page")))
    return parse_xml_pages(expected, item_schema).drop(
        "payload", "total_count", "expected_pages"
    )


def explode_page_range(
    runs: DataFrame, first: int, last: Column, block_size: int = 10_000
) -> DataFrame:
    """Emit a row per run and ``page_no`` in ``[first, last]``, splitting long runs across tasks."""
    start = F.col("block_start")
    page_no = F.explode(F.sequence(start, F.least(start + block_size - 1, last)))
    return (
        runs.filter(last >= first)
        .withColumn(
            "block_start", F.explode(F.sequence(F.lit(first), last, F.lit(block_size)))
        )
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, *runs.columns, start
        )
        .withColumn("page_no", page_no)
        .withColumn("page_no", F.col("page_no").cast("int"))
        .drop("block_start")
    )


def find_unusable_pages(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the missing or invalid pages in ``counted_pages`` output, each with its ``fault``.

    ``runs`` must have one row per ``request_id``; its other columns are preserved. All pages after
    a run's last recorded page are collapsed into one range ending at ``through_page``, so an
    implausibly large reported total does not cause a row explosion.
    """
    page_bounds = parsed.groupBy("request_id", "last_page").agg(
        F.max("page_no").alias("recorded")
    )
    page_no = F.col("page_no")
    last_page = F.col("last_page")
    last_recorded = F.col("recorded")
    range_end = F.coalesce(
        F.least(last_page, last_recorded.cast("bigint") + 1), F.lit(1)
    )
    fault = (
        F.when(last_page.isNull(), "no page count")
        .when(F.col("well_formed").isNull(), "missing")
        .when(~F.col("well_formed"), "malformed")
        .when(~F.col("has_body"), "no body")
    )
    through_page = F.when(page_no > last_recorded, last_page).otherwise(page_no)
    return (
        explode_page_range(runs.join(page_bounds, "request_id", "left"), 1, range_end)
        .join(
            parsed.select(*PAGE_KEY, "page_id", "well_formed", "has_body"),
            [*PAGE_KEY],
            "left",
        )
        .withColumns({"through_page": through_page, "fault": fault})
        .filter(F.col("fault").isNotNull())
        .select(*runs.columns, "page_no", "through_page", "page_id", "fault")
    )
