"""Fetching tables of requests: retries, counted paging and paging until a page is empty.

The caller supplies the way of fetching as a ``Fetch``: a function that takes a table of requests
and returns the same rows with the columns of ``RESPONSE``, all null where nothing answered.
``calling`` makes one from a function that performs a single request, and ``replaying_attempts`` and
``replaying_latest`` make one from recorded responses.

Where only a page itself tells whether another follows, the way of fetching is a ``FetchRun``. It
returns each request's answered pages up to the first without records, with their ``page_no`` and
number of ``records``. ``calling_in_order`` and ``replaying_runs`` make those.

Requests are distinct rows without nulls. Responses are written to the shared folder at once, so
that later steps never repeat a request.
"""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import count
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from apron.functions.columns import count_where
from apron.operators.join_sides import hint_sort_merge
from apron.operators.rows import union_batches
from apron.schemas import DATETIME, INT, LONG, TEXT, extend_schema, text_schema
from apron.sources.json_pages import parse_json_pages
from apron.sources.runs import (
    PAGE_KEY,
    RUN_KEY,
    find_first_bad_pages,
    has_success_status,
    get_latest_attempts,
    explode_page_range,
    find_stop_pages,
)
from apron.sources.xml_pages import parse_xml_pages
from apron.workspace import materialize

Fetch = Callable[[DataFrame], DataFrame]
FetchRun = Callable[[DataFrame], DataFrame]
Request = Callable[[dict], tuple[int, str] | None]

RESPONSE_COLUMNS = {
    "page_id": LONG,
    "fetched_at": DATETIME,
    "http_status": INT,
    "payload": TEXT,
}

# Paging only counts records, so any one field will do as their schema.
_ANY_RECORD = text_schema(["id"])


class FetchError(RuntimeError):
    """A run ended on an error page, and the caller asked to fail on those."""


class FetchResult(NamedTuple):
    """The responses that were received, and one row per request or run on how it went."""

    pages: DataFrame
    outcomes: DataFrame


def calling(request: Request, connections: int) -> Fetch:
    """Fetch by calling ``request`` on each row, as a dict, in ``connections`` parallel tasks.

    It returns the status and the payload, or ``None`` if there is no such page. An ``OSError``,
    such as a timeout, counts as a response without either. A retried task calls it again.
    The ``page_id`` is the time of the response in nanoseconds, so later attempts have higher ones.
    """
    return _make_distributed_fetcher(
        lambda row: [row | _execute_request(request, row)],
        connections,
        **RESPONSE_COLUMNS,
    )


def calling_in_order(request: Request, connections: int) -> FetchRun:
    """Like ``calling``, but for ``page_no`` 1, 2, 3 and so on, and never past a run's end."""

    def page_through(row: dict) -> Iterator[dict]:
        for page_no in count(1):
            asked = row | {"page_no": page_no}
            if not (response := _execute_request(request, asked)):
                return
            records = _count_records(response["payload"])
            yield asked | response | {"records": records}
            if not records:
                return

    return _make_distributed_fetcher(
        page_through, connections, page_no=INT, **RESPONSE_COLUMNS, records=INT
    )


def make_attempt_replayer(
    pages: DataFrame, request: Sequence[str], attempts: int = 2
) -> Fetch:
    """Answer the n-th ``attempt`` at a request with its n-th recorded response."""

    def fetch(requests: DataFrame) -> DataFrame:
        attempt = F.row_number().over(Window.partitionBy(*request).orderBy("page_id"))
        responses = (
            pages.join(requests, [*request], "left_semi")
            .select(*request, attempt.alias("attempt"), *RESPONSE_COLUMNS)
            .where(F.col("attempt") <= attempts)
        )
        return requests.join(hint_sort_merge(responses), [*request, "attempt"], "left")

    return fetch


def make_latest_replayer(pages: DataFrame, request: Sequence[str] = PAGE_KEY) -> Fetch:
    """Answer each request with its last recorded response."""

    def fetch(requests: DataFrame) -> DataFrame:
        asked = pages.select(*request, *RESPONSE_COLUMNS).join(
            requests, [*request], "left_semi"
        )
        return requests.join(
            hint_sort_merge(get_latest_attempts(asked, request)), [*request], "left"
        )

    return fetch


def make_run_replayer(pages: DataFrame) -> FetchRun:
    """Answer each page of a run with its last recorded response; all ends are found in one pass."""

    def fetch(requests: DataFrame) -> DataFrame:
        asked = pages.select(*PAGE_KEY, *RESPONSE_COLUMNS).join(
            requests, [*RUN_KEY], "left_semi"
        )
        parsed = parse_json_pages(get_latest_attempts(asked, PAGE_KEY), _ANY_RECORD)
        counted = materialize(parsed.withColumn("records", F.array_size("records")))
        ends = requests.join(find_stop_pages(counted, F.col("records")), [*RUN_KEY])
        reached = counted.join(ends, [*RUN_KEY]).where(
            "page_no BETWEEN 1 AND stop_page"
        )
        return reached.drop("stop_page", "stop_reason")

    return fetch


def fetch_requests(requests: DataFrame, fetch: Fetch, attempts: int = 2) -> FetchResult:
    """Fetch single-page requests, trying again those without a status below 400.

    An outcome describes the request's last attempt. A failed request stops no other.
    """
    waves, pending = [], requests
    for attempt in range(1, attempts + 1):
        waves.append(materialize(fetch(pending.withColumn("attempt", F.lit(attempt)))))
        pending = waves[-1].where(~has_success_status()).select(requests.columns)
    responses = union_batches(*waves)
    outcomes = responses.where(
        has_success_status() | (F.col("attempt") == attempts)
    ).select(
        *requests.columns,
        F.col("attempt").alias("attempts"),
        has_success_status().alias("succeeded"),
        "page_id",
        "http_status",
        F.length("payload").cast("bigint").alias("payload_chars"),
    )
    return FetchResult(_filter_answered(responses), outcomes)


def fetch_counted_pages(requests: DataFrame, fetch: Fetch) -> FetchResult:
    """Fetch page 1 of each request, then all the further XML pages that it announces.

    A run is ``complete`` if each announced page has a body and the items add up to the total.
    """

    def fetch_pages(asked: DataFrame) -> DataFrame:
        parsed = parse_xml_pages(fetch(asked), _ANY_RECORD)
        return materialize(parsed.withColumn("items", F.array_size("items")))

    run = requests.columns
    first = fetch_pages(requests.withColumn("page_no", F.lit(1)))
    runs = first.select(*run, "total_count", "expected_pages")
    later = explode_page_range(runs, 2, F.col("expected_pages")).select(*run, "page_no")
    pages = union_batches(first, fetch_pages(later))

    good = F.col("has_body") & (
        (F.col("page_no") > 1) | F.col("expected_pages").isNotNull()
    )
    tallies = (
        pages.where(good)
        .groupBy(run)
        .agg(F.count("*").alias("good_pages"), F.sum("items").alias("item_count"))
    )
    first_bad = F.when(
        F.col("page_no") <= F.coalesce("expected_pages", F.lit(1)), F.col("page_no")
    )
    adds_up = F.col("item_count").eqNullSafe(F.col("total_count"))
    outcomes = (
        runs.join(find_first_bad_pages(pages, F.when(~good, "unusable"), run), run)
        .join(tallies, run, "left")
        .fillna(0, ["good_pages", "item_count"])
        .select(
            *runs.columns,
            "good_pages",
            first_bad.alias("first_bad_page"),
            "item_count",
            (first_bad.isNull() & adds_up).alias("complete"),
        )
    )
    return FetchResult(
        _filter_answered(pages).select(*requests.columns, "page_no", *RESPONSE_COLUMNS),
        outcomes,
    )


def fetch_until_empty(
    requests: DataFrame,
    fetch: FetchRun,
    page_size: int = 50,
    on_error: Literal["raise", "stop"] = "raise",
) -> FetchResult:
    """Fetch JSON pages 1, 2, 3 and so on of each request until one has no records.

    That is the ``stop_page``, and the ``stop_reason`` is ``empty``, ``error`` or ``missing``.
    """
    if on_error not in ("raise", "stop"):
        raise ValueError(f"on_error must be 'raise' or 'stop', not {on_error!r}")
    run, records = requests.columns, F.col("records")
    pages = materialize(fetch(requests.withColumn("page_size", F.lit(page_size))))
    answered = F.col("page_id").isNotNull()
    reason = F.when(records == 0, "empty").when(answered & records.isNull(), "error")
    outcomes = (
        pages.unionByName(requests, allowMissingColumns=True)
        .groupBy(run)
        .agg(
            (count_where(records > 0) + 1).cast("int").alias("stop_page"),
            F.coalesce(F.max(reason), F.lit("missing")).alias("stop_reason"),
            F.zeroifnull(F.sum(records)).alias("record_count"),
        )
    )
    if on_error == "raise" and (
        failed := outcomes.where("stop_reason = 'error'").first()
    ):
        request = {name: failed[name] for name in run}
        raise FetchError(f"Page {failed.stop_page} of {request} is an error page")
    return FetchResult(pages.select(*run, "page_no", *RESPONSE_COLUMNS), outcomes)


def _filter_answered(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("page_id").isNotNull())


def _make_distributed_fetcher(
    answer: Callable[[dict], Iterable[dict]], connections: int, **added: DataType
) -> Callable[[DataFrame], DataFrame]:
    """A way of fetching that runs ``answer`` on each request and streams out what it gives."""

    def fetch(requests: DataFrame) -> DataFrame:
        schema = extend_schema(requests.schema, **added)
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                for page in answer(row):
                    yield pa.RecordBatch.from_pylist([page], arrow_schema)

        return requests.repartition(connections).mapInArrow(fetch_batches, schema)

    return fetch


def _execute_request(request: Request, row: dict) -> dict:
    try:
        answer = request(row)
    except OSError:
        answer = None, None
    stamps = time.time_ns(), datetime.now(UTC).replace(tzinfo=None)
    return (
        dict(zip(RESPONSE_COLUMNS, (*stamps, *answer), strict=True)) if answer else {}
    )


def _count_records(payload: str | None) -> int | None:
    """The length of a page's data array; ``None`` unless it is valid JSON and has one."""
    try:
        # ``int`` refuses NaN and Infinity, which aren't JSON.
        document = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    data = document.get("data") if isinstance(document, dict) else None
    return len(data) if isinstance(data, list) else None


# Ship these functions with the tasks, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
