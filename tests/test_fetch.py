"""Tests for fetching with a caller-supplied function, using fake endpoints and no network."""

import uuid
from collections import Counter
from pathlib import Path

import pytest

from apron.sources.fetch import (
    FetchError,
    calling,
    calling_in_order,
    fetch_counted_pages,
    fetch_requests,
    fetch_until_empty,
)
from tests.building import row_multiset, make_df, json_payload, xml_payload


def make_fake_fetcher(
    responses: dict, key_col: str, log_dir: Path, fetcher_factory=calling
):
    """Build a fetcher that logs each call and looks up its response by name and ``key_col``."""

    def request(row: dict):
        (log_dir / f"{row['name']} {row[key_col]} {uuid.uuid4()}").touch()
        response = responses.get((row["name"], row[key_col]))
        if response == "timeout":
            raise TimeoutError
        return response

    return fetcher_factory(request, connections=2)


def calls(log_dir: Path) -> list[tuple[str, int]]:
    return sorted(
        (name, int(number))
        for name, number, _ in (p.name.split() for p in log_dir.iterdir())
    )


def make_requests_df(spark, names: str):
    return make_df(spark, "name string", [(name,) for name in names])


def test_failed_request_is_retried_once(spark, tmp_path):
    responses = {
        ("a", 1): (200, "인천"),
        ("b", 1): "timeout",
        ("b", 2): (200, "x"),
        ("c", 1): (503, ""),
    }
    pages, outcomes = fetch_requests(
        make_requests_df(spark, "abc"),
        make_fake_fetcher(responses, "attempt", tmp_path),
    )
    expected = {
        ("a", 1, True, 200, 2),
        ("b", 2, True, 200, 1),
        ("c", 2, False, None, None),
    }
    assert set(row_multiset(outcomes.drop("page_id"))) == expected
    assert pages.count() == 4
    assert calls(tmp_path) == [("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 2)]


def test_pagination_stops_at_reported_total(spark, tmp_path):
    def make_response(item_count: int, total: int):
        return 200, xml_payload(*["<item/>"] * item_count, total=total)

    responses = {
        ("a", 1): make_response(0, 0),
        ("b", 1): make_response(10, 11),
        ("b", 2): make_response(1, 11),
    }
    responses |= {
        ("c", 1): make_response(10, 21),
        ("c", 3): make_response(1, 21),
        ("d", 1): (503, "<html>"),
    }
    fetch = make_fake_fetcher(responses, "page_no", tmp_path)
    outcomes = fetch_counted_pages(make_requests_df(spark, "abcd"), fetch).outcomes
    assert set(row_multiset(outcomes)) == {
        ("a", 0, 1, 1, None, 0, True),
        ("b", 11, 2, 2, None, 11, True),
        ("c", 21, 3, 2, 2, 11, False),
        ("d", None, None, 0, 1, 0, False),
    }
    assert calls(tmp_path) == sorted([*responses, ("c", 2)])


def test_pagination_stops_at_first_page_without_records(spark, tmp_path):
    page_sizes = {("a", 1): 50, ("a", 2): 3, ("a", 3): 0, ("a", 4): 7, ("b", 1): 5}
    responses = {
        key: (200, json_payload(*[{}] * size)) for key, size in page_sizes.items()
    }
    fetch = make_fake_fetcher(
        responses | {("c", 1): (200, "{}")}, "page_no", tmp_path, calling_in_order
    )
    pages, outcomes = fetch_until_empty(
        make_requests_df(spark, "abcd"), fetch, on_error="stop"
    )
    assert set(row_multiset(outcomes)) == {
        ("a", 3, "empty", 53),
        ("b", 2, "missing", 5),
        ("c", 1, "error", 0),
        ("d", 1, "missing", 0),
    }
    assert row_multiset(pages.dropna(), "name") == Counter(
        {("a",): 3, ("b",): 1, ("c",): 1}
    )
    assert calls(tmp_path) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("b", 2),
        ("c", 1),
        ("d", 1),
    ]


def test_spark_job_count_is_independent_of_page_count(spark):
    def count_spark_jobs(num_pages: int) -> int:
        nonempty, empty = json_payload({}), json_payload()
        fetch = calling_in_order(
            lambda row: (200, empty if row["page_no"] > num_pages else nonempty), 2
        )
        spark.sparkContext.setJobGroup(f"run of {num_pages}", "paging")
        assert (
            fetch_until_empty(make_requests_df(spark, "a"), fetch)
            .outcomes.first()
            .record_count
            == num_pages
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"run of {num_pages}")
        )

    assert count_spark_jobs(300) == count_spark_jobs(1)


def test_failed_page_raises_fetch_error_by_default(spark, tmp_path):
    fetch = make_fake_fetcher(
        {("a", 1): "timeout"}, "page_no", tmp_path, calling_in_order
    )
    with pytest.raises(FetchError, match="Page 1"):
        fetch_until_empty(make_requests_df(spark, "a"), fetch)
