"""Tests for source parsers on synthetic edge-case and malformed payloads."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from apron.schemas import DATE, SchemaError, extend_schema, text_schema
from apron.sources import landing, runs
from apron.sources.json_pages import parse_json_pages
from apron.sources.station_text import parse_station_text_lines
from apron.sources.tables import read_validated_inputs, scan_or_empty, table_path
from apron.sources.xml_pages import parse_xml_pages, parse_xml_items
from tests.building import (
    row_multiset,
    make_df,
    input_table,
    page,
    weather_line,
    weather_payload,
    xml_payload,
)

AB_SCHEMA = text_schema("ab")


def make_payloads_df(spark, payloads):
    return make_df(spark, "id int, payload string", list(enumerate(payloads)))


@pytest.mark.parametrize("any_depth", [False, True])
def test_xml_fields_use_text_of_last_matching_direct_child(spark, any_depth):
    cases = {
        "<a> </a><b> x &amp; y </b>": (" ", " x & y "),
        "<a>1</a><a>2</a><b>1</b><b/>": ("2", None),
        '<a id="1">x</a><b><![CDATA[<q>]]>z</b>': ("x", "<q>z"),
        "<z><a>deeper</a></z><b>007</b>": (None, "007"),
        "<a><c>deeper</c></a><b>own<c/>tail</b>": (None, "own"),
        "<a>&lt;c&gt;x&lt;/c&gt;</a><b>1 &lt; 2</b>": ("<c>x</c>", "1 < 2"),
        "": (None, None),
    }
    pages = make_payloads_df(
        spark, [xml_payload(f"<item>{item}</item>") for item in cases]
    )
    items = (
        parse_xml_items(pages, AB_SCHEMA, any_depth)
        .orderBy("id")
        .select("a", "b")
        .collect()
    )
    assert items == list(cases.values())


@pytest.mark.parametrize("any_depth", [False, True])
def test_malformed_and_empty_xml_pages_have_no_items(spark, any_depth):
    valid = xml_payload("<item><a>1</a></item>")
    payloads = [
        valid[:-3],
        valid + "junk",
        valid.replace("1", "&nbsp;"),
        "",
        None,
        xml_payload(),
    ]
    payloads += ["<html><body>Busy<br></body></html>", "<response><header/></response>"]
    assert parse_xml_items(
        make_payloads_df(spark, payloads), AB_SCHEMA, any_depth
    ).isEmpty()


def test_nested_xml_items_require_any_depth(spark):
    pages = make_payloads_df(
        spark, [xml_payload("<item><a>1</a></item><zone><item><a>2</a></item></zone>")]
    )
    assert row_multiset(parse_xml_items(pages, AB_SCHEMA), "a") == Counter([("1",)])
    assert row_multiset(
        parse_xml_items(pages, AB_SCHEMA, any_depth=True), "item_no", "a"
    ) == Counter([(0, "1"), (1, "2")])


def test_expected_pages_is_derived_from_total_and_page_size(spark):
    cases = {
        (0, 10): 1,
        (10, 10): 1,
        (11, 10): 2,
        (5, 0): None,
        (-1, 10): None,
        ("x", 10): None,
    }
    pages = make_payloads_df(
        spark, [xml_payload(total=total, page_size=size) for total, size in cases]
    )
    parsed = parse_xml_pages(pages, AB_SCHEMA).orderBy("id").collect()
    assert [row.expected_pages for row in parsed] == list(cases.values())


def test_json_values_preserve_source_formatting(spark):
    cases = {
        '{"data": [{"a": 930.50, "b": 1e3}, {"a": 7, "b": null}]}': [
            ("930.50", "1e3"),
            ("7", None),
        ],
        r'{"data": [{"a": "x\": 1.50,", "b": "인"}]}': [('x": 1.50,', "인")],
        '{"data": [1, {"a": "x"}]}': [(None, None), ("x", None)],
        '{"data": []}': [],
    }
    invalid = [
        '{"data": [{"a": "1"}], "page":',
        '{"data": []} junk',
        '{"data": {"a": "1"}}',
    ]
    invalid += ["{'data': []}", '[{"data": []}]', '{"code": 1}', "", None]
    cases |= dict.fromkeys(invalid)
    parsed = parse_json_pages(make_payloads_df(spark, cases), AB_SCHEMA).collect()
    assert {row.payload: row.records for row in parsed} == cases


def test_station_text_strips_header_and_footer_and_validates_field_count(spark):
    lines = [f"  {weather_line('1', separator=' \t')} ", "", weather_line("3") + " 9"]
    payloads = [
        "\n \n" + weather_payload(*lines, newline="\r\n"),
        weather_payload(),
        "#only",
        None,
    ]
    parsed = parse_station_text_lines(make_payloads_df(spark, payloads))
    assert row_multiset(parsed, "TM", "rejected") == Counter(
        [("1", False), (None, True), ("3", True)]
    )


def test_csv_fields_are_mapped_by_position(spark):
    content = '﻿x,y\r\n"1, ""2""", NA \r\n\r\n,\r\nshort\r\n1,2,3\r\n'
    records = landing.parse_csv_records(
        make_df(spark, "content string", [(content,), ("",)]), AB_SCHEMA
    )
    assert row_multiset(records.filter("NOT rejected"), "a", "b") == Counter(
        [('1, "2"', " NA "), (None, None)]
    )
    assert row_multiset(records.filter("rejected"), "raw_line") == Counter(
        [("short",), ("1,2,3",)]
    )


def test_reads_only_completed_files_from_collector_folders(spark, tmp_path):
    folder = tmp_path / "collector" / "weather" / "2024" / "06" / "01"
    folder.mkdir(parents=True)
    content = f"﻿,0,1\n0,0,{weather_line('202406010000', separator=',')}\n1,2\n"
    for name in ("hour.csv", "hour.csv.tmp"):
        (folder / name).write_text(content, encoding="utf-8")

    files = landing.filter_completed_files(
        landing.scan_landing_files(spark, str(tmp_path)), "weather"
    )
    assert row_multiset(files, "folder_date", "content") == Counter(
        [(date(2024, 6, 1), content)]
    )
    weather_df = landing.scan_weather_day(
        spark, str(folder.parents[2]), date(2024, 6, 1)
    )
    assert row_multiset(weather_df, "S", "TM") == Counter([("113", "202406010000")])


def test_landing_csv_scan_filters_by_run_date(spark, tmp_path):
    for day in (1, 2):
        folder = tmp_path / f"run_date=2024-06-0{day}"
        folder.mkdir()
        (folder / "part.csv").write_bytes(
            f'﻿a,b\r\n00{day},"x ""y"""\r\nz,z\r\n'.encode()
        )
    landed_df = landing.scan_landing_csv(
        spark, str(tmp_path), extend_schema(AB_SCHEMA, run_date=DATE), date(2024, 6, 2)
    )
    assert row_multiset(landed_df, "a", "b") == Counter([("002", 'x "y"'), ("z", "z")])


def test_pagination_stops_at_first_page_without_records(spark):
    record_counts = [
        (1, 1, 50),
        (1, 2, 3),
        (1, 3, 0),
        (1, 4, 9),
        (2, 1, 5),
        (2, 3, 5),
        (3, 2, 5),
        (4, 1, None),
    ]
    stop_pages = runs.find_stop_pages(
        make_df(spark, "request_id long, page_no int, n int", record_counts), F.col("n")
    )
    assert set(row_multiset(stop_pages)) == {
        (1, 3, "empty"),
        (2, 2, "missing"),
        (3, 1, "missing"),
        (4, 1, "error"),
    }


def test_unusable_pages_are_reported_with_failure_reason(spark):
    valid = xml_payload(total=45)
    payloads = {1: valid, 2: valid[:-1], 4: "<response/>", 5: valid, 6: None}
    page_rows = [
        page(page_no, payload, page_no=page_no) for page_no, payload in payloads.items()
    ]
    pages = input_table(
        spark, "airport_code_pages", [*page_rows, page(9, None, request_id=2)]
    )
    report = runs.find_unusable_pages(
        pages.select("request_id").distinct(), runs.counted_pages(pages, AB_SCHEMA)
    )
    expected = {
        (1, 2, "malformed"),
        (1, 3, "missing"),
        (1, 4, "no body"),
        (2, 1, "no page count"),
    }
    assert set(row_multiset(report, "request_id", "page_no", "fault")) == expected


def test_huge_total_reports_missing_pages_as_single_range(spark):
    pages = input_table(
        spark, "airport_code_pages", [page(1, xml_payload(total=10**15))]
    )
    report = runs.find_unusable_pages(
        pages.select("request_id"), runs.counted_pages(pages, AB_SCHEMA)
    )
    assert row_multiset(report, "page_no", "through_page", "fault") == Counter(
        [(2, 10**14, "missing")]
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = scan_or_empty(spark, str(tmp_path / "nothing"), AB_SCHEMA)
    assert df.columns == ["a", "b"]
    assert df.isEmpty()


def test_rejects_inputs_with_schema_drift(spark, tmp_path):
    drifted_df = make_df(spark, "cityCode int, cityEng string", [(1, "x")])
    drifted_df.write.parquet(table_path(str(tmp_path), "airport_codes"))
    with pytest.raises(
        SchemaError, match="cityCode should be string but is int.*cityKor.*missing"
    ):
        read_validated_inputs(spark, str(tmp_path), "airport_codes")


def test_weather_scan_is_splittable_and_treats_missing_day_as_empty(spark, tmp_path):
    folder = tmp_path / "2024" / "06" / "01"
    days = (date(2024, 6, 1), date(2024, 6, 2))
    folder.mkdir(parents=True)
    (folder / "hour.csv").write_text(f"0,0,{weather_line('1', separator=',')}\n" * 1001)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    weather_df = landing.scan_weather_day(session, str(tmp_path), *days)
    rows_per_partition = row_multiset(weather_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 1000 and len(rows_per_partition) > 1
    assert landing.scan_weather_day(spark, str(tmp_path), days[1]).isEmpty()
