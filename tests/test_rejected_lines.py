"""Test the fast path for finding malformed CSV lines against a full parse."""

from itertools import product

import pytest

from apron.schemas import text_schema
from apron.sources.landing import parse_csv_records, find_rejected_lines
from tests.building import row_multiset, make_df


@pytest.mark.parametrize("quoted", [True, False])
def test_find_rejected_lines_matches_csv_parser(spark, quoted):
    # Synthetic input: every line of up to four characters that may affect CSV parsing.
    alphabet = ',"가 #\\\r\x00\uffff'
    lines = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    files_df = make_df(
        spark, "path string, content string", [("f.csv", "\n".join(["header", *lines]))]
    )
    schema = text_schema(["a", "b", "c"])
    expected = row_multiset(
        parse_csv_records(files_df, schema, quoted).filter("rejected"),
        "path",
        "raw_line",
    )
    assert 0 < expected.total() < len(lines)
    assert row_multiset(find_rejected_lines(files_df, schema, quoted)) == expected
