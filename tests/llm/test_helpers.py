"""Tests for the row numbering, varint packing and prefix scan helpers."""

import operator
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apron.llm.batches import iter_chunk_slices, segment_sums
from apron.llm.expressions import code_points, prefix_scan, text_between
from apron.llm.packets import distinct_keys, pack_varints, unpack_varints
from apron.llm.staging import staged, with_position
from apron.workspace import exists

non_negative_ints = st.integers(0, 2**63 - 1) | st.integers(0, 300)


@given(st.lists(st.lists(non_negative_ints, max_size=6), max_size=6))
def test_varints_round_trip(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    packed = pack_varints(values, [len(segment) for segment in segments])
    assert unpack_varints(packed).tolist() == values.tolist()
    assert [
        unpack_varints(packed.slice(i, 1)).tolist() for i in range(len(segments))
    ] == segments


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 7, 2**40, 2**40 + 1])] * 4), max_size=30
    )
)
def test_distinct_keys_handles_composite_key_overflow(keys):
    distinct, inverse = distinct_keys(np.array(keys, np.int64).reshape(-1, 4).T)
    assert list(map(tuple, distinct.T.tolist())) == sorted(set(keys))
    assert list(map(tuple, distinct.T[inverse].tolist())) == keys


def test_segment_sums_and_chunk_slices_handle_empty_segments():
    assert segment_sums(np.arange(1, 6), np.array([0, 2, 0, 3, 0])).tolist() == [
        0,
        3,
        0,
        12,
        0,
    ]
    assert list(iter_chunk_slices(np.array([3, 3, 50, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_with_position_accumulates_rows_or_weights_across_partitions(spark):
    df = spark.range(0, 500, 1, 7)
    numbered_df = with_position(df, "at", [F.desc("id")])
    assert dict(numbered_df.collect()) == {i: 499 - i for i in range(500)}
    weighted_df = with_position(df, "at", ["id"], F.col("id"))
    assert dict(weighted_df.collect()) == {i: sum(range(i)) for i in range(500)}


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        staged_file = staged_df.inputFiles()[0]
    assert not exists(spark, staged_file)


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    df = spark.createDataFrame([(array,) for array in arrays], "x array<int>")
    sums = df.select(prefix_scan(F.col("x"), operator.add)).collect()
    assert [row[0] for row in sums] == [list(accumulate(array)) for array in arrays]


def test_text_between_slices_by_code_point_and_preserves_bom(spark):
    substring = text_between(code_points(F.lit("😀﻿é!")), F.lit(1), F.lit(3))
    assert spark.range(1).select(substring).first()[0] == "﻿é"
