"""Tests for the Pfair schedule's fairness guarantee and the resulting source mix."""

from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from apron.llm.mixing import mix_sources, pfair_slots, tempered_weights

WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2}


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "IF(id < 3000, 'web', IF(id < 3600, 'books', IF(id < 3700, 'x', NULL)))"
    )
    return spark.range(3900).selectExpr("id AS doc_id", f"{source_expr} AS source")


def collect_ordered_rows(mixed_df):
    rows = mixed_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def max_source_lag(sources, weights):
    slot_counts, max_lag = Counter(), 0
    for n_slots, source in enumerate(sources, 1):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(abs(w * n_slots - slot_counts[name]) for name, w in weights.items()),
        )
    return max_lag


@given(st.lists(st.integers(1, 10**6) | st.integers(1, 5), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(shares):
    slots = list(islice(pfair_slots(shares), 120))
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert max_source_lag([source for source, *_ in slots], weights) < 1
    assert all(
        release <= slot < deadline for slot, (*_, release, deadline) in enumerate(slots)
    )


def test_mix_maintains_weights_until_a_source_is_exhausted(docs):
    rows = collect_ordered_rows(
        mix_sources(docs, WEIGHTS | {"absent": 1, "x": 0}, block_size=10)
    )
    assert Counter(row.source for row in rows) == {"web": 500, "books": 300, None: 200}
    assert len({row.doc_id for row in rows}) == 1000
    assert max_source_lag([row.source for row in rows], WEIGHTS) < 10
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert max(row.doc_id for row in rows if row.source == "web") > 2900
    assert (
        collect_ordered_rows(mix_sources(docs.repartition(3), WEIGHTS, block_size=10))
        == rows
    )


def test_upsamples_within_epoch_limit_and_sizes_blocks_to_fit_max_blocks(docs):
    rows = collect_ordered_rows(mix_sources(docs, WEIGHTS, epochs=4, max_blocks=40))
    assert Counter((row.source, row.epoch) for row in rows) == {
        ("web", 0): 2000,
        **{("books", epoch): 600 for epoch in range(2)},
        **{(None, epoch): 200 for epoch in range(4)},
    }
    assert Counter(row.slot for row in rows) == dict.fromkeys(range(40), 100)


def test_handles_null_keys_duplicate_rows_and_column_collisions(spark):
    rows = [(None, "a", 1), (None, "a", 2), (7, "b", 3), (7, "b", 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, `rank.x` int")
    df = df.withColumns(
        {"Slot": F.lit("clash"), "quota": F.lit("kept"), "row": F.lit(0)}
    )
    mixed = collect_ordered_rows(mix_sources(df, {"a": 1, "b": 1}, block_size=1))
    assert [(row.source, row.slot, row.quota) for row in mixed] == [
        (source, slot, "kept") for slot, source in enumerate("abab")
    ]
    assert sorted(row["rank.x"] for row in mixed) == [1, 2, 3, 3]


def test_empty_input_gives_empty_mix_and_negative_weights_raise(docs):
    assert mix_sources(docs.filter("false"), WEIGHTS).collect() == []
    assert mix_sources(docs, tempered_weights({})).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_tempering_downweights_only_sources_above_the_mean():
    assert tempered_weights({"a": 1, "b": 299, "c": 900}) == {
        "a": 1,
        "b": 299,
        "c": 600,
    }
