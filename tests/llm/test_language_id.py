"""Tests for CRF inference against brute-force enumeration and accuracy on unseen texts."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from apron.llm import crf
from apron.llm.language_id import fit_language_model, identify_language
from tests.llm.texts import collect_sorted_by_id, documents, generate_text

# Three synthetic languages that share the syllable "na".
SYLLABLES = {
    "aa": "ta re mi so la na",
    "bb": "schu grö pfi zwe ung na",
    "cc": "кра бо ви жу ле na",
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


def labelled_df(spark):
    rows = [
        (generate_language_text(lang, seed, 200), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "dd"), ("12 34", "ee"), ("ta", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled_df(spark))


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_forward_backward_matches_enumeration(monkeypatch, stretch):
    monkeypatch.setattr(crf, "_STRETCH", stretch)
    rng = np.random.default_rng(1)
    lengths = np.array([5, 0, 1, 6, 2])
    potentials = rng.uniform(0.1, 1, (14, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_potentials in np.split(potentials, np.cumsum(lengths)[:-1]):
        weights = {
            path: math.prod(seq_potentials[range(len(seq_potentials)), path])
            * math.prod(transitions[step] for step in itertools.pairwise(path))
            for path in itertools.product(range(3), repeat=len(seq_potentials))
        }
        marginals.append(np.zeros_like(seq_potentials))
        for path, weight in weights.items():
            marginals[-1][range(len(seq_potentials)), path] += weight / sum(
                weights.values()
            )
            for step in itertools.pairwise(path):
                transition_counts[step] += weight / sum(weights.values())
    np.testing.assert_allclose(
        crf.compute_marginals(potentials, lengths, transitions), np.vstack(marginals)
    )
    np.testing.assert_allclose(
        crf.compute_expectations(potentials, lengths, transitions)[1], transition_counts
    )


def test_trained_model_prefers_self_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    refitted = fit_language_model(
        labelled_df(spark).union(labelled_df(spark)).repartition(3)
    )
    np.testing.assert_array_equal(refitted.weights, model.weights)


def test_locates_code_switches_and_resolves_ambiguous_words_from_context(spark, model):
    mixed_text = f"{generate_language_text('aa', 70, 30)} tare {generate_language_text('bb', 71, 50)} pfi, 42 Жубо {generate_language_text('cc', 72, 18)}"
    texts = [mixed_text, "tare miso na lata sore", "schugrö pfi na zweung grö"]
    mixed, aa_only, bb_only = collect_sorted_by_id(
        identify_language(documents(spark, texts), model)
    )
    assert list(map(tuple, mixed.segments)) == [
        ("aa", 0, 31),
        ("bb", 31, 51),
        ("cc", 82, 19),
    ]
    assert (mixed.lang_pred, mixed.score) == ("bb", pytest.approx(51 / 101, abs=0.02))
    assert [list(map(tuple, row.segments)) for row in (aa_only, bb_only)] == [
        [("aa", 0, 5)],
        [("bb", 0, 5)],
    ]


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    texts = [
        f"{generate_language_text('aa', 1, 40_000)} {generate_language_text('bb', 2, 60_000)}",
        "жу" * 50_000,
        None,
        "",
        "1 + 2",
    ]
    long_doc, single_word, *no_letters = collect_sorted_by_id(
        identify_language(documents(spark, texts), model)
    )
    assert (long_doc.lang_pred, long_doc.n_words) == ("bb", 100_000)
    assert long_doc.score == pytest.approx(0.6, abs=0.02)
    assert (single_word.lang_pred, single_word.n_words) == ("cc", 1)
    assert [tuple(row)[2:] for row in no_letters] == [("und", 0, 0, [])] * 3


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, model):
    docs = documents(spark, ["tare miso"]).withColumns(
        {"SCORE": F.lit("x"), "_record": F.lit(1)}
    )
    row, duplicate = identify_language(docs.union(docs), model).collect()
    assert (row.lang_pred, row.score > 0.9, row["_record"], row) == (
        "aa",
        True,
        1,
        duplicate,
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(labelled_df(spark).filter("false"))
    assert identify_language(documents(spark, []), empty_model).count() == 0
    row = identify_language(documents(spark, ["tare miso"]), empty_model).first()
    assert (row.lang_pred, row.score, row.n_words) == ("und", 0, 2)
