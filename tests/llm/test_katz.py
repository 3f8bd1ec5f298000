"""Tests for the Katz backoff model against a textbook reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apron.llm import sql
from apron.llm.katz import (
    fit_katz,
    good_turing_discounts,
    load_katz,
    score_corpus,
    score_texts,
)
from apron.llm.word_ids import encode_corpus
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)

END, START = "", None
TRAINING_TEXTS = [
    *(generate_text(seed, 300) for seed in range(40)),
    *["ta re ta re"] * 9,
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [
    generate_text(99, 200),
    "zzz ta yyy xxx re",
    generate_text(100, 30_000),
    "ta re ta mi",
    None,
]


def ngrams(text, order):
    tokens = [START] * (order - 1) + words_of(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_model(texts, order):
    """Build a dict-based P(word | context), deriving backoff weights by summing probabilities."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(gram for text in texts for gram in ngrams(text, n))
        discounts[n] = dict(
            enumerate(good_turing_discounts(Counter(counts.values()), 5), 1)
        )
        for gram, count in counts.items():
            counts_by_context[gram[:-1]][gram[-1]] = count

    @cache
    def seen_probs(context):
        counts = counts_by_context[context]
        discounted = {
            w: c * discounts[len(context) + 1].get(c, 1) for w, c in counts.items()
        }
        return {
            w: c / (sum(counts.values()) + (discounted == counts))
            for w, c in discounted.items()
        }

    @cache
    def backoff_weight(context):
        unseen_mass = 1 - sum(seen_probs(context).values())
        if not context:
            return unseen_mass / (len(counts_by_context[()]) + 1)
        return unseen_mass / (
            1 - sum(probability(context[1:], word) for word in seen_probs(context))
        )

    def probability(context, word):
        if word in seen_probs(context):
            return seen_probs(context)[word]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return probability


@pytest.fixture(scope="module")
def corpus(spark):
    docs = documents(spark, TRAINING_TEXTS + HELD_OUT_TEXTS)
    return encode_corpus(docs, learn=F.col("doc_id") < len(TRAINING_TEXTS))


@pytest.fixture(scope="module")
def bigram_folder(corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("katz") / "model")
    fit_katz(corpus, folder)
    return folder


def test_total_discount_equals_singleton_count():
    n = {1: 5000, 2: 1400, 3: 650, 4: 370, 5: 240, 6: 170}
    discounts = good_turing_discounts(n, 5)
    assert discounts[0] == pytest.approx((2 * 1400 / 5000 - 0.204) / (1 - 0.204))
    assert sum(n[c] * c * (1 - d) for c, d in enumerate(discounts, 1)) == pytest.approx(
        n[1]
    )
    assert len(good_turing_discounts(n | {5: 900}, 5)) == 3
    assert good_turing_discounts({7: 10}, 5) == []


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(corpus, tmp_path, order):
    model = fit_katz(corpus, str(tmp_path / "model"), order)
    assert all(model.summary.discounts[:2])
    probability = build_reference_model(TRAINING_TEXTS, order)
    expected = [
        sum(
            math.log10(probability(gram[:-1], gram[-1])) for gram in ngrams(text, order)
        )
        for text in TRAINING_TEXTS + HELD_OUT_TEXTS
    ]
    rows = collect_sorted_by_id(score_corpus(corpus, model))
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert [row.n_tokens for row in rows] == [
        len(words_of(t)) + 1 for t in TRAINING_TEXTS + HELD_OUT_TEXTS
    ]


def test_saved_model_probabilities_sum_to_one_per_context(spark, bigram_folder):
    summary, _, ngram_tables, context_tables = load_katz(spark, bigram_folder)

    def discount(count, n):
        return count * dict(enumerate(summary.discounts[n - 1], 1)).get(count, 1)

    unigrams = {
        word: discount(c, 1) / summary.unigram_total
        for word, c in ngram_tables[1].collect()
    }
    assert sum(unigrams.values()) + summary.unseen_mass == pytest.approx(1, abs=1e-12)
    discounted_counts = defaultdict(dict)
    for word, context, count in ngram_tables[2].collect():
        discounted_counts[context][word] = discount(count, 2)
    for context, total, backoff in context_tables[2].collect():
        unseen_mass = 1 - sum(unigrams[word] for word in discounted_counts[context])
        total_mass = (
            sum(discounted_counts[context].values()) / total + backoff * unseen_mass
        )
        assert total_mass == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_duplicate_rows_with_column_name_collisions(
    spark, bigram_folder
):
    rows = [(1, "ta re", "x", 7), (1, "ta re", "x", 7), (None, "TA  RE", None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, score string, block int"
    )
    scored = score_texts(
        docs, load_katz(spark, bigram_folder), ["doc_id", "score", "block"]
    )
    probability = build_reference_model(TRAINING_TEXTS, 2)
    expected = sum(
        math.log10(probability(gram[:1], gram[1])) for gram in ngrams("ta re", 2)
    )
    assert [
        (row.doc_id, row.block, row.score) for row in collect_sorted_by_id(scored)
    ] == [
        (doc_id, block, pytest.approx(expected))
        for doc_id, block in [(None, None), (1, 7), (1, 7)]
    ]


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_empty_training_set_gives_zero_log_probability(spark, tmp_path, texts):
    corpus = encode_corpus(documents(spark, texts), learn=False)
    rows = collect_sorted_by_id(
        score_corpus(corpus, fit_katz(corpus, str(tmp_path / "model")))
    )
    assert [(row.n_known, row.score, row.unigram_score) for row in rows] == [
        (0, 0, 0)
    ] * len(texts)
