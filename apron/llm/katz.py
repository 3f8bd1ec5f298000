"""Score texts with a Katz backoff language model.

A word w observed after context h has probability d(c) * c(hw) / total(h), where d is the
Good-Turing discount for its count. An unseen word has backoff(h) * P(w | h minus its oldest word),
where backoff(h) normalises the probabilities given h to sum to exactly 1 (Katz, "Estimation of
probabilities from sparse data for the language model component of a speech recognizer").

A model is stored as a directory of Parquet tables. ``w0`` is the predicted word, ``w1`` the
preceding word, and so on, each encoded as its id in the ``vocabulary`` table:

- ``ngrams/order=n``: ``w0`` to ``w<n-1>`` and their ``count``, without pruning.
- ``contexts/order=n``: ``w1`` to ``w<n-1>``, their ``total`` and their ``backoff`` weight.
- ``summary``: one row with the discounts and the corpus totals.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.llm.batches import segment_sums
from apron.llm.packets import count_keys, lookup_keys, read_lookup_results
from apron.llm.staging import shuffle_partitions, materialize_table
from apron.llm.word_ids import EncodedCorpus, extract_ngrams, encode_corpus
from apron.schemas import DOUBLE, LONG, build_schema

SCORES_SCHEMA = build_schema(
    n_tokens=LONG, n_known=LONG, unigram_score=DOUBLE, score=DOUBLE
)
_TOKENS_PER_SHARD = 1_000_000


class KatzSummary(NamedTuple):
    """Model discounts and corpus totals; ``discounts[n - 1][c - 1]`` is d(c) for order n."""

    discounts: list[list[float]]
    n_tokens: int
    n_words: int
    unigram_total: int
    unseen_mass: float

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    @property
    def unknown_probability(self) -> float:
        """The probability of an out-of-vocabulary word, assuming ``n_words + 1`` such words."""
        return self.unseen_mass / (self.n_words + 1)


_SUMMARY_SCHEMA = (
    "discounts array<array<double>>, n_tokens long, n_words long, unigram_total long, "
    "unseen_mass double"
)


class KatzModel(NamedTuple):
    """A persisted model; ``ngrams`` and ``contexts`` are keyed by n-gram order."""

    summary: KatzSummary
    vocabulary: DataFrame
    ngrams: Mapping[int, DataFrame]
    contexts: Mapping[int, DataFrame]


def good_turing_discounts(
    count_freqs: Mapping[int, int], discount_cutoff: int
) -> list[float]:
    """Compute Katz discounts for counts 1 to ``discount_cutoff``; larger counts are not discounted.

    Small or heavily duplicated corpora can produce discounts outside (0, 1]. In that case the
    cutoff is lowered until they are valid, falling back to no discounting.
    """
    n = [count_freqs.get(count, 0) for count in range(discount_cutoff + 2)]
    for k in range(discount_cutoff, 1, -1):
        if not all(n[1 : k + 2]) or (k + 1) * n[k + 1] >= n[1]:
            continue
        correction = (k + 1) * n[k + 1] / n[1]
        ratios = [(c + 1) * n[c + 1] / (c * n[c]) for c in range(1, k + 1)]
        if all(correction < ratio <= 1 for ratio in ratios):
            return [(ratio - correction) / (1 - correction) for ratio in ratios]
    return []


def fit_katz(
    corpus: EncodedCorpus, path: str, order: int = 2, discount_cutoff: int = 5
) -> KatzModel:
    """Fit a model on all n-grams of the corpus's training texts and write it to a new ``path``.

    Duplicate texts are counted every time. If discounting frees no mass for a context, its total is
    incremented by one, so no word has zero probability. With no training texts, every token is out
    of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = corpus.blocks.sparkSession
    n_shards = _num_shards(spark, corpus.n_tokens)
    vocabulary = materialize_table(corpus.vocabulary, f"{path}/vocabulary")
    unigrams = materialize_table(
        vocabulary.selectExpr("id AS w0", "count"), f"{path}/ngrams/order=1"
    )
    discounts = [_fit_discounts(unigrams, discount_cutoff)]
    totals = _aggregate_context_totals(
        unigrams, [], discounts[0], F.count("*").alias("n_words")
    ).first()

    ngrams, contexts = {1: unigrams}, {}
    for n in range(2, order + 1):
        counts = count_keys(
            corpus.blocks,
            partial(_training_ngrams, order=n),
            _word_columns(0, n),
            n_shards,
        )
        ngrams[n] = materialize_table(counts, f"{path}/ngrams/order={n}")
        discounts.append(_fit_discounts(ngrams[n], discount_cutoff))
        masses = _context_masses(ngrams[n], ngrams[n - 1], discounts[-1], discounts[-2])
        if n == 2:
            masses = masses.withColumn("shorter_total", F.lit(totals.total))
        else:
            lower_totals = contexts[n - 1].selectExpr(
                *_word_columns(1, n - 1), "total AS shorter_total"
            )
            masses = masses.join(lower_totals, _word_columns(1, n - 1))
        backoff_expr = (
            "(spare / total) / ((shorter_total - taken) / shorter_total) AS backoff"
        )
        weights = masses.selectExpr(*_word_columns(1, n), "total", backoff_expr)
        contexts[n] = materialize_table(weights, f"{path}/contexts/order={n}")

    unseen_mass = totals.spare / totals.total
    summary = KatzSummary(
        discounts, totals.seen, totals.n_words, totals.total, unseen_mass
    )
    materialize_table(
        spark.createDataFrame([summary], _SUMMARY_SCHEMA).coalesce(1), f"{path}/summary"
    )
    return KatzModel(summary, vocabulary, ngrams, contexts)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that ``fit_katz`` wrote to ``path``."""
    summary = KatzSummary(*spark.read.parquet(f"{path}/summary").first())

    def read_by_order(table: str, min_order: int) -> dict[int, DataFrame]:
        orders = range(min_order, summary.order + 1)
        return {n: spark.read.parquet(f"{path}/{table}/order={n}") for n in orders}

    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    return KatzModel(
        summary, vocabulary, read_by_order("ngrams", 1), read_by_order("contexts", 2)
    )


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Encode raw texts with the model's vocabulary and score them with ``score_corpus``."""
    return score_corpus(
        encode_corpus(docs, keep_cols, text, vocabulary=model.vocabulary), model
    )


def score_corpus(
    corpus: EncodedCorpus, model: KatzModel, smoothing: float = 0.1
) -> DataFrame:
    """Return one row per text, including duplicates, with its passthrough columns and scores.

    ``score`` is the log10 probability, ``n_tokens`` the token count and ``n_known`` the number of
    in-vocabulary tokens. ``unigram_score`` comes from a unigram model with additive ``smoothing``.
    These overwrite passthrough columns of the same name. A null or empty text consists of only the
    end token. Texts are never truncated.
    """
    summary = model.summary
    n_shards = _num_shards(
        corpus.blocks.sparkSession, max(corpus.n_tokens, summary.n_tokens)
    )
    # Each table's lookup key is the slice [first:stop] of every token's n-gram.
    tables = {(0, n): table for n, table in model.ngrams.items()}
    tables |= {(1, n): table for n, table in model.contexts.items()}
    tokens = corpus.blocks.select("block", "lengths", "ids")

    def lookup_slice(first: int, stop: int) -> DataFrame:
        key_fn = partial(_slice_ngrams, first=first, stop=stop)
        results = lookup_keys(
            tokens, key_fn, tables[first, stop], stop - first, n_shards
        )
        return results.selectExpr(
            "block AS asker", f"'{first}:{stop}' AS part", "shard", "packet"
        )

    passthrough_schema = corpus.blocks.schema["kept"].dataType.elementType
    passthrough_fields = [
        field
        for field in passthrough_schema
        if field.name.lower() not in SCORES_SCHEMA.names
    ]

    def score_block(blocks: pa.Table, lookup_results: pa.Table) -> pa.Table:
        (block,) = blocks.to_batches()
        lengths = block["lengths"].flatten().to_numpy()
        rows = block["kept"].flatten()
        unigram_counts, probabilities = _compute_token_probabilities(
            extract_ngrams(block, summary.order), lookup_results, summary, n_shards
        )
        smoothed = (unigram_counts + smoothing) / (
            summary.n_tokens + smoothing * (summary.n_words + 1)
        )
        token_metrics = unigram_counts > 0, np.log10(smoothed), np.log10(probabilities)
        sums = [segment_sums(values, lengths) for values in token_metrics]
        columns = {field.name: rows.field(field.name) for field in passthrough_fields}
        return pa.table(
            columns | dict(zip(SCORES_SCHEMA.names, [lengths, *sums], strict=True))
        )

    lookup_results = reduce(
        DataFrame.union, (lookup_slice(*bounds) for bounds in tables)
    )
    cogrouped = corpus.blocks.groupBy("block").cogroup(lookup_results.groupBy("asker"))
    return cogrouped.applyInArrow(
        score_block, StructType([*passthrough_fields, *SCORES_SCHEMA])
    )


def _compute_token_probabilities(
    ngrams: np.ndarray, lookup_results: pa.Table, summary: KatzSummary, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram count and its probability given its longest context."""

    def read_values(first: int, stop: int) -> np.ndarray:
        slice_results = lookup_results.filter(pc.field("part") == f"{first}:{stop}")
        return read_lookup_results(ngrams[first:stop], slice_results, n_shards)

    def apply_discounts(counts: np.ndarray, n: int) -> np.ndarray:
        return counts * np.array([0, *summary.discounts[n - 1], 1.0]).take(
            counts, mode="clip"
        )

    (unigram_counts,) = read_values(0, 1)

    def compute_probs(n: int) -> np.ndarray:
        if n == 1:
            unigram_probs = apply_discounts(unigram_counts, 1) / summary.unigram_total
            return np.where(
                unigram_counts > 0, unigram_probs, summary.unknown_probability
            )
        lower_probs = compute_probs(n - 1)
        (counts,), (totals, backoffs) = read_values(0, n), read_values(1, n)
        backoff_probs = lower_probs * np.where(totals > 0, backoffs.view(np.float64), 1)
        return np.divide(
            apply_discounts(counts, n), totals, out=backoff_probs, where=counts > 0
        )

    return unigram_counts, compute_probs(summary.order)


def _context_masses(
    ngrams: DataFrame,
    lower_ngrams: DataFrame,
    discounts: list[float],
    lower_discounts: list[float],
) -> DataFrame:
    """Compute each context's totals and its words' discounted lower-order count (``taken``)."""
    n = len(ngrams.columns) - 1
    suffixes = lower_ngrams.withColumnRenamed("count", "suffix_count").hint(
        "shuffle_hash"
    )
    lower_mass = F.sum(_discounted_count("suffix_count", lower_discounts)).alias(
        "taken"
    )
    return _aggregate_context_totals(
        ngrams.join(suffixes, _word_columns(0, n - 1)),
        _word_columns(1, n),
        discounts,
        lower_mass,
    )


def _aggregate_context_totals(
    ngrams: DataFrame,
    context_cols: list[str],
    discounts: list[float],
    extra_agg: Column,
) -> DataFrame:
    """Aggregate each context's denominator (``total``) and mass for unseen words (``spare``)."""
    leftover_mass = F.sum(F.col("count") - _discounted_count("count", discounts))
    raw_total = F.zeroifnull(F.sum("count"))
    return ngrams.groupBy(*context_cols).agg(
        raw_total.alias("seen"),
        F.when(leftover_mass > 0, raw_total).otherwise(raw_total + 1).alias("total"),
        F.when(leftover_mass > 0, leftover_mass).otherwise(1.0).alias("spare"),
        extra_agg,
    )


def _fit_discounts(ngrams: DataFrame, discount_cutoff: int) -> list[float]:
    count_freqs = (
        ngrams.filter(F.col("count") <= discount_cutoff + 1)
        .groupBy("count")
        .agg(F.count("*"))
    )
    return good_turing_discounts(dict(count_freqs.collect()), discount_cutoff)


def _discounted_count(count_col: str, discounts: list[float]) -> Column:
    index = F.least(F.col(count_col) - 1, F.lit(len(discounts))).cast("int")
    return F.col(count_col) * F.lit([*discounts, 1.0])[index]


def _training_ngrams(block: pa.RecordBatch, order: int) -> np.ndarray:
    is_training = block["learned"].flatten().to_numpy(zero_copy_only=False)
    token_mask = np.repeat(is_training, block["lengths"].flatten().to_numpy())
    return extract_ngrams(block, order).compress(token_mask, axis=1)


def _slice_ngrams(block: pa.RecordBatch, first: int, stop: int) -> np.ndarray:
    return extract_ngrams(block, stop)[first:]


def _word_columns(first: int, stop: int) -> list[str]:
    return [f"w{offset}" for offset in range(first, stop)]


def _num_shards(spark: SparkSession, n_tokens: int) -> int:
    return max(shuffle_partitions(spark), math.ceil(n_tokens / _TOKENS_PER_SHARD))
