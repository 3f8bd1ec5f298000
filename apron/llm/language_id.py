"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. Learned
transitions use neighbouring words to resolve ambiguity while still allowing code-switching within
a text. Labels are only available per document, so the CRF is trained on synthetic code-switched
sequences built by concatenating passages from different documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from apron.llm import crf
from apron.llm.batches import (
    Tokens,
    extend_hashes,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    split_words,
    text_udf,
)
from apron.llm.expressions import with_struct_fields
from apron.llm.staging import staged
from apron.schemas import DOUBLE, LONG, TEXT, build_schema

UNDETERMINED = "und"
_SEGMENT_SCHEMA = build_schema(lang=TEXT, first_word=LONG, n_words=LONG)
PREDICTION_SCHEMA = build_schema(
    lang_pred=TEXT, score=DOUBLE, n_words=LONG, segments=ArrayType(_SEGMENT_SCHEMA)
)

# These limits bound the size of the model sent to every task (8 bytes per feature per language).
_FEATURE_BITS, _MOST_LANGUAGES = 17, 200
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3
# Match up to 12 words. Long runs without whitespace are split to bound the passage size.
_PASSAGE_PATTERN = r"(?:\S{1,40}+\s{0,4}+){1,12}"
_PASSAGES_PER_SEQUENCE = 4
_SEQUENCES_PER_STEP = 64
_LEARNING_RATE = 0.05


class LanguageModel(NamedTuple):
    """A fitted CRF for language identification.

    ``weights`` has one row per language, and one column per hashed feature followed by one per
    lexicon. ``listed[i, j]`` is true if word i of ``lexicon`` is in the lexicon of language j.
    """

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 1000,
    passages_per_language: int = 4000,
    epochs: int = 2,
) -> LanguageModel:
    """Fit a CRF on a bounded sample of the labelled rows whose text contains a letter.

    For each language, up to ``docs_per_language`` distinct texts are sampled by hash and split in
    full into passages, of which ``passages_per_language`` are sampled the same way. The model is
    therefore independent of duplicate rows, row order and input partitioning.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "text"
    )
    with staged(
        _sample_per_language(labelled, docs_per_language).select("lang", passage)
    ) as passages:
        sample = _sample_per_language(passages, passages_per_language).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    return _train(
        sample["text"].combine_chunks(), sample["lang"].combine_chunks(), epochs
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the ``PREDICTION_SCHEMA`` columns to ``docs``, overwriting any of the same name.

    All ``n_words`` words containing a letter are labelled, without truncation, and ``segments``
    lists the runs of equal labels. ``lang_pred`` is the language with the largest expected share of
    the words, with ties broken by name, and ``score`` is that share. Null texts and texts without
    letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    predict_udf = text_udf(lambda texts: _predict(model, texts), PREDICTION_SCHEMA)
    return with_struct_fields(
        docs, predict_udf(F.make_valid_utf8(text)), PREDICTION_SCHEMA.names
    )


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, prefiltering to reduce the shuffle."""
    sizes = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(_MOST_LANGUAGES + 1)
    )
    if len(sizes) > _MOST_LANGUAGES:
        raise ValueError(f"There are more than {_MOST_LANGUAGES} languages")
    size_by_lang = F.create_map(*(F.lit(value) for row in sizes for value in row))
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = texts.filter(
        unit_hash * size_by_lang.cast("map<string,long>")[F.col("lang")]
        <= 2 * sample_size
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(unit_hash, "text"))
    return (
        candidates.distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {sample_size}")
        .drop("rank")
    )


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words of only letters and marks, dropping words with no letter."""
    raw_words, codes, lengths = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"^\PL+|[^\pL\pM]+", ""
    )
    words = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    codes = words.indices.fill_null(-1).to_numpy()[codes]
    return Tokens(
        words.dictionary, codes[codes >= 0], segment_sums(codes >= 0, lengths)
    )


def _extract_features(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' features as parallel arrays of word indices and feature indices."""
    # Pad words with spaces, so prefixes and suffixes are the n-grams that start or end with one.
    padded = "".join(f" {word} " for word in words.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    char_to_word = segment_ids(pc.utf8_length(words).to_numpy() + 2).astype(np.int32)
    is_boundary = code_points == ord(" ")
    word_indices = []
    features = []
    hashes = np.zeros(len(code_points), np.uint64)
    for width in range(1, _LONGEST_AFFIX + 2):
        count = max(len(code_points) - width + 1, 0)
        hashes = extend_hashes(hashes[:count] + code_points[width - 1 :], width)
        mask = char_to_word[:count] == char_to_word[width - 1 :]
        if width == 1:
            mask &= ~is_boundary
        elif width > _LONGEST_NGRAM:
            mask &= is_boundary[:count] | is_boundary[width - 1 :]
        starts = np.flatnonzero(mask)
        word_indices.append(char_to_word[starts])
        features.append((hashes[starts] >> (64 - _FEATURE_BITS)).view(np.int64))

    lexicon_indices = pc.index_in(words, model.lexicon).fill_null(-1).to_numpy()
    known_indices = np.flatnonzero(lexicon_indices >= 0)
    rows, lang_ids = np.nonzero(model.listed[lexicon_indices[known_indices]])
    lexicon_features = 2**_FEATURE_BITS + lang_ids
    return np.concatenate([*word_indices, known_indices[rows]]), np.concatenate(
        [*features, lexicon_features]
    )


def _compute_potentials(
    model: LanguageModel, words: Tokens, word_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    scores = [
        np.bincount(word_indices, row[features], len(words.distinct))
        for row in model.weights
    ]
    return crf.scores_to_potentials(np.stack(scores, axis=1)).take(words.codes, axis=0)


def _train(passages: pa.Array, passage_langs: pa.Array, epochs: int) -> LanguageModel:
    """Maximise the likelihood of concatenated passages with AdaGrad."""
    encoded = passage_langs.dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    labels = encoded.indices.to_numpy()
    words = _tokenize(passages)
    counts = np.zeros((len(words.distinct), len(languages)), np.int32)
    np.add.at(counts, (words.codes, np.repeat(labels, words.lengths)), 1)
    in_lexicon = counts >= _LEXICON_MIN_COUNT
    is_frequent = in_lexicon.any(axis=1)
    weights = np.zeros((len(languages), 2**_FEATURE_BITS + len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    lexicon = words.distinct.filter(is_frequent)
    model = LanguageModel(
        languages, lexicon, in_lexicon[is_frequent], weights, transitions
    )

    # Transitions use a higher learning rate: each has a single weight, whereas a word has dozens.
    rates = (_LEARNING_RATE, 10 * _LEARNING_RATE)
    parameters = (weights, transitions)
    grad_sq_sums = (np.ones_like(weights), np.ones_like(transitions))
    rng = np.random.default_rng(0)
    batch_size = _PASSAGES_PER_SEQUENCE * _SEQUENCES_PER_STEP
    for _ in range(epochs):
        order = rng.permutation(len(passages))
        for start in range(0, len(order), batch_size):
            batch_indices = order[start : start + batch_size]
            gradients = _compute_gradients(
                model, passages.take(batch_indices), labels[batch_indices]
            )
            for param, grad_sq_sum, rate, grad in zip(
                parameters, grad_sq_sums, rates, gradients
            ):
                grad_sq_sum += grad**2
                param += rate * grad / np.sqrt(grad_sq_sum)
    return model


def _compute_gradients(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature and transition gradients as observed minus expected counts."""
    words = _tokenize(passages)
    lengths = np.add.reduceat(
        words.lengths, range(0, len(labels), _PASSAGES_PER_SEQUENCE)
    )
    word_indices, features = _extract_features(words.distinct, model)
    potentials = _compute_potentials(model, words, word_indices, features)
    marginals, expected_transitions = crf.compute_expectations(
        potentials, lengths, np.exp(model.transitions)
    )

    one_hot = np.eye(len(model.languages))[np.repeat(labels, words.lengths)]
    word_grads = [
        np.bincount(words.codes, grad, len(words.distinct))
        for grad in (one_hot - marginals).T
    ]
    feature_grads = [
        np.bincount(features, grad[word_indices], model.weights.shape[1])
        for grad in word_grads
    ]
    non_final = crf.non_final_tokens(lengths)
    return (
        np.stack(feature_grads),
        one_hot[non_final].T @ one_hot[non_final + 1] - expected_transitions,
    )


def _predict(model: LanguageModel, texts: pa.Array) -> list:
    words = _tokenize(texts)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    if model.languages:
        potentials = _compute_potentials(
            model, words, *_extract_features(words.distinct, model)
        )
        lengths = words.lengths
        marginals = crf.compute_marginals(
            potentials, lengths, np.exp(model.transitions)
        )
    else:
        lengths = np.zeros_like(words.lengths)
        marginals = np.zeros((0, 1))
    shares = segment_sums(marginals, lengths) / np.maximum(lengths, 1)[:, None]
    predicted = np.where(lengths > 0, shares.argmax(axis=1), len(model.languages))
    segments = _build_segments(marginals.argmax(axis=1), lengths, lang_names)
    return [
        lang_names.take(predicted),
        np.minimum(shares.max(axis=1), 1),
        words.lengths,
        segments,
    ]


def _build_segments(
    labels: np.ndarray, lengths: np.ndarray, lang_names: pa.Array
) -> pa.Array:
    text_ids = segment_ids(lengths)
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1))
    fields = [
        lang_names.take(labels[starts]),
        starts - lengths_to_offsets(lengths)[text_ids[starts]],
        np.diff(starts, append=len(labels)),
    ]
    segments = pa.StructArray.from_arrays(fields, _SEGMENT_SCHEMA.names)
    return to_list_array(
        segments, np.bincount(text_ids[starts], minlength=len(lengths))
    )
