"""Tests for secret patterns, randomness statistics, secret detection and redaction."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from apron.llm.randomness import ALPHABETS, SYMBOL_CLASSES, score_randomness, normal_cdf
from apron.llm.secret_scan import compute_fdr_thresholds, redact, scan_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_native_plan,
    generate_text,
)

# All keys, passwords and tokens in this file are dummy test values.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "😀",
        "\n",
    ),
    *("AKIA", "Z7Q2M4X8", "0123456789ab", "abc", "x.y+z/"),
]
NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_open_connections",
    "SPARK_WORKER_CLEANUP_INTERVAL",
    "usr/local/share/applications/readme",
    "how-to-bake-bread-in-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "123e4567-e89b-12d3-a456-426614174000",
    "x" * 40,
    "-" * 60,
    "Ab1Z" * 10,
]


def find_spans_by_regex(text, group=2):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
    matches = [
        *((m.span(group), 0, "assign", 6) for m in assignments if len(m[2]) >= 6),
        *((m.span(), 1, "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.span(), 2, "hex", 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    spans = sorted(
        (a, order, kind, b)
        for (a, b), order, kind, min_len in matches
        if b - a >= min_len
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def key(seed, encoding="base62", length=40):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def scan_and_redact(spark, texts):
    docs = documents(spark, texts).repartition(2)
    scanned_df = scan_secrets(docs, compute_fdr_thresholds(docs))
    return collect_sorted_by_id(
        scanned_df.withColumn("redacted", redact("text", "secrets"))
    )


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token: token: abcdefgh", f"😀 {key(1, 'hex')} " * 4000]
    kind_counts = Counter()
    for row in scan_and_redact(spark, texts):
        expected = find_spans_by_regex(row.text or "")
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == expected
        kind_counts.update(kind for kind, *_ in expected)
    assert min(kind_counts[kind] for kind in ("assign", "access", "hex")) > 5


def test_randomness_statistics_match_reference_formulas(spark):
    tokens = [
        key(n, encoding, 60) for n, encoding in enumerate(ALPHABETS)
    ] + NON_SECRETS
    scored_df = documents(spark, [*tokens, "a+b_c", "a", None]).withColumn(
        "x", score_randomness(F.col("text"))
    )
    *rows, mixed_alphabet_row, single_char_row, null_row = collect_sorted_by_id(
        scored_df
    )
    assert (mixed_alphabet_row.x, single_char_row.x, null_row.x) == (None, None, None)
    for _, token, stats in rows:
        name, alphabet = next(
            item for item in ALPHABETS.items() if set(token) <= set(item[1])
        )
        n, m = len(token), len(alphabet)
        centred = np.array([alphabet.index(symbol) for symbol in token]) - (m - 1) / 2
        chi2 = sum((token.count(symbol) - n / m) ** 2 / (n / m) for symbol in alphabet)
        classes = [set(chars) & set(alphabet) for chars in SYMBOL_CLASSES]
        counts = [
            (sum(x in chars for x in token), n * len(chars) / m)
            for chars in classes
            if chars
        ]
        sign_changes = np.count_nonzero(np.diff(centred > 0))
        assert (stats.encoding, stats.class_freedom) == (name, len(counts) - 1)
        assert [
            stats.symbol_z,
            stats.class_chi2,
            stats.runs_z,
            stats.serial_z,
        ] == pytest.approx(
            [
                (chi2 - (m - 1)) / np.sqrt(2 * (m - 1) * (1 - 1 / n)),
                sum(
                    (observed - expected) ** 2 / expected
                    for observed, expected in counts
                ),
                (sign_changes - (n - 1) / 2) / np.sqrt((n - 1) / 4),
                centred[1:] @ centred[:-1] / np.var(range(m)) / np.sqrt(n - 1),
            ]
        )


def test_normal_cdf_is_accurate_to_one_percent(spark):
    z_scores = [-20, -8, -3, -1, -0.2, 0, 0.5, 3]
    actual = (
        spark.range(1).select(*(normal_cdf(F.lit(float(z))) for z in z_scores)).first()
    )
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert list(actual) == pytest.approx(expected, rel=0.01, abs=0)


def test_detects_random_keys_without_false_positives(spark):
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [key(n, encodings[n % 6], 32 + n % 20) for n in range(300)]
    rows = scan_and_redact(
        spark,
        [f"é {token}, {generate_text(0, 9)}" for token in keys + NON_SECRETS * 20],
    )
    hits = [
        row.secrets == [("random", 2, 2 + len(k))]
        for row, k in zip(rows, keys, strict=False)
    ]
    assert sum(hits) >= 0.9 * len(keys)
    assert [row.text for row in rows[len(keys) :] if row.secrets] == []


def test_fdr_thresholds_follow_benjamini_hochberg_per_stratum(spark):
    keys = [key(n, "base62", length) for n in range(10) for length in (60, 100)]
    thresholds = compute_fdr_thresholds(
        documents(spark, [" ".join(keys), *[NON_SECRETS[2]] * 30])
    )
    assert thresholds == {
        "base62:32": pytest.approx(0.01 / 4),
        "base62:64": pytest.approx(0.01),
    }


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"😀 token = '{key(1, 'hex')}.x' and {key(2, length=64)}",
        key(3, "hex"),
        "ok",
        None,
    ]
    rows = scan_and_redact(spark, texts)
    assert [span.kind for span in rows[0].secrets] == ["assign", "hex", "random"]
    assert [row.redacted for row in rows] == [
        "😀 token = '[REDACTED]' and [REDACTED]",
        "[REDACTED]",
        "ok",
        None,
    ]


def test_handles_duplicate_rows_column_collisions_long_tokens_and_empty_input(spark):
    docs = (
        documents(spark, [key(0, length=200_000)])
        .withColumn("secrets", F.lit(1))
        .repartition(1)
    )
    scanned_df = scan_secrets(docs.union(docs), compute_fdr_thresholds(docs))
    assert has_native_plan(scanned_df)
    assert [row.secrets for row in scanned_df.collect()] == [
        [("random", 0, 200_000)]
    ] * 2
    assert scan_and_redact(spark, []) == []
