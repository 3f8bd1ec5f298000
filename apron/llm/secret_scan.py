"""Finding and redacting secrets, in native expressions only.

Three patterns find the secrets of a known shape. Any other long token goes through the randomness
battery. A corpus has millions of those, so a fixed significance level would flag many harmless
ones. Instead the Benjamini-Hochberg procedure sets a level for each encoding and band of lengths,
from the p-values of the whole corpus. It is strict where ordinary words abound, and lenient where
most tokens are keys.
"""

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column, prevent_filter_pushdown
from apron.llm.expressions import (
    code_points,
    let,
    prefix_scan,
    text_between,
    with_struct_fields,
)
from apron.llm.randomness import score_randomness

# By kind: a pattern, the group at its end that is the secret, and that group's least length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# p-values are rounded up to a grid of this many steps per power of ten, down to the last step.
_STEPS_PER_DECADE, _LAST_STEP = 20, 400


def compute_fdr_thresholds(
    docs: DataFrame, text: str = "text", false_discovery_rate: float = 0.01
) -> dict[str, float]:
    """By encoding and band of lengths, the largest p-value that counts as a discovery.

    Every candidate token of every text counts, repeated ones each time. Only their histogram is
    shuffled, and one row per stratum is collected. A stratum without discoveries has no entry.
    """
    tokens = docs.select(
        F.explode_outer(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0))
    )
    tested = tokens.toDF("token").withColumn(
        "test", prevent_filter_pushdown(score_randomness(F.col("token")))
    )
    step = F.least(
        F.floor(-F.log10("test.p_value") * _STEPS_PER_DECADE), F.lit(_LAST_STEP)
    )
    histogram = (
        tested.filter("test IS NOT NULL")
        .groupBy(
            _stratum(F.col("token"), F.col("test")).alias("stratum"), step.alias("step")
        )
        .count()
        .withColumn("level", F.pow(10, -F.col("step") / _STEPS_PER_DECADE))
    )
    stratum = Window.partitionBy("stratum")
    share_below = F.sum("count").over(stratum.orderBy("level")) / F.sum("count").over(
        stratum
    )
    bounded = histogram.withColumn("bound", false_discovery_rate * share_below)
    return dict(
        bounded.filter("level <= bound")
        .groupBy("stratum")
        .agg(F.max("bound"))
        .collect()
    )


def scan_secrets(
    docs: DataFrame,
    levels: Mapping[str, float],
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """``docs`` with the ``secrets`` of each whole text, which replace any column of that name.

    Each has a ``kind``, a zero-based ``start`` and an exclusive ``end`` in code points. They are in
    order of start, and then of kind as in ``PATTERNS``; kinds may overlap. A token whose p-value is
    within the ``discovery_levels`` is of kind ``random``, unless a pattern has found all of it. A
    null or empty text has no secrets. Rows are scanned one by one, so repeated ones stay.

    An assignment's span is its value, which is what has to be redacted. With ``whole_matches`` it
    starts at the keyword instead; the least length still applies to the value.
    """
    level_of = F.create_map(
        *(F.lit(value) for entry in levels.items() for value in entry)
    )

    def is_discovery(match: Column) -> Column:
        def within_level(test: Column) -> Column:
            stratum = _stratum(match["value"], test)
            return test["p_value"] <= level_of.cast("map<string,double>")[stratum]

        return let(score_randomness(match["value"]), within_level)

    def of_kind(matches: Column, number: int, kind: str) -> Column:
        label = F.lit(number).alias("number"), F.lit(kind).alias("kind")
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"), *label, m["end"].alias("end")
            ),
        )

    def long_matches(pattern: str, group: int, least: int) -> Column:
        matches = _extract_matches(whole, pattern, group, whole_matches)
        return F.filter(matches, lambda m: F.length(m["value"]) >= least)

    whole = F.coalesce(text, F.lit(""))
    found = {kind: long_matches(*rule) for kind, rule in SECRET_PATTERNS.items()}
    found[RANDOM_KIND] = F.filter(
        _extract_matches(whole, _CANDIDATE_PATTERN, 0), is_discovery
    )
    spans = (
        of_kind(matches, number, kind)
        for number, (kind, matches) in enumerate(found.items())
    )
    secrets = let(F.sort_array(F.concat(*spans)), _drop_covered_tokens)
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")), ["secrets"])


def redact(
    text: ColumnOrName, secrets: ColumnOrName, marker: str = "[REDACTED]"
) -> Column:
    """The text with one ``marker`` for each secret or group of overlapping ones; null for null."""
    text = to_column(text)
    secrets = to_column(secrets)
    gap_starts = F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0)
    gap_ends = F.array_append(secrets["start"], F.length(text))

    def gaps(points: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.when(a <= b, text_between(points, a, b)),
        )

    redacted = F.array_join(let(code_points(text), gaps), marker)
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def format_spans(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    spelt = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(spelt, ",")


def _extract_matches(
    text: Column, pattern: str, group: int, whole_matches: bool = False
) -> Column:
    """The ``value`` of a group that ends each match, with the span of the group or the match."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        texts = F.zip_with(matches, values, lambda match, value: F.array(match, value))
        located = F.zip_with(texts, prefix_scan(strides, operator.add), span)
        return F.when(F.size(matches) > 0, located).otherwise(F.array())

    def span(texts: Column, end: Column) -> Column:
        match, value = texts[0], texts[1]
        start = end - F.length(match if whole_matches else value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _stratum(token: Column, test: Column) -> Column:
    """The encoding and the power of two at or below the length, such as ``base64:32``."""
    band = F.pow(2, F.length(F.bin(F.length(token))) - 1).cast("long")
    return F.concat_ws(":", test["encoding"], band)


def _drop_covered_tokens(spans: Column) -> Column:
    def keep(span: Column, covered_to: Column) -> Column:
        secret = F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        )
        return F.when(
            (span["kind"] != RANDOM_KIND) | (span["end"] > covered_to), secret
        )

    covered_before = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return F.array_compact(F.zip_with(spans, covered_before, keep))
