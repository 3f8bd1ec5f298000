"""A battery of randomness tests for tokens, in native expressions only.

A token's encoding is taken to be the smallest alphabet that holds it. Against uniform, independent
draws from that alphabet, the battery measures:

- uniformity, by chi-squared over single symbols and, since short tokens fill those cells thinly,
  over classes of symbols;
- the number of runs in the lower and upper half of the alphabet;
- the serial correlation of neighbouring symbols.

Together these give a distance from randomness. Passing the tests proves little for a short token,
so the hypothesis that is tested is the opposite one: that the token is ordinary text, whose squared
distance grows by at least 1 per symbol. A small p-value means it is too random for its length.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from apron.llm.expressions import let

# The alphabets in which keys are commonly written, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Digits, the letters that are frequent in Latin-script text, the other letters, and signs.
SYMBOL_CLASSES = (
    digits,
    "aeinorst",
    "bcdfghjklmpquvwxyz",
    "AEINORST",
    "BCDFGHJKLMPQUVWXYZ",
    "+/-_",
)


def score_randomness(token: Column) -> Column:
    """A struct of a token's ``encoding``, the battery's statistics and its ``p_value``.

    ``symbol_z``, ``runs_z`` and ``serial_z`` are standard scores, and ``class_chi2`` has
    ``class_freedom`` degrees of freedom. The struct is null for a token of under two symbols or
    one that no alphabet holds.
    """
    known = F.array(*(F.lit([name, alphabet]) for name, alphabet in ALPHABETS.items()))
    fitting = F.filter(known, lambda entry: F.btrim(token, entry[1]) == "")

    def in_alphabet(entry: Column) -> Column:
        name, alphabet = entry[0], entry[1]
        ranks = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        statistics = let(
            ranks, lambda bound: _compute_statistics(token, alphabet, bound)
        )
        judged = let(
            statistics, lambda found: found.withField("p_value", _p_value(found, token))
        )
        is_testable = name.isNotNull() & (F.octet_length(token) > 1)
        return F.when(is_testable, judged.withField("encoding", name))

    return let(F.get(fitting, 0), in_alphabet)


def normal_cdf(z: Column) -> Column:
    """The standard normal distribution function, to about 1 % of the nearer tail.

    This is the approximation of Börjesson and Sundberg, which stays that close far into the tail.
    """

    def of(bound: Column) -> Column:
        size = F.abs(bound)
        density = F.exp(-size * size / 2) / math.sqrt(2 * math.pi)
        tail = density / (0.661 * size + 0.339 * F.sqrt(size * size + 5.51))
        return F.when(bound < 0, tail).otherwise(1 - tail)

    return let(z, of)


def _compute_statistics(token: Column, alphabet: Column, ranks: Column) -> Column:
    # The alphabets are ASCII, and counting bytes takes no scan.
    n = F.octet_length(token).cast("double")
    size = F.octet_length(alphabet)

    def misfit(observed: Column, symbols: Column) -> Column:
        expected = n * symbols / size
        return F.when(symbols > 0, F.pow(observed - expected, 2) / expected).otherwise(
            0.0
        )

    def over_neighbours(term: Callable[[Column, Column], Column]) -> Column:
        pairs = F.size(ranks) - 1
        terms = F.zip_with(F.slice(ranks, 1, pairs), F.slice(ranks, 2, pairs), term)
        return _array_sum(terms) / F.sqrt(pairs)

    def centred(rank: Column) -> Column:
        return rank - (size - 1) / 2

    counts = F.transform(
        F.split(alphabet, ""), lambda x: n - F.octet_length(F.replace(token, x))
    )
    symbol_chi2 = _array_sum(F.transform(counts, lambda count: misfit(count, F.lit(1))))
    cells = [
        (_count_symbols(token, kind), _count_symbols(alphabet, kind))
        for kind in SYMBOL_CLASSES
    ]
    covariance = over_neighbours(lambda a, b: centred(a) * centred(b))
    return F.struct(
        ((symbol_chi2 - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)).alias(
            "symbol_z"
        ),
        sum(misfit(*cell) for cell in cells).alias("class_chi2"),
        (sum(F.sign(symbols) for _, symbols in cells) - 1).alias("class_freedom"),
        over_neighbours(lambda a, b: -F.sign(centred(a) * centred(b))).alias("runs_z"),
        (covariance * 12 / (size * size - 1)).alias("serial_z"),
    )


def _p_value(statistics: Column, token: Column) -> Column:
    """The root of a noncentral chi-squared variable is close to normal, with variance 1."""
    scores = [statistics[name] for name in ("symbol_z", "runs_z", "serial_z")]
    distance = F.sqrt(statistics["class_chi2"] + sum(z * z for z in scores))
    freedom = statistics["class_freedom"] + len(scores)
    return normal_cdf(distance - F.sqrt(F.octet_length(token) + freedom - 1))


def _count_symbols(text: Column, symbols: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.translate(text, symbols, ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
