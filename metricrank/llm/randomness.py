"""Randomness tests for short tokens, implemented as Spark SQL expressions.

A generated key is uniformly distributed over the alphabet of its encoding. Identifiers, paths and
placeholders are not: they repeat symbols, stay within one character class, or form ascending
sequences. Three tests detect these patterns: chi-squared uniformity, character class runs, and
serial correlation.

These tests have little power on short tokens, so passing them is weak evidence. The p-value
therefore uses the opposite null hypothesis, that the token is human-written text. It is small only
if, given its length, the token is significantly more uniform and more mixed than such text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    btrim,
    cbrt,
    exp,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Ordered by alphabet size. A token's encoding is the first that contains all of its characters.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# Relative to a random string, written text is assumed to repeat symbols at least _TEXT_REPEATS
# times as often, and to switch character class at most _TEXT_CHANGES times as often.
_TEXT_REPEATS, _TEXT_CHANGES = 2.0, 0.65
# Randomness is rejected outright if any test's absolute z-score reaches this value.
_REJECTION_THRESHOLD = 4.0


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even when reused inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, the three test statistics and its ``p_value``.

    The result is null if the token matches no encoding.
    """
    encodings = expr(
        f"array({', '.join(_describe_encoding(*entry) for entry in ENCODINGS.items())})"
    )
    matching_encodings = F.filter(
        encodings, lambda encoding: btrim(token, encoding.alphabet) == ""
    )

    def run_tests(encoding: Column) -> Column:
        return bind(
            _compute_statistics(token, encoding),
            lambda stats: _build_test_result(stats, encoding),
        )

    return get(transform(F.slice(matching_encodings, 1, 1), run_tests), 0)


def benjamini_hochberg(results: Column, fdr: float) -> Column:
    """Keep the results significant under weighted Benjamini-Hochberg at false discovery rate ``fdr``.

    ``results`` is an array of structs with a ``p_value`` and a positive ``weight``. The threshold
    gets stricter as more tokens are tested, and is more lenient for tokens with a higher weight.
    """

    def weighted_p_value(result: Column) -> Column:
        return result.p_value / result.weight

    def find_threshold(total_weight: Column) -> Column:
        sorted_p_values = sort_array(transform(results, weighted_p_value))
        return array_max(
            F.filter(sorted_p_values, lambda p, i: p * total_weight <= fdr * (i + 1))
        )

    weight_sum = aggregate(results, lit(0.0), lambda acc, result: acc + result.weight)
    return bind(
        bind(weight_sum, find_threshold),
        lambda threshold: F.filter(
            results, lambda result: weighted_p_value(result) <= threshold
        ),
    )


def _describe_encoding(name: str, alphabet: str) -> str:
    """Build the SQL struct for an encoding.

    ``pair`` and ``triple`` are the probabilities that two and three random symbols share a class.
    """
    class_probs = [
        len(run) / len(alphabet) for run in re.findall(CHAR_CLASS_RUN_PATTERN, alphabet)
    ]
    pair_prob, triple_prob = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    return (
        f"struct('{name}' AS label, '{alphabet}' AS alphabet, {len(alphabet)}D AS k, "
        f"split('{alphabet}', '') AS symbols, {pair_prob!r}D AS pair, {triple_prob!r}D AS triple)"
    )


def _compute_statistics(token: Column, encoding: Column) -> Column:
    n = octet_length(token).cast("double")
    k = encoding.k

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(n - octet_length(replace(token, symbol)), 2)

    def centred_position(symbol: Column) -> Column:
        return position(symbol, encoding.alphabet) - (k + 1) / 2

    def sum_lagged_products(values: Column) -> Column:
        products = transform(values, lambda value, i: value * get(values, i + 1))
        return aggregate(array_compact(products), lit(0.0), lambda acc, x: acc + x)

    covariance = bind(
        transform(split(token, ""), centred_position), sum_lagged_products
    ) / (n - 1)
    return struct(
        n.alias("n"),
        (aggregate(encoding.symbols, lit(0.0), add_squared_count) * k / n - n).alias(
            "chi_squared"
        ),
        regexp_count(token, lit(CHAR_CLASS_RUN_PATTERN)).alias("runs"),
        (covariance * 12 / (k * k - 1)).alias("correlation"),
    )


def _build_test_result(stats: Column, encoding: Column) -> Column:
    n_pairs = stats.n - 1
    dof = encoding.k - 1
    change_prob = 1 - encoding.pair
    n_changes = stats.runs - 1
    covariance_term = (
        2 * (n_pairs - 1) * (encoding.triple - encoding.pair * encoding.pair)
    )
    changes_stddev = sqrt(n_pairs * change_prob * encoding.pair + covariance_term)
    # Wilson-Hilferty normal approximation to the chi-squared distribution.
    cbrt_variance = 2 / (9 * dof)
    chi_squared_z = (cbrt(stats.chi_squared / dof) - 1 + cbrt_variance) / sqrt(
        cbrt_variance
    )
    max_abs_z = greatest(
        F.abs(chi_squared_z),
        F.abs(n_changes - n_pairs * change_prob) / changes_stddev,
        F.abs(stats.correlation) * sqrt(n_pairs),
    )
    # For text, chi-squared is non-central and its shifted square root is roughly normal (Sankaran).
    expected_text_root = sqrt(n_pairs * (_TEXT_REPEATS - 1) + dof / 2)
    uniformity_z = expected_text_root - sqrt(
        greatest(stats.chi_squared - dof / 2, lit(0.0))
    )
    runs_z = (n_changes - n_pairs * change_prob * _TEXT_CHANGES) / changes_stddev
    combined_p_value = bind((uniformity_z + runs_z) / math.sqrt(2), _normal_tail)
    return struct(
        encoding.label.alias("encoding"),
        stats.chi_squared.alias("chi_squared"),
        stats.runs.alias("runs"),
        stats.correlation.alias("correlation"),
        when(max_abs_z < _REJECTION_THRESHOLD, combined_p_value)
        .otherwise(1.0)
        .alias("p_value"),
    )


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper tail using Page's approximation, as Spark SQL has no erf."""
    return 1 / (1 + exp(1.5976 * z + 0.070566 * F.pow(z, 3)))
