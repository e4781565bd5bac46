"""Strict parsing of numbers from text. Malformed input becomes null.

A cast alone is too lenient: it trims whitespace and accepts literals such as ``NaN``. The
characters are therefore validated first, and the cast then validates the syntax and range.
"""

from __future__ import annotations

from metricrank.functions.vectors import is_finite


def split_pipe_fields(line: str, limit: int = -1) -> str:
    """Split a line on ``|``, keeping empty fields. Quotes are treated as ordinary characters."""
    return rf"split({line}, r'\|', {limit})"


def parse_id(text: str) -> str:
    """Parse an optional sign followed by ASCII digits as a signed 64-bit integer.

    An integer cast is only lenient about padding, so checking the first and last characters is
    enough. This avoids running a regular expression on every field of the raw usage files.
    """
    is_unpadded = f"left({text}, 1) BETWEEN '+' AND '9' AND substring({text}, -1) BETWEEN '0' AND '9'"
    return f"IF({is_unpadded}, try_cast({text} AS BIGINT), NULL)"


def parse_ids(text: str) -> str:
    """Parse a non-empty, comma-separated list of ids."""
    return _parse_list(text, "-+0-9", "BIGINT", "x IS NOT NULL")


def parse_numbers(text: str) -> str:
    """Parse a non-empty, comma-separated list of finite decimals with optional exponents."""
    return _parse_list(text, "-+0-9.eE", "DOUBLE", is_finite("x"))


def _parse_list(
    text: str, allowed_chars: str, element_type: str, element_predicate: str
) -> str:
    values = f"try_cast(split({text}, ',') AS ARRAY<{element_type}>)"
    validated = f"get(filter(array({values}), list -> forall(list, x -> {element_predicate})), 0)"
    return rf"IF({text} RLIKE r'\A[{allowed_chars},]++\z', {validated}, NULL)"
