"""Secret detection using only Spark SQL functions: known patterns plus statistically random tokens.

All operations are per-row array expressions, so a scan is a single pass without a shuffle and also
works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    log,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from metricrank.llm.frames import select_id_and_text
from metricrank.llm.randomness import run_randomness_tests, bind, benjamini_hochberg

RANDOM_KIND = "random"
# Exclude tokens that have no digits and are not mixed-case, and tokens with no letters (numbers).
_SINGLE_CHAR_CLASS_PATTERN = "^(?:[^0-9A-Z]+|[^0-9a-z]+|[^A-Za-z]+)$"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex for one kind of secret. Capture ``group`` must end at the end of the match.

    Matches are leftmost and non-overlapping. Those whose group is shorter than ``min_length`` are
    dropped after matching.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    *,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, spans, random_tokens)`` for every row, without the secret values.

    Each span has a ``kind``, ``start`` and ``end``, as zero-based, end-exclusive code point offsets.
    Spans are sorted by start, then by pattern order. Spans of different kinds may overlap. A
    pattern's span covers only the secret, or with ``whole_matches`` also its prefix.

    The last kind, ``random``, marks tokens of at least ``min_token_length`` characters flagged by
    the randomness tests. The false discovery rate is controlled per text, with tokens weighted by
    log length. ``random_tokens`` holds their test statistics. A text without findings gets empty
    arrays. IDs are only passed through, so they may be null or duplicated.
    """
    if min_token_length < 2:
        raise ValueError("min_token_length must be at least 2")
    matches = _locate_matches(
        col("text"),
        SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_token_length},}}"),
    )
    tokens = flatten(
        transform(
            matches, lambda match: _split_mixed_encodings(match, min_token_length)
        )
    )
    candidates = F.filter(
        tokens, lambda token: ~token.value.rlike(_SINGLE_CHAR_CLASS_PATTERN)
    )
    scored_tokens = F.filter(
        transform(candidates, _score_token_randomness),
        lambda token: token.p_value.isNotNull(),
    )
    random_tokens = bind(
        scored_tokens, lambda tokens: benjamini_hochberg(tokens, false_discovery_rate)
    )
    pattern_spans = [
        _locate_matches(col("text"), pattern, whole_matches) for pattern in patterns
    ]
    spans_by_kind = [*pattern_spans, col("random_tokens")]
    sorted_spans = sort_array(
        concat(
            *(_add_span_rank(spans, rank) for rank, spans in enumerate(spans_by_kind))
        )
    )
    kinds = lit([*(pattern.kind for pattern in patterns), RANDOM_KIND])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return (
        select_id_and_text(docs, id_col, text_col)
        .withColumn("random_tokens", random_tokens)
        .select(
            "doc_id",
            transform(sorted_spans, label_span).alias("spans"),
            "random_tokens",
        )
    )


def _split_mixed_encodings(match: Column, min_length: int) -> Column:
    """Split a match that mixes base64 and base64url symbols into its substrings in either alphabet.

    This handles a key at the end of a path such as ``api_v2/``. Other matches are kept whole.
    """

    def to_absolute_span(part: Column) -> Column:
        start = (match.start + part.start).alias("start")
        end = (match.start + part.end).alias("end")
        return struct(start, end, part.value.alias("value"))

    patterns = (
        SecretPattern(RANDOM_KIND, f"[A-Za-z0-9{symbols}]{{{min_length},}}")
        for symbols in ("+/", "_-")
    )
    parts = array_distinct(
        concat(*(_locate_matches(match.value, pattern) for pattern in patterns))
    )
    is_mixed = match.value.rlike("[+/]") & match.value.rlike("[_-]")
    return when(is_mixed, transform(parts, to_absolute_span)).otherwise(array(match))


def _score_token_randomness(token: Column) -> Column:
    def build_token_stats(test_results: Column) -> Column:
        return struct(
            token.start.alias("start"),
            token.end.alias("end"),
            log(token.end - token.start).alias("weight"),
            *(
                test_results[name].alias(name)
                for name in (
                    "encoding",
                    "chi_squared",
                    "runs",
                    "correlation",
                    "p_value",
                )
            ),
        )

    return bind(run_randomness_tests(token.value), build_token_stats)


def _add_span_rank(spans: Column, rank: int) -> Column:
    def with_rank(span: Column) -> Column:
        return struct(
            span.start.alias("start"), lit(rank).alias("rank"), span.end.alias("end")
        )

    return transform(spans, with_rank)


def _locate_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return ``(start, end, value)`` for the capture group of each match.

    With ``whole_matches``, ``start`` is the start of the full match. Spark returns matches without
    their positions, so each end offset is computed as the cumulative length of the gaps and matches
    up to it. Texts without a match are scanned only once.
    """

    def build_span(match: Column, end: Column) -> Column:
        return bind(
            (
                regexp_extract(match, pattern.regex, pattern.group)
                if pattern.group
                else match
            ),
            lambda value: struct(
                (end - length(match if whole_matches else value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_sums(segment_lengths), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    spans = bind(regexp_extract_all(text, lit(pattern.regex), 0), compute_spans)
    return F.filter(spans, lambda span: length(span.value) >= pattern.min_length)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling in O(n log n). Appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(elements: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(elements))).cast("int"))
        return aggregate(levels, elements, add_shifted)

    return bind(values, scan)
