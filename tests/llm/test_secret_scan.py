"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from metricrank.llm.randomness import (
    CHAR_CLASS_RUN_PATTERN,
    ENCODINGS,
    run_randomness_tests,
    benjamini_hochberg,
)
from metricrank.llm.secret_scan import scan_secrets
from tests.llm.corpus import collect_by_doc_id, make_docs_df, get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndNamespace",
    "test_reading_where_nothing_was_stored_fails_2",
    "src/main/java/org/example/Application2",
    "internationalisationsbestrebungen",
    "4111111111111111411111111111",
    "DEFAULT_CONNECTION_TIMEOUT_MILLIS_V2",
    "abc123" * 6,
    "0123456789abcdef" * 2,
    string.digits + string.ascii_letters,
    "2024-03-04T12-00-00-backup-of-home",
]


def reference_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (regex, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_token(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_known_pattern_spans_match_python_regex(spark):
    fragments = ["token", "API_KEY", "ſecret", "=", ": ", '"', " ", "\n", "é😀", "abc"]
    fragments += [
        "deadbeef" * 3,
        "AKIA",
        "ABCD2345" * 2,
        "token=token: abcdefg",
        "PassWd='",
    ]
    texts = [random_token(seed, fragments, 25) for seed in range(200)]
    texts += [None, "", "é token=abcdef " * 20_000]
    scanned_df = scan_secrets(make_docs_df(spark, texts).repartition(2))
    results = collect_by_doc_id(scanned_df)
    for doc_id, text in enumerate(texts):
        spans = [tuple(span.values()) for span in results[doc_id]["spans"]]
        assert [span for span in spans if span[0] != "random"] == reference_spans(text)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scanned_df))


def test_whole_match_includes_key_name_and_enforces_min_value_length(spark):
    docs_df = make_docs_df(spark, ["é😀 Token: 'abcdef' password=short"])
    results = collect_by_doc_id(scan_secrets(docs_df, whole_matches=True))
    assert results[0]["spans"] == [{"kind": "assign", "start": 3, "end": 17}]


def test_flags_random_tokens_but_not_human_written_ones(spark):
    tokens = [
        random_token(n, alphabet, 40)
        for alphabet in ENCODINGS.values()
        for n in range(25)
    ]
    results = collect_by_doc_id(
        scan_secrets(make_docs_df(spark, [f"né {t}." for t in (*NON_SECRETS, *tokens)]))
    )
    flagged = [
        [(t["start"], t["end"]) for t in results[n]["random_tokens"]]
        for n in sorted(results)
    ]
    assert [token for token, spans in zip(NON_SECRETS, flagged) if spans] == []
    assert flagged.count([(3, 43)]) >= 0.97 * len(tokens)


def test_detects_key_adjacent_to_characters_of_another_encoding(spark):
    key = random_token(5, ENCODINGS["base62"], 40)
    texts = [f"é /api_v2/{key}", "docs/release_notes/Version2-Overview"]
    results = collect_by_doc_id(scan_secrets(make_docs_df(spark, texts)))
    assert {"kind": "random", "start": 10, "end": 50} in results[0]["spans"]
    assert results[1]["spans"] == []


def test_randomness_statistics_match_standard_formulas(spark):
    tokens = {
        name: random_token(1, alphabet, 300) for name, alphabet in ENCODINGS.items()
    }
    stats_df = make_docs_df(spark, tokens.values()).select(
        "doc_id", run_randomness_tests(col("text")).alias("t")
    )
    for (name, token), (_, stats) in zip(
        tokens.items(), sorted(stats_df.collect()), strict=True
    ):
        k, counts = len(ENCODINGS[name]), Counter(token)
        values = [ENCODINGS[name].index(symbol) - (k - 1) / 2 for symbol in token]
        chi_squared = (
            sum((counts[symbol] - 300 / k) ** 2 for symbol in ENCODINGS[name]) * k / 300
        )
        covariance = sum(a * b for a, b in zip(values, values[1:])) / 299
        assert (stats.encoding, stats.runs) == (
            name,
            len(re.findall(CHAR_CLASS_RUN_PATTERN, token)),
        )
        assert stats.chi_squared == pytest.approx(chi_squared)
        assert stats.correlation == pytest.approx(covariance * 12 / (k * k - 1))


@pytest.mark.parametrize(
    ("tested", "accepted"),
    [
        ([(0.04, 1)], [0.04]),
        ([(0.04, 1), (0.9, 1)], []),
        ([(0.04, 9), (0.9, 1)], [0.04]),
        ([(0.03, 1), (0.02, 1), (0.9, 1)], [0.03, 0.02]),
    ],
)
def test_benjamini_hochberg_applies_weighted_step_up_procedure(spark, tested, accepted):
    elements = ", ".join(
        f"struct({p}D AS p_value, {weight}D AS weight)" for p, weight in tested
    )
    actual = (
        spark.range(1)
        .select(benjamini_hochberg(expr(f"array({elements})"), 0.05))
        .first()[0]
    )
    assert [element.p_value for element in actual] == accepted
