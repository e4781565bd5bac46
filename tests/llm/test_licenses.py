"""Tests for licence template matching, using a regex reference and real licence notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricrank.llm.automata import Automaton, Template
from metricrank.llm.license_templates import LICENSE_NOTICE_TEMPLATES
from metricrank.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_doc_id, make_docs_df, get_executed_plan

SYMBOLS = {b"a": 0, b"b": 1}


def concat_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(regex for _, regex in parts)


def optional(parts):
    markup, regex = concat_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{regex})?"


ATOMS = st.sampled_from(
    [("a", "a"), ("B", "b"), ('<<var;name="x";words=2>>', ".{0,2}")]
)
PARTS = st.lists(
    st.recursive(ATOMS, lambda s: st.lists(s, max_size=3).map(optional)), max_size=3
)


@settings(deadline=None, database=None, max_examples=200)
@given(PARTS, PARTS, st.text("abz", max_size=10))
def test_automaton_finds_leftmost_longest_matches(prefix_parts, suffix_parts, text):
    markup, regex = concat_parts([*prefix_parts, ("a", "a"), *suffix_parts])
    expected, start = [], 0
    while start < len(text):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if re.fullmatch(regex, text[start:end])
        ]
        expected += [(start, end) for end in ends[-1:]]
        start = max(ends, default=start + 1)
    symbols = [SYMBOLS.get(word.encode(), -1) for word in text]
    automaton = Automaton(Template("test", "test", markup), SYMBOLS)
    assert list(automaton.matches(symbols, range(len(text)))) == expected


@pytest.mark.parametrize(
    "markup", ["a <<endOptional>>", "a <<beginOptional>> b", "<<var>>", "a <<other>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template 'test'"):
        Automaton(Template("test", "test", markup), SYMBOLS)


def test_notices_match_with_substituted_variables_but_not_altered_wording(spark):
    notices = [
        re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", "Zoë", t.markup))
        for t in LICENSE_NOTICE_TEMPLATES
    ]
    altered_notices = [
        notices[0].replace("hereby", "not hereby"),
        notices[0].replace("sell", "lend"),
    ]
    results = collect_by_doc_id(
        scan_licenses(
            make_docs_df(spark, [text.upper() for text in notices] + altered_notices)
        )
    )
    for doc_id, template in enumerate(LICENSE_NOTICE_TEMPLATES):
        assert template.name in {
            match["template"] for match in results[doc_id]["matches"]
        }
    for doc_id in (len(notices), len(notices) + 1):
        assert [match["template"] for match in results[doc_id]["matches"]] == [
            "mit name"
        ]
        assert results[0]["score"] > 0.95 > 0.5 > results[doc_id]["score"] > 0


def test_matches_report_word_and_code_point_offsets_and_do_not_span_documents(spark):
    texts = [
        "😀 é, CC-BY;\ncc by",
        "ends in MIT",
        "license starts it",
        "submit licensed",
        None,
    ]
    scanned_df = scan_licenses(make_docs_df(spark, texts))
    results = collect_by_doc_id(scanned_df)
    assert [tuple(match.values())[1:] for match in results[0]["matches"]] == [
        ("cc-by", 2, 4, 5, 10),
        ("cc-by", 4, 6, 12, 17),
    ]
    unmatched_rows = [tuple(results[doc_id].values())[1:] for doc_id in range(1, 5)]
    assert unmatched_rows == [(3, 0, []), (3, 0, []), (2, 0, []), (0, 0, [])]
    assert "Exchange" not in get_executed_plan(scanned_df)
