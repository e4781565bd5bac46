"""Tests for Stupid Backoff scoring against a reference based on in-memory n-gram counts."""

import math
from collections import Counter

import pytest

from metricrank.llm.backoff import (
    backoff_scores,
    count_ngrams,
    leave_one_out_scores,
    explode_ngrams,
)
from tests.llm.corpus import (
    VOCABULARY,
    collect_by_doc_id,
    make_docs_df,
    plain_words,
    random_text,
)

TEXTS = [random_text(n, n % 50, VOCABULARY[:12]) for n in range(90)]
TEXTS += [
    None,
    "",
    "?!",
    "Rare, rare RARE words",
    "w1",
    "the " * 2000,
    TEXTS[40],
    "é É",
]


def count(texts, order):
    return Counter(
        tuple(words[start : start + n])
        for words in map(plain_words, texts)
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )


def assert_score_matches_reference(row, text, counts, order):
    words = plain_words(text)
    total_words = sum(n for ngram, n in counts.items() if len(ngram) == 1)
    score = n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        score += math.log10(
            max(counts[ngram], 1) / (counts[ngram[:-1]] or total_words + 1)
        )
    score += n_backoffs * math.log10(0.4)
    assert (row["n_words"], row["n_backoffs"]) == (len(words), n_backoffs)
    assert row["n_unknown"] == sum(not counts[word,] for word in words)
    assert row["log10_score"] == pytest.approx(score)
    assert row["perplexity"] == (
        pytest.approx(10 ** (-score / len(words))) if words else None
    )


@pytest.mark.parametrize(("order", "block_words"), [(1, 10**6), (3, 10**6), (4, 100)])
def test_leave_one_out_scores_match_reference(spark, order, block_words):
    actual = collect_by_doc_id(
        leave_one_out_scores(make_docs_df(spark, TEXTS), order, block_words=block_words)
    )
    corpus_counts = count(TEXTS, order)
    for doc_id, text in enumerate(TEXTS):
        assert_score_matches_reference(
            actual[doc_id], text, corpus_counts - count([text], order), order
        )


@pytest.mark.parametrize("trusted", [TEXTS[:45], []], ids=["half", "empty"])
def test_ngram_model_scores_another_corpus(spark, trusted):
    model = count_ngrams(make_docs_df(spark, trusted))
    actual = collect_by_doc_id(backoff_scores(make_docs_df(spark, TEXTS), model))
    counts = count(trusted, 3)
    for doc_id, text in enumerate(TEXTS):
        assert_score_matches_reference(actual[doc_id], text, counts, 3)


def test_scores_match_join_on_exploded_ngrams(spark):
    docs_df = make_docs_df(spark, TEXTS)
    model = count_ngrams(make_docs_df(spark, TEXTS[:45]), key_bits=48)
    expected_counts = Counter(
        (len(ngram), n) for ngram, n in count(TEXTS[:45], 3).items()
    )
    assert Counter(map(tuple, model.rows().drop("gram").collect())) == expected_counts
    joined_df = explode_ngrams(docs_df, model.layout).join(
        model.rows(), ["order", "gram"], "left"
    )
    pivoted_df = (
        joined_df.groupBy("doc_id", "position").pivot("order", [1, 2, 3]).sum("count")
    )
    window_sql = "OVER (PARTITION BY doc_id ORDER BY position)"
    score_sql = f"""coalesce(
        `3` / lag(`2`) {window_sql},
        `2` / lag(`1`) {window_sql} * pow(0.4, least(position, 2) - 1),
        coalesce(`1`, 1) / {model.layout.n_words + 1} * pow(0.4, least(position, 2)))"""
    expected_df = (
        pivoted_df.selectExpr("doc_id", f"log10({score_sql}) AS score")
        .groupBy("doc_id")
        .sum("score")
    )
    actual_df = (
        backoff_scores(docs_df, model)
        .filter("n_words > 0")
        .select("doc_id", "log10_score")
    )
    assert dict(expected_df.collect()) == pytest.approx(dict(actual_df.collect()))


def test_duplicate_rows_exceeding_block_size_are_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = ["a b a c"] * 300
    scores_df = leave_one_out_scores(
        make_docs_df(session, [(7, t) for t in texts]), block_words=100
    )
    rows = scores_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 300 and max(Counter(row.task for row in rows).values()) < 150
    for row in set(rows):
        assert_score_matches_reference(row, texts[0], count(texts[1:], 3), 3)
