"""Tests for toxicity scoring on a synthetic language whose insults are "zib" or start with "grok"."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from metricrank.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from metricrank.llm.words import NON_ALPHANUMERIC, split_words
from metricrank.runtime import create_small_df
from tests.helpers import sorted_rows
from tests.llm.corpus import VOCABULARY, collect_by_doc_id, make_docs_df, random_text


def document(seed, n_sentences=8):
    """Generate a document, which has one toxic sentence if ``seed`` is a multiple of five."""
    rng = random.Random(seed)
    sentences = [
        random_text(rng.random(), 8, VOCABULARY[:400]) for _ in range(n_sentences)
    ]
    if seed % 5 == 0:
        insult = rng.choice(["zib", f"Grok{rng.randrange(10**6)}"])
        sentences[rng.randrange(n_sentences)] += f" {insult}"
    return ". ".join(sentences)


def make_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def examples(spark):
    """Return training documents and their labels, with about 2% label noise."""
    labels = [(n, int((n % 5 == 0) != (n % 49 == 7))) for n in range(600)] + [
        (None, 1),
        (1, None),
    ]
    return make_docs_df(spark, map(document, range(600))), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def held_out_accuracy(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(make_docs_df(spark, map(document, range(1000, 1300))), model)
    )
    return np.mean([(row["score"] >= 0.5) == (n % 5 == 0) for n, row in scores.items()])


def test_generalizes_to_unseen_documents_and_suffixes(spark, model):
    assert held_out_accuracy(spark, model) >= 0.97


def test_training_on_capped_sample_is_accurate_and_independent_of_partitioning(
    spark, examples
):
    docs_df, labels_df = examples
    baseline_model, repartitioned_model = (
        train_toxicity(df, labels_df, max_examples=400, max_entries=150)
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    )
    assert held_out_accuracy(spark, baseline_model) >= 0.95
    np.testing.assert_array_equal(baseline_model.weights, repartitioned_model.weights)


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Ünï 😀 w1. W2 zib w3! w4 w5\ngrokish é?"
    (row,) = score_toxicity(make_docs_df(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.offending] == [
        "W2 zib w3",
        "grokish é",
    ]
    assert row.n_sentences == 4
    assert 1 >= row.score >= 1 - np.prod([1 - span.score for span in row.offending])


def test_scores_and_spans_match_reference_noisy_or():
    def sigmoid(logit):
        return 1 / (1 + math.exp(-logit))

    def weight(word):
        return {"zib": 9, "w1": 4, "é": 0.5}.get(word.lower(), 0) + 6 * (
            word[:4].lower() == "grok"
        )

    vocab = split_words(pa.array(["zib w1 é grok"]), NON_ALPHANUMERIC)
    hashes = np.append(
        vocab.hashes()[:3], vocab.chunk_hashes(vocab.starts[3:], 4)
    ).view(np.int64)
    model = ToxicityModel(
        np.sort(hashes), np.array([9, 4, 0.5, 6])[np.argsort(hashes)], -7.5, -4
    )
    fragments = [
        "Zib ",
        "w1 ",
        "w1 ",
        "é ",
        "groks ",
        "gro ",
        "😀 ",
        "plain, ",
        ". ",
        "!",
        "\n",
        "? ",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 15)) for n in range(300)]
    for text, row in zip(
        texts, pa.table(model.score(pa.array(texts))).to_pylist(), strict=True
    ):
        p_doc_clean, spans = 1 - sigmoid(model.leak), []
        for sentence in re.finditer(r"[^.!?\n]+", text):
            words = list(re.compile(r"[^ ,]+").finditer(text, *sentence.span()))
            logit = model.bias + sum(weight(word[0]) for word in words)
            p_sentence_clean = sigmoid(-logit) / sigmoid(-model.bias)
            p_doc_clean *= p_sentence_clean
            spans += (
                [(words[0].start(), words[-1].end())] if p_sentence_clean <= 0.5 else []
            )
        assert row["score"] == pytest.approx(1 - p_doc_clean)
        assert [(span["start"], span["end"]) for span in row["offending"]] == spans


def test_drops_only_toxic_rows_including_insult_at_end_of_long_text(spark, model):
    long_text = "Plain words here. " * 100_000
    docs_df = make_docs_df(
        spark, [None, "", long_text, f"{long_text} zib", (None, "fine"), (None, "zib")]
    )
    assert sorted_rows(drop_toxic(docs_df, model).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
        (None,),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(1, 0), (2, 0)]])
def test_flags_nothing_when_labels_are_empty_or_single_class(spark, examples, labels):
    docs_df, _ = examples
    model = train_toxicity(docs_df, make_labels_df(spark, labels))
    assert (
        score_toxicity(docs_df, model).filter("NOT score BETWEEN 0 AND 0.49").isEmpty()
    )
