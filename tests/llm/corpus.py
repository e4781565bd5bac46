"""Helpers for small test corpora. All texts, credentials and insults here are synthetic."""

import random
import re

from metricrank.runtime import create_small_df

VOCABULARY = [f"w{n}" for n in range(5000)]


def make_docs_df(spark, texts):
    """Build a ``(doc_id, text)`` DataFrame from explicit pairs, or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING")


def random_text(seed, n_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_columns(df):
    """Return the set of column names for each shuffle or broadcast exchange in the plan."""
    exchange_columns = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().endswith("Exchange"):
            exchange_columns.append(set(node.schema().fieldNames()))
    return exchange_columns
