"""Tests for sequence packing: lossless round trips, an all-pairs reference and topic coherence."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from metricrank.llm.bm25 import (
    CorpusStats,
    Postings,
    SeedQueries,
    TermCounts,
    iter_scores,
)
from tests.llm.corpus import VOCABULARY, plain_words, random_text


def unpacked(segments):
    """Reassemble packed segments, asserting they are contiguous within documents and sequences.

    Return a counter of ``(doc_id, token_ids)`` pairs and the length of each sequence.
    """
    ids_by_doc, lengths = defaultdict(list), Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        token_ids = ids_by_doc[
            segment["doc_id"], segment["copy"], segment["doc_tokens"]
        ]
        assert (segment["start"], 4 * segment["length"]) == (
            len(token_ids),
            len(segment["ids"]),
        )
        token_ids += np.frombuffer(segment["ids"], "<u4").tolist()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == lengths[segment["sequence_id"]]
        lengths[segment["sequence_id"]] += segment["length"]
    return Counter((key[0], tuple(ids)) for key, ids in ids_by_doc.items()), lengths


def count_tokenized_docs(rows, config):
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return Counter(
        (row[0], (*encoding.ids, config.end_id))
        for row, encoding in zip(rows, encodings)
    )


class ReferenceBm25:
    """Reference BM25 over per-document term counts, with scores quantized to units of 1/64."""

    def __init__(self, texts):
        self.counts = [Counter(plain_words(text)) for text in texts]
        self.holders = Counter(
            term for term_freqs in self.counts for term in term_freqs
        )
        self.mean_length = sum(term_freqs.total() for term_freqs in self.counts) / len(
            texts
        )

    def idf(self, doc_freq):
        return math.log(1 + (len(self.counts) - doc_freq + 0.5) / (doc_freq + 0.5))

    def score(self, seed, doc):
        term_freqs = self.counts[doc]
        length_norm = 0.3 + 0.9 * term_freqs.total() / self.mean_length
        return sum(
            math.ceil(
                64
                * self.idf(self.holders[term])
                * term_freqs[term]
                * 2.2
                / (term_freqs[term] + length_norm)
            )
            for term in term_freqs.keys() & self.counts[seed].keys()
        )

    def chance(self, seed):
        doc_freqs = [
            self.holders[term] for term in self.counts[seed] if self.holders[term] > 1
        ]
        term_stats = [(self.idf(n), n / len(self.counts)) for n in doc_freqs]
        mean = sum(idf * prob for idf, prob in term_stats)
        variance = sum(idf**2 * prob * (1 - prob) for idf, prob in term_stats)
        return math.ceil(64 * (mean + 4 * math.sqrt(variance) + 2 * self.idf(1)))


def reference_windows(texts, n_tokens, copies, window_size, n_rounds):
    """Return windows as lists of ``(doc_index, start, length)``, scoring all seed-document pairs."""
    bm25 = ReferenceBm25(texts)
    windows = [
        [(n, m * window_size, window_size)]
        for n, count in enumerate(n_tokens)
        for m in range(count // window_size)
    ]
    remaining = {
        n: count % window_size
        for n, count in enumerate(n_tokens)
        if count % window_size
    }

    def iter_clusters(round_index, tokens_per_seed):
        stride = max(
            2, math.ceil(tokens_per_seed * len(remaining) / sum(remaining.values()))
        )
        chance_scores = {
            n: bm25.chance(n) for n in remaining if (n + round_index) % stride == 0
        }
        clusters = defaultdict(list)
        for n in remaining:
            eligible_seeds = [
                seed
                for seed in chance_scores
                if copies[seed] == copies[n] and n not in chance_scores
            ]
            candidates = [
                (-np.float32(bm25.score(s, n) / chance_scores[s]), s ^ n, s)
                for s in eligible_seeds
            ]
            clusters[min(candidates)[2] if candidates else n].append(n)
        for seed, members in sorted(clusters.items()):
            yield seed, sorted(
                members, key=lambda n: (n != seed, -bm25.score(seed, n), n)
            )

    def append_segment(n, segments):
        length = min(
            remaining[n], window_size - sum(segment[2] for segment in segments)
        )
        if length:
            segments.append((n, n_tokens[n] - remaining[n], length))
        remaining[n] -= length
        if not remaining[n]:
            del remaining[n]

    for round_index in range(n_rounds - 1):
        for seed, members in list(iter_clusters(round_index, 2 * window_size)):
            related = [n for n in members if n == seed or bm25.score(seed, n)]
            if sum(remaining[n] for n in related) >= window_size:
                windows.append([])
                for n in related:
                    append_segment(n, windows[-1])
    windows.append([])
    for n in [
        n for _, members in iter_clusters(n_rounds - 1, window_size) for n in members
    ]:
        append_segment(n, windows[-1])
        if n in remaining:
            windows.append([])
            append_segment(n, windows[-1])
    return windows


def make_varied_texts(n_texts):
    """Generate texts of varying length with a Zipf-like word frequency distribution."""
    words = [word for n, word in enumerate(VOCABULARY, 1) for _ in range(1 + 2000 // n)]
    return [
        random_text(n, 1 + n * 7 % 60 + 200 * (n % 50 == 0), words)
        for n in range(n_texts)
    ]


def test_scores_match_reference_bm25():
    texts = [*make_varied_texts(200), "a b c", "A a b d d d", "c", "e", ""]
    bm25 = ReferenceBm25(texts)
    postings = Postings.of([TermCounts.of(pa.array(texts))])
    corpus_stats = CorpusStats(len(texts), postings.n_words.sum())
    keys = np.arange(len(texts))
    seeds = SeedQueries.of(keys, *postings.questions(postings.sizes, corpus_stats))
    scores = np.vstack(
        list(iter_scores(postings.impacts(postings.sizes, corpus_stats), seeds))
    )
    np.fill_diagonal(scores, 0)
    assert scores.tolist() == [
        [(seed != n) * bm25.score(seed, n) for n in keys] for seed in keys
    ]
    assert seeds.chance_scores.tolist() == [bm25.chance(seed) for seed in keys]
