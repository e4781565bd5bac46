"""Tests that panels cluster documents by vocabulary without changing any document's best seed."""

import numpy as np
import pyarrow as pa
import pytest

from metricrank.llm.arrays import find
from metricrank.llm.bm25 import (
    BestSeedTracker,
    CorpusStats,
    ImpactLists,
    Postings,
    SeedQueries,
    TermCounts,
)
from metricrank.llm.panels import build_panels
from tests.llm.corpus import random_text
from tests.llm.test_packing import ReferenceBm25

# Three synthetic languages that share a single word.
LANGUAGES = [
    ["ok"] * 9 + [f"{name}{n}" for n in range(1, 600) for _ in range(600 // n)]
    for name in "abc"
]
MULTILINGUAL_TEXTS = [
    random_text(n, 40 + n % 50, LANGUAGES[n % 3]) for n in range(1500)
]


def build_shards_and_seed_block(texts, seed_keys):
    """Return four ``(impact_lists, doc_keys)`` shards and the seed queries for ``seed_keys``."""
    postings = Postings.of([TermCounts.of(pa.array(texts))])
    corpus_stats = CorpusStats(len(texts), postings.n_words.sum())
    shards = []
    for keys in np.array_split(np.arange(len(texts)), 4):
        shard = Postings.of([TermCounts.of(pa.array(texts).take(keys))])
        shards.append(
            (
                shard.impacts(
                    postings.sizes[find(postings.terms, shard.terms)], corpus_stats
                ),
                keys,
            )
        )
    return shards, SeedQueries.of(
        seed_keys, *postings.only(seed_keys).questions(postings.sizes, corpus_stats)
    )


def winners(panels, seeds):
    best_seeds = []
    for panel in panels:
        tracker = BestSeedTracker(*panel)
        tracker.hear(seeds)
        best_seeds += zip(
            *(tracker.winners()[name].tolist() for name in ("key", "seed", "score"))
        )
    return sorted(best_seeds)


def test_panels_partition_docs_by_language_with_bounded_size(monkeypatch):
    monkeypatch.setattr("metricrank.llm.panels._PANEL_TEXTS", 200)
    panel_keys = [
        keys
        for _, keys in build_panels(
            build_shards_and_seed_block(MULTILINGUAL_TEXTS, np.arange(1))[0]
        )
    ]
    assert sorted(np.concatenate(panel_keys)) == list(range(len(MULTILINGUAL_TEXTS)))
    assert all(len(set(keys % 3)) == 1 and len(keys) == 250 for keys in panel_keys)


@pytest.mark.parametrize(
    "texts",
    [
        [*MULTILINGUAL_TEXTS, "", "alone", *["a1 b1 copy"] * 90],
        ["the same"] * 1100,
        ["alone", *[""] * 1100],
        ["twice", "twice", *(f"once{n}" for n in range(1100))],
    ],
    ids=["mixed", "copies", "empty", "unrelated"],
)
def test_best_seeds_match_all_pairs_reference(texts, monkeypatch):
    monkeypatch.setattr("metricrank.llm.bm25._SEEDS_AT_ONCE", 8)
    shards, seeds = build_shards_and_seed_block(texts, np.arange(0, len(texts), 25))
    bm25 = ReferenceBm25(texts)
    chance_scores = {seed: bm25.chance(seed) for seed in seeds.keys.tolist()}
    expected = []
    for n in sorted(set(range(len(texts))) - set(chance_scores)):
        seed = min(
            chance_scores,
            key=lambda s: (-np.float32(bm25.score(s, n) / chance_scores[s]), s ^ n),
        )
        expected.append((n, seed, bm25.score(seed, n)))
    assert [
        row
        for row in winners(build_panels(shards), seeds)
        if row[0] not in chance_scores
    ] == expected


def test_panels_reduce_postings_accumulated_individually(monkeypatch):
    posting_counts = []
    original_add_to = ImpactLists.add_to

    def spy_add_to(impact_lists, matrix, numbers, offsets):
        posting_counts.append(impact_lists.sizes[numbers].sum())
        return original_add_to(impact_lists, matrix, numbers, offsets)

    shards, seeds = build_shards_and_seed_block(
        MULTILINGUAL_TEXTS, np.arange(len(MULTILINGUAL_TEXTS))
    )
    panels = list(build_panels(list(shards)))
    monkeypatch.setattr(ImpactLists, "add_to", spy_add_to)
    expected = winners(shards, seeds)
    baseline_count = sum(posting_counts)
    posting_counts.clear()
    assert winners(panels, seeds) == expected
    assert sum(posting_counts) < baseline_count / 2
