"""Tests for exact and near-duplicate detection against a brute-force all-pairs comparison."""

import hashlib
import random
from itertools import combinations

import pytest

from metricrank.llm import near_duplicates
from metricrank.llm.components import LINKS_SCHEMA, connected_components
from metricrank.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from metricrank.llm.frames import ascii_lower
from metricrank.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from metricrank.runtime import create_small_df
from tests.helpers import sorted_rows
from tests.llm.corpus import VOCABULARY, make_docs_df, random_text, spaced_words


@pytest.mark.parametrize("trie_bytes", [1, 2**20])
def test_exact_duplicate_groups_assign_canonical_id_to_each_row(session, trie_bytes):
    texts = ["hot" if n % 3 == 0 else random_text(n % 170, 4) for n in range(600)]
    groups_df = exact_duplicate_groups(
        make_docs_df(session, texts), trie_bytes=trie_bytes
    )
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in texts}
    assert sorted_rows(groups_df) == [
        (n, texts.index(text), texts.count(text), texts.index(text) == n, digests[text])
        for n, text in enumerate(texts)
    ]


def test_exact_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "Aé"),
        (2, "aé"),
        (2, "aé"),
        (3, "aÉ"),
        (None, "AÉ"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_docs_df(spark, rows + [(None, "x")] * 2)
    options = {"keep": "largest", "normalize": ascii_lower}
    assert sorted_rows(
        exact_duplicate_groups(docs_df, **options).drop("text_sha256")
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 2, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (None, 3, 2, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    expected = [(2, "aé"), (3, "aÉ"), (5, ""), (None, "x")]
    assert sorted_rows(drop_exact_duplicates(docs_df, **options)) == expected


def reference_duplicate_groups(texts, width):
    def build_shingles(words):
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [build_shingles(spaced_words(text)) for text in texts]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            pair = labels[i], labels[j]
            labels = [min(pair) if label in pair else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def make_near_duplicate_texts():
    """Generate copies, overlapping windows, near-threshold variants and shared boilerplate."""
    rng = random.Random(1)
    source_words = random_text(1, 400).split()

    def replace_random_words(text, n_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"x{rng.random()}"
        return " ".join(words)

    texts = [random_text(2, 60)] * 120 + [
        replace_random_words(random_text(2, 60), 1).upper() for _ in range(110)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_random_words(random_text(3, 80), rng.randint(1, 4)) for _ in range(70)
    ]
    texts += [
        f"{random_text(4, 60)} {random_text(100 + n, rng.randint(5, 25))}"
        for n in range(70)
    ]
    texts += ["", None, " \n", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_brute_force(spark, width):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        make_docs_df(spark, texts), SimilarityConfig(shingle_words=width)
    )
    assert sorted_rows(groups_df) == reference_duplicate_groups(texts, width)


def test_small_tiles_and_salted_joins_preserve_duplicate_groups(cramped):
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(shingle_words=2, block_shingles=3000)
    groups_df = near_duplicate_groups(make_docs_df(cramped, texts), config)
    assert sorted_rows(groups_df) == reference_duplicate_groups(texts, 2)


def test_docs_sharing_only_boilerplate_are_pruned_before_tile_comparison(
    spark, monkeypatch
):
    member_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(groups, block_shingles):
        member_counts.append(groups.count())
        return original_tiles(groups, block_shingles)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    texts = [f"{random_text(0, 70)} {random_text(n, 24)}" for n in range(1, 300)]
    texts.append(f"{texts[-1]} more")
    groups_df = near_duplicate_groups(
        make_docs_df(spark, texts), SimilarityConfig(block_shingles=3000)
    )
    assert sorted_rows(groups_df) == reference_duplicate_groups(texts, 5)
    assert member_counts[0] > 300 > 100 > member_counts[1]


def test_tile_rows_scale_linearly_for_templated_texts(spark, monkeypatch):
    row_counts = []
    original_confirm = near_duplicates._confirm

    def spy_confirm(tiles, *args):
        row_counts.append(tiles.count())
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    # No text has unique wording: each is the same template plus 16 words from a vocabulary of 40.
    texts = [
        f"{random_text(0, 70)} {random_text(n, 16, VOCABULARY[:40])}"
        for n in range(1, 2001)
    ]
    texts[1::50] = (f"{text.rsplit(' ', 7)[0]} w1 w2 w3 w4" for text in texts[::50])
    config = SimilarityConfig(shingle_words=2, block_shingles=50_000)
    subset_groups_df, _ = (
        near_duplicate_groups(make_docs_df(spark, texts[:n]), config)
        for n in (500, 2000)
    )
    assert sorted_rows(subset_groups_df) == reference_duplicate_groups(texts[:500], 2)
    assert row_counts[3] <= 5 * row_counts[1]


def test_rows_with_same_id_are_one_document_and_null_ids_are_singletons(spark):
    rows = [
        (1, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "c d"),
        (8, "e"),
        (8, "e"),
        (None, "a b"),
    ]
    groups_df = near_duplicate_groups(make_docs_df(spark, rows)).drop("n_shingles")
    connected_rows = [(1, 1, True), (5, 1, False), (5, 1, False), (7, 1, False)]
    assert sorted_rows(groups_df) == [
        *connected_rows,
        (8, 8, True),
        (8, 8, True),
        (None, None, True),
    ]


def test_connected_components_span_partitions_for_chain_and_star_with_large_hub_id(
    spark,
):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, LINKS_SCHEMA), links_per_task=50
    )
    star_rows = [(leaf, 100) for leaf in (*range(101, 200), 999)]
    assert (
        sorted_rows(components_df) == [(node, 0) for node in range(1, 40)] + star_rows
    )
