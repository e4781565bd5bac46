"""Tests for executor-side helpers against plain Python reference implementations."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from metricrank.functions.bits import mix64
from metricrank.llm import tokenizing, varints
from metricrank.llm.arrays import lengths_to_offsets
from metricrank.llm.components import find_component_roots
from metricrank.llm.noisy_or import (
    Bags,
    logits_to_hazards,
    loss_gradient,
    hazards_to_probabilities,
)
from metricrank.llm.radix_trie import RadixTrie
from metricrank.llm.superminhash import band_keys, shingle_sets, compute_signatures
from metricrank.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.corpus import plain_words, spaced_words

TEXT_FRAGMENTS = [*"aBéÉ\0😀 \t\n\x1c\xa0.7", "'s", "abcdefgh"]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=5)
fast_settings = settings(deadline=None, max_examples=150, database=None)


@fast_settings
@given(
    TEXTS,
    st.sampled_from([(WHITE_SPACE, spaced_words), (NON_ALPHANUMERIC, plain_words)]),
)
def test_split_words_and_hashes_match_regex_reference(texts, split_rule):
    separators, reference_split = split_rule
    words = split_words(pa.array(["skipped", *texts]).slice(1), separators)
    expected = [word for text in texts for word in reference_split(text)]
    assert [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_match_python_sets(texts, width):
    def count_shingles(words):
        return len(
            {tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)}
        )

    _, offsets = shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [
        count_shingles(w) if w else 0 for w in map(spaced_words, texts)
    ]


def make_signature_pairs(n_shared, n_own, n_pairs, size):
    elements = mix64(np.arange(n_pairs * (n_shared + 2 * n_own), dtype=np.uint64))
    elements = elements.reshape(n_pairs, -1)
    set_size = n_shared + n_own
    offsets = np.arange(n_pairs + 1) * set_size
    sides = elements[:, :set_size], elements[:, n_own:]
    return [compute_signatures(side.ravel(), offsets, size) for side in sides]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_signature_pairs(n_shared=20, n_own=10, n_pairs=1500, size=160)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.65 * 0.25 / 160


@pytest.mark.parametrize("n_own", [1, 10, 100])
def test_pairs_at_similarity_threshold_share_an_lsh_band(n_own):
    left, right = make_signature_pairs(8 * n_own, n_own, n_pairs=500, size=160)
    assert (band_keys(left, 32) == band_keys(right, 32)).any(axis=1).all()


def test_early_stopping_signature_equals_minimum_of_element_signatures():
    elements = mix64(np.arange(300, dtype=np.uint64))
    element_signatures = compute_signatures(elements, np.arange(301), 64)
    assert (np.sort(element_signatures >> np.uint64(40), axis=1) == np.arange(64)).all()
    assert (
        compute_signatures(elements, np.array([0, 300]), 64)
        == element_signatures.min(axis=0)
    ).all()


@fast_settings
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=6), st.none() | st.integers(-5, 5))
    ),
    st.integers(0, 2000),
)
def test_trie_spills_each_key_once_with_min_id_and_count(entries, keep_bytes):
    trie = RadixTrie(min)
    for key, doc_id in entries:
        trie.insert(key.encode(), doc_id)
    first_spill = list(trie.spill(keep_bytes))
    assert trie.held_bytes <= keep_bytes
    expected = [
        (
            key.encode(),
            min((i for k, i in entries if k == key and i is not None), default=None),
            n,
        )
        for key, n in sorted(Counter(key for key, _ in entries).items())
    ]
    assert sorted(first_spill + list(trie.spill())) == expected


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)).map(sorted)))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    codecs = (varints.pack, varints.unpack), (
        varints.pack_sorted,
        varints.unpack_sorted,
    )
    for pack, unpack in codecs:
        decoded = unpack(pa.chunked_array([pack(values, offsets)]))
        assert [part.tolist() for part in decoded] == [
            values.tolist(),
            offsets.tolist(),
        ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_find_returns_smallest_node_in_component(edges):
    labels = list(range(20))
    for left, right in edges:
        pair = labels[left], labels[right]
        labels = [min(pair) if label in pair else label for label in labels]
    assert (
        find_component_roots(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == labels
    )


def test_noisy_or_gradient_matches_finite_differences():
    bags = Bags(
        *map(np.array, ([1.0, 0.0, 1.0], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]))
    )

    def loss(weight_0, weight_1, bias, leak):
        bag_hazards = [
            logits_to_hazards(bias + weight_0 + weight_1)
            + logits_to_hazards(bias + weight_1),
            logits_to_hazards(bias + weight_0),
            0,
        ]
        probabilities = hazards_to_probabilities(
            bag_hazards
            - np.array([2, 1, 0]) * logits_to_hazards(bias)
            + logits_to_hazards(leak)
        )
        return -np.log(np.where(bags.labels, probabilities, 1 - probabilities)).sum()

    params = np.array([1.0, 2.5, -3.0, -2.0])
    numerical_gradient = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        loss_gradient(bags, params), numerical_gradient, rtol=1e-5
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_with_word_cache_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 200)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    edge_cases = st.sampled_from(
        [*TEXT_FRAGMENTS, *"¦æ\u0301Σİ\x85", "<|endoftext|>", "Ab", "z,"]
    )

    @fast_settings
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check_encoding()


def load_word_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def test_plain_word_encoder_matches_full_tokenizer():
    tokenizer = load_word_tokenizer()
    encoder = tokenizing.PlainWordEncoder.of(tokenizer)

    @fast_settings
    @given(st.lists(st.text(tokenizing._PLAIN_LETTERS, min_size=1)))
    def check_encoding(words):
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ] * 40
        ids, lengths = encoder.encode(words * 40)
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


def test_fast_path_is_disabled_when_tokenizer_alters_plain_words():
    nfd_tokenizer = load_word_tokenizer()
    extended_tokenizer = load_word_tokenizer()
    nfd_tokenizer.normalizer = normalizers.NFD()
    extended_tokenizer.add_tokens(["afé"])
    for tokenizer in (nfd_tokenizer, extended_tokenizer):
        assert tokenizing.PlainWordEncoder.of(tokenizer) is None
        ids, _ = tokenizing.TextEncoder(tokenizer.to_str()).encode(
            pa.array(["un café noir"])
        )
        assert (
            ids.tolist()
            == tokenizer.encode("un café noir", add_special_tokens=False).ids
        )
