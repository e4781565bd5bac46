"""Cluster the texts in a task's shards into *panels*: groups that share the same frequent terms.

A word can be frequent in one language and absent from the others. In a mixed-language shard it is
then either too rare to store in a dense matrix or fills the matrix with zeros. A panel's matrix has
few zeros and is rarely needed by seeds in other languages. Each text belongs to exactly one panel
with all of its terms, and every seed queries every panel, so the clustering affects only search
time, never the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from metricrank.llm.arrays import find
from metricrank.llm.bm25 import ImpactLists
from metricrank.search.centres import (
    kmeans_plus_plus_init,
    nearest_centres,
    run_lloyd_iterations,
)

# A panel is emitted once it reaches this many texts.
_PANEL_TEXTS = 2**13
# Clusters are fitted by k-means on the impacts of the most frequent terms, using a sample of texts.
_PROFILE_TERMS = 512
_FITTED_TEXTS = 1024
_CENTRES = 24
_PASSES = 4
# Centroids with a cosine similarity above this are treated as the same cluster.
_CLUSTER_SIMILARITY_THRESHOLD = 0.6

KeyedImpactLists = tuple[ImpactLists, np.ndarray]


def build_panels(shards: list[KeyedImpactLists]) -> Iterator[KeyedImpactLists]:
    """Regroup shards into panels, each with its texts' keys. Empties ``shards`` to free memory."""
    buffers = defaultdict(list)
    for cluster_ids in _cluster_texts([impact_lists for impact_lists, _ in shards]):
        impact_lists, keys = shards.pop(0)
        for slots, part in impact_lists.split(cluster_ids):
            cluster_id = cluster_ids[slots[0]]
            buffers[cluster_id].append((part, keys[slots]))
            if (
                sum(len(part_keys) for _, part_keys in buffers[cluster_id])
                >= _PANEL_TEXTS
            ):
                yield _concat_parts(buffers.pop(cluster_id))
    while buffers:
        yield _concat_parts(buffers.popitem()[1])


def _concat_parts(parts: Sequence[KeyedImpactLists]) -> KeyedImpactLists:
    impact_lists, keys = zip(*parts)
    return ImpactLists.joined(impact_lists), np.concatenate(keys)


def _cluster_texts(shards: Sequence[ImpactLists]) -> list[np.ndarray]:
    """Cluster texts by vocabulary and return one array of cluster ids per shard."""
    n_texts = sum(shard.n_texts for shard in shards)
    terms = _common_terms(shards)
    if n_texts < _FITTED_TEXTS or not len(terms):
        return [np.zeros(shard.n_texts, np.uint8) for shard in shards]

    def build_features(shard: ImpactLists) -> np.ndarray:
        impacts = shard.matrix(find(shard.terms, terms))
        return impacts / np.maximum(np.linalg.norm(impacts, axis=0), 1)

    stride = -(-n_texts // _FITTED_TEXTS)
    sample = np.hstack(
        [build_features(shard)[:, ::stride].astype(np.float64) for shard in shards]
    )
    centroids = _find_centroids(sample).astype(np.float32)
    return [
        (centroids @ build_features(shard)).argmax(axis=0).astype(np.uint8)
        for shard in shards
    ]


def _find_centroids(features: np.ndarray) -> np.ndarray:
    """Cluster the columns of ``features`` and return the unit-length centroids as rows.

    Clusters that are small, or too similar to a larger selected cluster, are dropped.
    """
    centres = run_lloyd_iterations(
        features,
        kmeans_plus_plus_init(features, _CENTRES, np.random.default_rng(0)),
        _PASSES,
    )
    sizes = np.bincount(nearest_centres(features, centres))
    largest, *others = np.argsort(-sizes)
    normalized = (centres / np.maximum(np.linalg.norm(centres, axis=0), 1e-9)).T
    selected = [largest]
    for i in others:
        if (
            _CENTRES * sizes[i] >= sizes.sum()
            and (normalized[selected] @ normalized[i]).max()
            < _CLUSTER_SIMILARITY_THRESHOLD
        ):
            selected.append(i)
    return normalized[selected]


def _common_terms(shards: Sequence[ImpactLists]) -> np.ndarray:
    """Return the approximate top terms by document frequency across the shards."""
    top_indices = [shard.longest(_PROFILE_TERMS) for shard in shards]
    candidates = np.concatenate(
        [shard.terms[indices] for shard, indices in zip(shards, top_indices)]
    )
    doc_freqs = np.concatenate(
        [shard.sizes[indices] for shard, indices in zip(shards, top_indices)]
    )
    terms, inverse = np.unique(candidates, return_inverse=True)
    return terms[np.argsort(-np.bincount(inverse, doc_freqs))[:_PROFILE_TERMS]]
