"""Ball tree search matches brute-force ranks while computing only a fraction of the distances."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricrank.evaluation.ranks import training_ranks
from metricrank.operators.interactions import pair_counts
from metricrank.operators.skew import estimate_row_bytes
from metricrank.runtime import BROADCAST_BYTES_KEY
from metricrank.search import balls
from metricrank.search.balls import BallTree
from metricrank.search.rivals import BallCatalog, CompetitorOptions
from tests.helpers import make_factors, make_pairs_df, sorted_rows
from tests.test_kernels import COORDINATES

VECTORS = st.lists(
    st.lists(COORDINATES, min_size=2, max_size=2), min_size=1, max_size=40
)


def reference_distances(vector, members):
    return sum((coord - row) ** 2 for coord, row in zip(vector, members.T))


def make_clustered_vectors(rng, n, centres, stddev):
    labels = rng.integers(len(centres), size=n)
    return centres[labels] + rng.normal(0, stddev, (n, centres.shape[1])), labels


def search_and_compare(members, probes, targets):
    """Check range counts and nearest non-target distances by brute force, and return the tree."""
    distances = [reference_distances(probe, members) for probe in probes]
    probe_indices = np.repeat(np.arange(len(probes)), list(map(len, targets)))
    thresholds = np.concatenate(
        [row[indices] for row, indices in zip(distances, targets)]
    )
    tree = BallTree(members.T.copy())
    expected = [
        (distances[i] <= threshold).sum()
        for i, threshold in zip(probe_indices, thresholds)
    ]
    boundary_members = np.where(
        np.arange(len(thresholds)) % 3, np.concatenate(targets), -1
    )
    assert (
        tree.count_within(
            probes.T, probe_indices, thresholds, boundary_members
        ).tolist()
        == expected
    )
    nearest = tree.nearest(
        probes.T, np.full(len(probes), np.inf), probe_indices, np.concatenate(targets)
    )
    non_target_distances = (
        np.delete(row, indices) for row, indices in zip(distances, targets)
    )
    assert nearest.tolist() == [row.min(initial=np.inf) for row in non_target_distances]
    return tree


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(VECTORS, VECTORS)
def test_deep_tree_is_exact_for_ties_near_ties_and_extreme_norms(members, probes):
    targets = [np.arange(n % 2, len(members), 2) for n in range(len(probes))]
    with pytest.MonkeyPatch.context() as patch, np.errstate(
        over="ignore", invalid="ignore"
    ):
        patch.setattr(balls, "_LEAF_MEMBERS", 1)
        patch.setattr(balls, "_FLAT_MEMBERS", 1)
        search_and_compare(np.array(members), np.array(probes), targets)


@pytest.mark.parametrize("n_clusters", [50, 1000])
def test_clustered_search_computes_under_a_fifth_of_all_distances(n_clusters):
    rng = np.random.default_rng(n_clusters)
    centres = rng.normal(0, 0.3, (n_clusters, 10))
    (items, item_labels), (users, user_labels) = (
        make_clustered_vectors(rng, n, centres, 0.04) for n in (100_000, 40)
    )
    items[::7], item_labels[::7] = items[1::7], item_labels[1::7]
    targets = [
        rng.choice(np.flatnonzero(item_labels == label), 8, replace=False)
        for label in user_labels
    ]
    assert (
        search_and_compare(items, users, targets).n_distances
        < len(items) * len(users) / 5
    )


def test_unclustered_search_computes_each_distance_once():
    items, users = np.split(np.random.default_rng(0).normal(size=(5010, 10)), [5000])
    tree = search_and_compare(items, users, [np.arange(n, n + 5) for n in range(10)])
    assert tree.n_distances == 2 * len(items) * len(users)


def reference_ranks(users, items, seen_by_user, margin=0):
    expected = []
    for user, seen_items in enumerate(seen_by_user):
        distances = reference_distances(users[user], items)
        unseen_distances = np.delete(distances, list(seen_items))
        for item in sorted(seen_items):
            competitors = unseen_distances[unseen_distances <= distances[item] + margin]
            nearest = min(competitors, default=None)
            expected.append((user, item, 1, distances[item], len(competitors), nearest))
    return expected


def test_tree_ranks_count_ties_with_broadcast_catalog(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 3, (30, 3))
    items, users = (
        make_clustered_vectors(rng, n, centres, 0.2)[0].round(1) for n in (6000, 50)
    )
    expected = reference_ranks(
        users, items, [set(rng.integers(6000, size=12)) for _ in users]
    )
    factors = make_factors(spark, dict(enumerate(users)), dict(enumerate(items)))
    counts_df = pair_counts(make_pairs_df(spark, [row[:2] for row in expected]))
    assert sorted_rows(training_ranks(counts_df, factors)) == expected


@pytest.mark.parametrize("margin", [0, 40])
def test_pruning_skips_most_tiles_without_changing_ranks(spark, margin, monkeypatch):
    rng = np.random.default_rng(1)
    centres = np.array(
        [(x, y, 0) for x in range(0, 20, 4) for y in range(0, 16, 4)], float
    )
    (items, item_labels), (users, user_labels) = (
        make_clustered_vectors(rng, n, centres, 0.1) for n in (3000, 60)
    )
    # Make a third of the items identical, which exceeds the capacity of one tile.
    items[::3], item_labels[::3] = items[0], item_labels[0]
    seen_by_user = [
        {*rng.choice(np.flatnonzero(item_labels == label), 3), rng.integers(3000)}
        for label in user_labels
    ]
    expected = reference_ranks(users, items, seen_by_user, margin)

    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, str(250 * estimate_row_bytes(4)))
    factors = make_factors(session, dict(enumerate(users)), dict(enumerate(items)))
    catalog = BallCatalog.of(factors)
    probe_counts = []

    def spy_scan(probes, *args):
        probe_counts.append(probes.count())
        return BallCatalog.scan(catalog, probes, *args)

    monkeypatch.setattr(catalog, "scan", spy_scan)
    counts_df = pair_counts(make_pairs_df(session, [row[:2] for row in expected]))
    assert (
        sorted_rows(
            training_ranks(counts_df, factors, catalog, CompetitorOptions(margin))
        )
        == expected
    )
    assert probe_counts[0] < 0.4 * len(users) * catalog.n_tiles
    assert (
        catalog.members.groupBy("tile").count().selectExpr("max(count)").first()[0]
        <= 250
    )
