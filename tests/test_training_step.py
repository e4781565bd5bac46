"""Tests for a single training step against hand-computed values and finite differences."""

from dataclasses import replace

import numpy as np
import pytest

from metricrank import Settings
from metricrank.operators import triplets
from metricrank.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, create_small_df
from metricrank.sources.tables import SCHEMAS
from metricrank.training.step import apply_terms, compute_logged_gradient_terms
from tests.helpers import (
    assert_same_state,
    make_factors,
    find_plan_nodes,
    sorted_rows,
    collect_state,
)

USERS = {1: [0, 0], 2: [0.5, 0.5], 3: [0, -1]}
ITEMS = {10: [0.5, 0], 11: [0, 0.5], 12: [-0.5, 0], 13: [0.25, 0.25], 14: [1, 0]}
BATCH = [
    (1, 10, [12, 11, 10]),
    (2, 11, [14, 13, 12]),
    (3, 12, [11, 14, 13]),
    (2, 11, [14, 12, 12]),
]
SETTINGS = Settings(rank=2, margin=0.25, n_candidates=3)


def make_batch_dfs(spark, get_dropped_dims=lambda sample_id, draw_no: []):
    samples = [
        (n, 0, user, item, get_dropped_dims(n, -1))
        for n, (user, item, _) in enumerate(BATCH)
    ]
    candidates = [
        (n, draw_no, item, get_dropped_dims(n, draw_no))
        for n, (_, _, neg_ids) in enumerate(BATCH)
        for draw_no, item in enumerate(neg_ids)
    ]
    return (
        create_small_df(spark, samples, SCHEMAS["batch_samples"]),
        create_small_df(spark, candidates, SCHEMAS["batch_candidates"]),
    )


def compute_weighted_hard_negatives(batch_dfs, model):
    margins_df = triplets.triplet_margins(*batch_dfs, model, SETTINGS.margin)
    return triplets.rank_weights(
        triplets.hardest_negatives(triplets.impostors(margins_df)), 5, 3
    )


def test_selects_and_weights_hardest_negatives(spark):
    negatives_df = compute_weighted_hard_negatives(
        make_batch_dfs(spark), make_factors(spark, USERS, ITEMS)
    )
    # Cases in order: ties go to the earliest draw, the user's positive item is a valid candidate,
    # and a violation of exactly 0 counts as an impostor.
    assert sorted_rows(
        negatives_df.select("sample_id", "n_impostors", "neg_id", "weight")
    ) == [
        (0, 2, 12, pytest.approx(2.584962501)),
        (1, 2, 13, pytest.approx(2.584962501)),
        (3, 1, 14, 2.0),
    ]


def test_step_matches_hand_computed_state(spark):
    model = make_factors(spark, USERS, ITEMS)
    terms_df = compute_logged_gradient_terms(*make_batch_dfs(spark), model, 5, SETTINGS)
    expected = {
        ("user", 1): ([0.05, 0], 26.728124521),
        ("user", 2): ([0.457544946, 0.526411519], 38.850790569),
        ("user", 3): ([0, -1], 0),
        ("item", 10): ([0.45, 0], 6.682031130),
        ("item", 11): ([0.05, 0.5], 21.021881133),
        ("item", 12): ([-0.55, 0], 6.682031130),
        ("item", 13): ([0.214644661, 0.214644661], 3.341015565),
        ("item", 14): ([0.999417466, -0.034128132], 8),
    }
    assert_same_state(
        collect_state(apply_terms(model.stacked(), terms_df, SETTINGS)), expected, 1e-9
    )


def test_clips_all_users_but_only_items_with_gradient_terms(spark):
    model = make_factors(spark, USERS | {4: [0, 3]}, ITEMS | {15: [0, 3]})
    settings = replace(SETTINGS, max_sq_norm=4)
    terms_df = compute_logged_gradient_terms(*make_batch_dfs(spark), model, 6, settings)
    state = collect_state(apply_terms(model.stacked(), terms_df, settings))
    assert state["user", 4][0].tolist() == [0, 2]
    assert state["item", 15][0].tolist() == [0, 3]


def test_gradient_terms_match_finite_differences(spark):
    def get_dropped_dims(sample_id, draw_no):
        return [draw_no % 2] if (sample_id + draw_no) % 3 == 0 else []

    negatives_df = compute_weighted_hard_negatives(
        make_batch_dfs(spark, get_dropped_dims), make_factors(spark, USERS, ITEMS)
    )
    negative_rows = negatives_df.collect()
    vectors = {("user", key): np.array(v, float) for key, v in USERS.items()}
    vectors |= {("item", key): np.array(v, float) for key, v in ITEMS.items()}

    def compute_loss(params):
        def sq_distance(row, item, draw_no):
            diff = params["user", row.user_id] - params["item", item]
            return np.delete(diff**2, get_dropped_dims(row.sample_id, draw_no)).sum()

        return sum(
            row.weight
            * (
                sq_distance(row, row.item_id, -1)
                - sq_distance(row, row.neg_id, row.draw_no)
            )
            for row in negative_rows
        )

    gradients = {key: np.zeros(2) for key in vectors}
    for term in triplets.gradient_terms(negatives_df, 2).collect():
        gradients[term.side, term.id] += term.gradient
    assert len(negative_rows) > 1
    np.testing.assert_allclose(sum(gradients.values()), 0, atol=1e-12)
    for key, vector in vectors.items():
        numerical_gradient = [
            (
                compute_loss(vectors | {key: vector + h})
                - compute_loss(vectors | {key: vector - h})
            )
            / 2e-6
            for h in np.eye(2) * 1e-6
        ]
        np.testing.assert_allclose(gradients[key], numerical_gradient, atol=1e-6)


def make_session(spark, limits):
    session = spark.newSession()
    for name, limit in limits.items():
        session.conf.set(name, limit)
    return session


@pytest.mark.parametrize(
    "limits", [{}, {GROUP_ROWS_KEY: "2"}], ids=["ordinary", "hot samples"]
)
def test_sample_candidate_join_shuffles_only_user_vector(spark, limits):
    session = make_session(spark, limits)
    negatives_df = compute_weighted_hard_negatives(
        make_batch_dfs(session), make_factors(session, USERS, ITEMS)
    )
    shuffles = find_plan_nodes(negatives_df, "Exchange", below="SortMergeJoin")
    shuffle_schemas = [shuffle.schema().catalogString() for shuffle in shuffles]
    assert sorted(schema.count("array<double>") for schema in shuffle_schemas) == [0, 1]
    assert all(("_salt" in schema) == bool(limits) for schema in shuffle_schemas)
    # Only the salted join needs an extra shuffle, to regroup each sample's rows across salts.
    assert len(find_plan_nodes(negatives_df, "Exchange")) == (3 if limits else 2)


@pytest.mark.parametrize(
    "limits",
    [{}, {GROUP_ROWS_KEY: "2"}, {BROADCAST_BYTES_KEY: "100"}],
    ids=["ordinary", "hot samples", "large catalogue"],
)
def test_margins_handle_null_missing_and_duplicate_ids(spark, limits):
    session = make_session(spark, limits)
    masks = ([], None, [0], [None, 1], [0, 0, 7])
    ids = [(0, 1, 10), (0, 2, 11), (1, 3, 14), (2, 9, 10), (3, 1, 99), (4, None, None)]
    samples = [(n, 0, user, item, mask) for n, user, item in ids for mask in masks]
    samples.append((None, 0, 1, 10, []))
    candidates = [
        (n, draw_no, item, mask)
        for n in (0, 1, 1, 2, 3, 4, 5, None)
        for item in (12, 14, 99, None)
        for draw_no, mask in enumerate(masks)
    ]
    model = make_factors(session, USERS, ITEMS)
    model = replace(model, items=model.items.union(model.items.filter("item_id = 14")))

    def compute_distances(user, item, mask):
        if user not in USERS or item not in ITEMS:
            return []
        diffs = [
            USERS[user][dim] - ITEMS[item][dim]
            for dim in (0, 1)
            if dim not in (mask or [])
        ]
        return [sum(diff**2 for diff in diffs)] * (2 if item == 14 else 1)

    expected = [
        (
            n,
            draw_no,
            user,
            item,
            neg_id,
            pos_distance,
            SETTINGS.margin + pos_distance - neg_distance,
        )
        for n, _, user, item, mask in samples
        for candidate_sample_id, draw_no, neg_id, neg_mask in candidates
        if n is not None and candidate_sample_id == n
        for pos_distance in compute_distances(user, item, mask)
        for neg_distance in compute_distances(user, neg_id, neg_mask)
    ]
    margins_df = triplets.triplet_margins(
        create_small_df(session, samples, SCHEMAS["batch_samples"]),
        create_small_df(session, candidates, SCHEMAS["batch_candidates"]),
        model,
        SETTINGS.margin,
    )
    columns = (
        "sample_id",
        "draw_no",
        "user_id",
        "item_id",
        "neg_id",
        "pos_distance",
        "violation",
    )
    assert sorted_rows(margins_df.select(*columns)) == sorted(expected)
