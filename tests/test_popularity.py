"""Popularity ranks shuffle the usage data once and match brute force on every execution path."""

from collections import Counter
from dataclasses import replace

import pytest

from metricrank.evaluation.metrics import popularity_ranks
from metricrank.runtime import BROADCAST_BYTES_KEY
from tests.helpers import make_factors, make_pairs_df, find_plan_nodes, sorted_rows
from tests.test_work_by_user import BASE_PAIRS, SKEWED_PAIRS, make_low_limit_session

VALID = [(user, (user + n) % 35) for user in range(-1, 310) for n in (1, 1, 3, 8)]
NULL_ID_PAIRS = [(None, 5)] * 150 + [(4, None), (301, None), (None, None)]
# Users 7 and 8 have no embedding. User 5 and item 6 have duplicate embedding rows.
USERS = [*(user for user in range(-1, 305) if user not in (7, 8)), 5]
ITEMS = [*range(2, 33), 6]


def make_model(spark):
    model = make_factors(spark, dict.fromkeys(USERS, [0]), dict.fromkeys(ITEMS, [0]))
    users_df = model.users.union(model.users.filter("user_id = 5"))
    return replace(
        model,
        users=users_df,
        items=model.items.union(model.items.filter("item_id = 6")),
    )


def compute_ranks(spark, train, valid):
    return popularity_ranks(
        make_pairs_df(spark, train), make_pairs_df(spark, valid), make_model(spark)
    )


def reference_ranks(train, valid):
    item_counts = Counter(item for _, item in train)
    train_pairs = set(train)
    all_pairs = {*train, *valid}
    scored_users = {user for user, _ in train} & set(USERS)
    row_counts = Counter()
    for user, item in valid:
        if user in scored_users and item in ITEMS and (user, item) not in train_pairs:
            rank = sum(
                item_counts[other] >= item_counts[item]
                for other in ITEMS
                if (user, other) not in all_pairs
            )
            row_counts[user, item_counts[item], rank] += ITEMS.count(item)
    return sorted((user, n, rank) for (user, _, rank), n in row_counts.items())


def find_shuffles_by_keys(ranks_df, *keys):
    """Return the shuffles upstream of the ranking window whose partitioning includes all keys."""
    shuffles = find_plan_nodes(ranks_df, "Exchange", below="Window")
    return [
        node
        for node in shuffles
        if all(key in str(node.outputPartitioning()) for key in keys)
    ]


def test_each_input_is_shuffled_once_into_bounded_partitions_before_ranking(spark):
    ranks_df = compute_ranks(make_low_limit_session(spark), BASE_PAIRS, VALID)
    shuffles = find_shuffles_by_keys(ranks_df, "user_id")
    assert len(shuffles) == 2
    assert all(
        shuffle.numPartitions() >= len(BASE_PAIRS + VALID) / 150 for shuffle in shuffles
    )
    assert sorted_rows(ranks_df) == reference_ranks(BASE_PAIRS, VALID)


def test_tied_items_are_summed_without_extra_sort_or_hash_aggregate(spark):
    ranks_df = compute_ranks(make_low_limit_session(spark), BASE_PAIRS, VALID)
    upstream_aggregates = find_plan_nodes(ranks_df, "HashAggregate", below="Window")
    assert len(find_plan_nodes(ranks_df, "HashAggregate")) == len(upstream_aggregates)
    assert (
        sum(
            "n_as_popular" in str(node.sortOrder())
            for node in find_plan_nodes(ranks_df, "Sort")
        )
        == 1
    )


def test_hot_user_is_counted_by_pair_and_pre_aggregated_before_ranking(spark):
    ranks_df = compute_ranks(make_low_limit_session(spark), SKEWED_PAIRS, VALID)
    assert find_shuffles_by_keys(ranks_df, "user_id", "item_id")
    assert find_shuffles_by_keys(ranks_df, "user_id", "n_as_popular")


@pytest.mark.parametrize(
    "train, valid",
    [
        (SKEWED_PAIRS + NULL_ID_PAIRS, VALID + NULL_ID_PAIRS),
        (BASE_PAIRS, []),
        ([], VALID),
    ],
    ids=["hot users, null ids and repeats", "nothing held out", "no training rows"],
)
def test_ranks_match_reference_for_small_tables_large_tables_and_large_catalog(
    spark, train, valid
):
    no_broadcast_session = make_low_limit_session(spark)
    no_broadcast_session.conf.set(BROADCAST_BYTES_KEY, "500")
    for session in (spark, make_low_limit_session(spark), no_broadcast_session):
        assert sorted_rows(compute_ranks(session, train, valid)) == reference_ranks(
            train, valid
        )
