"""Tests for ranks, score and loss on a hand-computed example with ties and duplicates."""

import math

import pytest

from metricrank.evaluation import metrics
from metricrank.evaluation.ranks import heldout_ranks
from metricrank.functions.sums import stable_sum
from metricrank.operators.interactions import pair_counts
from metricrank.operators.splits import count_split_pairs
from tests.helpers import make_factors, make_pairs_df, sorted_rows

USERS = {1: [0, 0], 2: [0.5, 0.5], 3: [0, -1]}
ITEMS = {10: [0.5, 0], 11: [0, 0.5], 12: [-0.5, 0], 13: [0.25, 0.25], 14: [1, 0]}
TRAIN = [(1, 10), (1, 10), (1, 14), (2, 11), (2, 13), (3, 12)]
VALID = [(1, 11), (1, 10), (2, 10), (2, 12), (2, 12), (3, 12), (4, 10), (2, 99)]


def make_entries(spark, train=TRAIN, valid=VALID):
    return count_split_pairs(make_pairs_df(spark, train), make_pairs_df(spark, valid))


def test_ties_count_against_heldout_item(spark):
    ranks_df = heldout_ranks(make_entries(spark), make_factors(spark, USERS, ITEMS))
    assert sorted_rows(ranks_df) == [
        (1, 11, 1, 0.25, 2, 0.125),
        (2, 10, 1, 0.25, 0, None),
        (2, 12, 2, 1.25, 1, 0.5),
    ]


def test_score_averages_over_users_and_loss_over_rows(spark):
    model = make_factors(spark, USERS, ITEMS)
    counts_df = pair_counts(make_pairs_df(spark, TRAIN))
    progress = metrics.measure_progress(counts_df, make_entries(spark), model)
    assert (progress.n_rows, progress.n_users) == (6, 2)
    assert progress.valid_score == pytest.approx(0.626976585, abs=1e-9)
    assert progress.train_loss == pytest.approx(0.435361518, abs=1e-9)


def test_user_is_ranked_when_training_items_have_no_embeddings(spark):
    entries_df = make_entries(spark, train=[(1, 99)], valid=[(1, 13), (2, 13)])
    ranks_df = heldout_ranks(entries_df, make_factors(spark, USERS, ITEMS))
    assert sorted_rows(ranks_df) == [(1, 13, 1, 0.125, 0, None)]


def test_stable_sum_is_bit_identical_across_partitionings(spark):
    numbers_df = spark.range(1, 20_000).selectExpr("1000D / id AS x")
    totals = {
        numbers_df.repartition(n).selectExpr(stable_sum("x")).first()[0]
        for n in (1, 3, 7)
    }
    assert len(totals) == 1
    assert totals.pop() == pytest.approx(
        math.fsum(1000 / n for n in range(1, 20_000)), rel=1e-15
    )
