"""Partitioning by user bounds task size, keeps data off the driver and preserves results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from metricrank.evaluation.metrics import evaluate
from metricrank.evaluation.ranks import heldout_ranks, group_entries_by_user
from metricrank.operators import sampling, splits
from metricrank.operators.support import filter_min_support
from metricrank.runtime import (
    BROADCAST_BYTES_KEY,
    GROUP_ROWS_KEY,
    TASK_ROWS_KEY,
    create_small_df,
)
from metricrank.training import experiments, refresh, step, trainer
from metricrank.training.data import TrainingSet
from tests.helpers import make_factors, make_pairs_df, find_shuffled_scans, sorted_rows
from tests.test_large_training import ONE_STEP_SETTINGS, SETTINGS, make_session
from tests.test_skew import get_executed_plan

BASE_PAIRS = [(user, user * n % 30) for user in range(300) for n in (1, 2, 7, 7, 11)]
SKEWED_PAIRS = BASE_PAIRS + [(-1, n * n % 211) for n in range(300)] + [(-1, 3)] * 300


def make_low_limit_session(spark):
    """Create a session where the test users fit in one broadcast but their rows span many tasks."""
    session = make_session(spark, 5000)
    session.conf.set(TASK_ROWS_KEY, "150")
    session.conf.set(GROUP_ROWS_KEY, "100")
    return session


def test_sampling_many_users_avoids_broadcast(spark, folder, monkeypatch):
    monkeypatch.setattr(sampling, "_PAGE_ROWS", 4)
    default_set = TrainingSet.store(
        make_pairs_df(spark, SKEWED_PAIRS), folder, SETTINGS.n_strata
    )
    low_limit_set = TrainingSet.load(
        make_low_limit_session(spark), default_set.path, SETTINGS.n_strata
    )
    settings = replace(SETTINGS, samples_per_stratum=400)
    expected_df, actual_df = (
        data.batches(settings, range(1, 4)) for data in (default_set, low_limit_set)
    )
    assert "Broadcast" not in get_executed_plan(actual_df)
    assert sorted_rows(actual_df) == sorted_rows(expected_df)
    assert not low_limit_set.draws_by_user(
        replace(settings, samples_per_stratum=6000), range(1, 4)
    )


def make_split_and_entries(session, pairs):
    split_df = splits.holdout_split(make_pairs_df(session, pairs), seed=1)
    rows = split_df.collect()
    subsets = (
        [row[:2] for row in rows if row.split_name == name]
        for name in ("train", "valid")
    )
    return split_df, splits.eval_entries(
        *(make_pairs_df(session, subset) for subset in subsets)
    )


def test_split_and_entries_shuffle_once_into_bounded_partitions(spark):
    for df in make_split_and_entries(make_low_limit_session(spark), BASE_PAIRS):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert df.rdd.getNumPartitions() >= len(BASE_PAIRS) / 150


def test_partitioning_preserves_split_and_entries_with_hot_and_null_users(spark):
    pairs = SKEWED_PAIRS + [(None, n) for n in range(30)] + [(4, None)] * 9
    expected, actual = (
        make_split_and_entries(session, pairs)
        for session in (spark, make_low_limit_session(spark))
    )
    assert list(map(sorted_rows, actual)) == list(map(sorted_rows, expected))


@pytest.mark.parametrize("pairs", [BASE_PAIRS, SKEWED_PAIRS])
def test_support_filter_and_history_indexing_use_bounded_partitions(spark, pairs):
    def filter_and_index(session):
        pairs_df = make_pairs_df(session, pairs)
        return filter_min_support(pairs_df, 5, 40), sampling.index_user_histories(
            pairs_df, len(pairs)
        )

    session = make_low_limit_session(spark)
    session.conf.set(BROADCAST_BYTES_KEY, "1500")
    for actual_df, expected_df in zip(
        filter_and_index(session), filter_and_index(spark)
    ):
        assert sorted_rows(actual_df) == sorted_rows(expected_df)
        assert actual_df.rdd.getNumPartitions() >= len(pairs) / 150


@pytest.fixture
def shuffled_to_score(monkeypatch):
    """Record the table scans shuffled to rank items in each of an experiment's evaluations."""
    scans = []

    def evaluate_spy(entries_df, factors):
        scans.append(find_shuffled_scans(heldout_ranks(entries_df, factors)))
        return evaluate(entries_df, factors)

    monkeypatch.setattr(experiments, "evaluate", evaluate_spy)
    return scans


def test_repeated_holdout_scores_without_shuffling_pairs_or_vectors(
    spark, folder, shuffled_to_score
):
    expected_df, actual_df = (
        experiments.repeated_holdout(
            make_pairs_df(session, BASE_PAIRS), ONE_STEP_SETTINGS, f"{folder}/{n}", 1
        )
        for n, session in enumerate((spark, make_low_limit_session(spark)))
    )
    assert (
        sorted_rows(actual_df) == sorted_rows(expected_df)
        and expected_df.first().final_score > 0
    )
    assert shuffled_to_score[2:] == [[], []]


def test_pairs_are_counted_and_grouped_by_user_in_one_shuffle(spark):
    def build_user_lists(session, pairs):
        holdout_df = make_pairs_df(
            session, [(user, user % 7) for user in range(-1, 310)]
        )
        counts_df = splits.count_split_pairs(
            make_pairs_df(session, pairs), holdout_df, by_user=True
        )
        grouped_df = group_entries_by_user(counts_df, session.range(30))
        return grouped_df.selectExpr(
            "user_id", "sort_array(excluded)", "sort_array(targets)"
        )

    assert (
        get_executed_plan(
            build_user_lists(make_low_limit_session(spark), BASE_PAIRS)
        ).count("Exchange hashpartitioning")
        == 1
    )
    expected_df, actual_df = (
        build_user_lists(session, SKEWED_PAIRS)
        for session in (spark, make_low_limit_session(spark))
    )
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


def test_sweep_groups_entries_once_and_steps_skip_hot_key_detection(
    spark, folder, shuffled_to_score, monkeypatch
):
    def run_sweep(session, name):
        config_rows = [
            (rank, f"<config><rank>{rank}</rank></config>") for rank in (2, 3)
        ]
        configs_df = create_small_df(
            session, config_rows, "config_id BIGINT, body STRING"
        )
        pairs_df = make_pairs_df(session, BASE_PAIRS)
        entries_df = splits.count_split_pairs(
            pairs_df, pairs_df.selectExpr("user_id", "user_id % 7 AS item_id")
        )
        return experiments.config_sweep(
            configs_df, pairs_df, entries_df, ONE_STEP_SETTINGS, f"{folder}/{name}"
        )

    expected = sorted_rows(run_sweep(spark, "whole"))
    monkeypatch.setattr(step, "HotKeys", None)
    assert sorted_rows(run_sweep(make_low_limit_session(spark), "dealt")) == expected
    assert shuffled_to_score[4:] == [[]] * 4


def test_fold_in_does_not_broadcast_existing_users(spark, folder, monkeypatch):
    broadcast_row_counts = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    existing_users = {user: np.ones(3) for user in range(5, 2000)}
    stored_model = make_factors(
        spark, existing_users, {n: np.full(3, n / 99) for n in range(30)}
    )
    pairs_df = make_pairs_df(spark, [*BASE_PAIRS, (None, 1), (-7, 99), (2, None)])
    users_df = refresh.fold_in_users(pairs_df, stored_model, ONE_STEP_SETTINGS, folder)
    assert sorted_rows(users_df.select("user_id", "n_rows")) == [
        (user, 5) for user in range(5)
    ]
    assert max(broadcast_row_counts) < 100 and "Broadcast" not in get_executed_plan(
        users_df
    )


def test_step_joins_samples_to_bucketed_users_without_shuffle(
    spark, folder, monkeypatch
):
    shuffled_scans = []

    def drawn_terms_spy(*args):
        terms_df = step.drawn_terms(*args)
        shuffled_scans.append(find_shuffled_scans(terms_df))
        return terms_df

    settings = replace(SETTINGS, batches_per_epoch=2, samples_per_stratum=400)
    expected = trainer.fit(
        make_pairs_df(spark, SKEWED_PAIRS), settings, f"{folder}/whole"
    )
    monkeypatch.setattr(trainer, "drawn_terms", drawn_terms_spy)
    actual = trainer.fit(
        make_pairs_df(make_low_limit_session(spark), SKEWED_PAIRS), settings, folder
    )
    assert shuffled_scans == [[], []]
    assert sorted_rows(actual.stacked()) == sorted_rows(expected.stacked())
