"""End-to-end training matches a pure Python reference and resumes correctly after interruption."""

import os
from dataclasses import astuple, replace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

from metricrank import Settings, runtime
from metricrank.operators.skew import estimate_row_bytes
from metricrank.operators.splits import count_split_pairs
from metricrank.runtime import BROADCAST_BYTES_KEY
from metricrank.sources.tables import read_factors, read_table
from metricrank.sources.versions import read_published
from metricrank.training import history, logged, refresh, step, trainer
from metricrank.training.checkpoints import CheckpointStore
from tests import brute_force
from tests.helpers import (
    assert_same_state,
    make_factors,
    make_pairs_df,
    read_pairs,
    read_rows,
    read_state,
    split_state_by_side,
    sorted_rows,
    collect_state,
)

SHORT_RUN_SETTINGS = Settings(
    rank=5,
    margin=0.004,
    n_candidates=6,
    max_sq_norm=0.04,
    drop_rate=0.2,
    epochs=2,
    batches_per_epoch=2,
    n_strata=4,
    samples_per_stratum=40,
    seed=-3,
    checkpoint_interval=2,
)
# Gradient terms are quantized to about 1e-8, which the reference implementation does not do.
GRID_TOLERANCE = 1e-6


class SimulatedInterrupt(Exception):
    pass


@pytest.fixture(scope="module")
def pairs(odd_dir):
    return read_pairs(odd_dir, "usage_log")


@pytest.fixture(scope="module")
def fitted(spark, pairs, tmp_path_factory):
    factors = trainer.fit(
        make_pairs_df(spark, pairs),
        SHORT_RUN_SETTINGS,
        str(tmp_path_factory.mktemp("fit")),
    )
    return collect_state(factors.stacked())


def test_fit_matches_reference(fitted, pairs):
    assert_same_state(
        fitted, brute_force.fit(pairs, SHORT_RUN_SETTINGS), GRID_TOLERANCE
    )


def test_fit_is_identical_when_size_limits_are_exceeded(cramped, fitted, pairs, folder):
    factors = trainer.fit(make_pairs_df(cramped, pairs), SHORT_RUN_SETTINGS, folder)
    assert_same_state(collect_state(factors.stacked()), fitted)


def test_fit_is_identical_when_only_items_can_be_broadcast(spark, pairs, folder):
    items = {item for _, item in pairs}
    extra_user_pairs = [(user, 7) for user in range(10_000, 10_000 + len(items))]
    session = spark.newSession()
    session.conf.set(
        BROADCAST_BYTES_KEY,
        str(estimate_row_bytes(SHORT_RUN_SETTINGS.rank + 1) * len(items)),
    )
    settings = replace(SHORT_RUN_SETTINGS, epochs=1)
    expected, actual = (
        trainer.fit(
            make_pairs_df(run_session, pairs + extra_user_pairs),
            settings,
            f"{folder}/{n}",
        )
        for n, run_session in enumerate((spark, session))
    )
    assert_same_state(
        collect_state(actual.stacked()), collect_state(expected.stacked())
    )


def test_step_does_not_shuffle_state(session, pairs, folder, monkeypatch):
    def get_leftmost_operators(plan):
        """Return the operator names from the plan root to its leftmost leaf, the state scan."""
        children = plan.children()
        return [
            plan.nodeName(),
            *(get_leftmost_operators(children.head()) if children.size() else []),
        ]

    def capture_plan(*args, **kwargs):
        updated_df = step.apply_terms(*args, **kwargs)
        raise SimulatedInterrupt(
            *get_leftmost_operators(
                updated_df._jdf.queryExecution().executedPlan().initialPlan()
            )
        )

    monkeypatch.setattr(trainer, "apply_terms", capture_plan)
    with pytest.raises(SimulatedInterrupt) as exc_info:
        trainer.fit(make_pairs_df(session, pairs), SHORT_RUN_SETTINGS, folder)
    operators = exc_info.value.args
    assert operators[-1].startswith("Scan parquet") and "Exchange" not in operators


def test_fit_retains_only_latest_checkpoint(spark, pairs, folder, monkeypatch):
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(df.checkpoint())
        return checkpointed_dfs[-1]

    monkeypatch.setattr(runtime, "cut_lineage", record_checkpoint)
    settings = replace(
        SHORT_RUN_SETTINGS, epochs=1, batches_per_epoch=4, checkpoint_interval=9
    )
    trainer.fit(make_pairs_df(spark, pairs), settings, folder)
    paths = [
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        for df in checkpointed_dfs
    ]
    assert len(paths) == 2 and not any(
        os.path.exists(urlparse(path).path) for path in paths
    )
    assert len(os.listdir(f"{folder}/checkpoints")) == 1 and not os.listdir(
        f"{folder}/batches"
    )


def test_repeated_interruptions_do_not_change_factors_or_history(
    spark, fitted, pairs, odd_dir, folder
):
    train_df = make_pairs_df(spark, pairs)
    valid_pairs = read_pairs(odd_dir, "usage_holdout")
    entries_df = count_split_pairs(train_df, make_pairs_df(spark, valid_pairs))
    history.fit_with_history(
        train_df, entries_df, SHORT_RUN_SETTINGS, folder, stop_after=1
    )
    assert read_published(spark, f"{folder}/history").count() == 1
    history.resume_with_history(spark, folder, stop_after=2)
    factors, epoch_metrics = history.resume_with_history(spark, folder)
    assert_same_state(collect_state(factors.stacked()), fitted)
    states = [
        brute_force.fit(pairs, replace(SHORT_RUN_SETTINGS, epochs=n)) for n in range(2)
    ] + [fitted]
    history_rows = sorted_rows(read_published(spark, f"{folder}/history"))
    assert history_rows == [
        (n, *astuple(metrics)) for n, metrics in enumerate(epoch_metrics)
    ]
    for metrics, state in zip(epoch_metrics, states, strict=True):
        vectors = split_state_by_side(state)
        assert metrics.train_loss == pytest.approx(
            brute_force.loss(pairs, *vectors), rel=1e-5
        )
        assert metrics.valid_score == pytest.approx(
            brute_force.score(pairs, valid_pairs, *vectors)
        )


def test_epoch_metrics_are_written_before_updates(spark, pairs, folder, monkeypatch):
    def interrupt(*args):
        raise SimulatedInterrupt

    monkeypatch.setattr(trainer, "drawn_terms", interrupt)
    pairs_df = make_pairs_df(spark, pairs)
    with pytest.raises(SimulatedInterrupt):
        history.fit_with_history(
            pairs_df, count_split_pairs(pairs_df, pairs_df), SHORT_RUN_SETTINGS, folder
        )
    (metrics,) = read_published(spark, f"{folder}/history").collect()
    assert (metrics.epoch, metrics.n_rows, metrics.valid_score) == (0, len(pairs), None)


def test_task_retries_do_not_change_model(spark, fitted, pairs, folder, monkeypatch):
    original_mine_terms = step.mine_terms

    def crash_on_first_attempt(*args, **kwargs):
        for terms in original_mine_terms(*args, **kwargs):
            yield terms
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    monkeypatch.setattr(step, "mine_terms", crash_on_first_attempt)
    factors = trainer.fit(make_pairs_df(spark, pairs), SHORT_RUN_SETTINGS, folder)
    assert_same_state(collect_state(factors.stacked()), fitted)


def test_high_rank_fit_matches_reference(session, pairs, folder):
    settings = replace(
        SHORT_RUN_SETTINGS, rank=70, max_sq_norm=0.5, epochs=1, batches_per_epoch=1
    )
    factors = trainer.fit(make_pairs_df(session, pairs), settings, folder)
    assert_same_state(
        collect_state(factors.stacked()),
        brute_force.fit(pairs, settings),
        GRID_TOLERANCE,
    )


def test_interrupted_fit_on_reordered_rows_resumes_to_identical_model(
    spark, fitted, pairs, folder
):
    def stop_after_first_epoch(epoch, factors):
        if epoch == 1:
            raise SimulatedInterrupt

    with pytest.raises(SimulatedInterrupt):
        reordered_df = make_pairs_df(spark, pairs[::-1]).repartition(5)
        trainer.fit(reordered_df, SHORT_RUN_SETTINGS, folder, stop_after_first_epoch)
    epochs = []
    resumed = trainer.resume_fit(
        spark, folder, lambda epoch, factors: epochs.append(epoch)
    )
    assert epochs == [1, 2]
    assert_same_state(collect_state(resumed.stacked()), fitted)


def test_resume_after_mid_epoch_crash_reruns_only_steps_since_checkpoint(
    spark, pairs, folder, monkeypatch
):
    settings = replace(
        SHORT_RUN_SETTINGS, epochs=1, batches_per_epoch=4, checkpoint_interval=3
    )
    started_steps = []

    def crash_in_fourth_step(*args):
        started_steps.append(args[-1])
        if len(started_steps) == 4:
            raise SimulatedInterrupt
        return step.drawn_terms(*args)

    monkeypatch.setattr(trainer, "drawn_terms", crash_in_fourth_step)
    with pytest.raises(SimulatedInterrupt):
        trainer.fit(make_pairs_df(spark, pairs), settings, folder)
    resumed = trainer.resume_fit(spark, folder)
    assert started_steps == [0, 1, 2, 3, 1, 2, 3]
    assert_same_state(
        collect_state(resumed.stacked()),
        brute_force.fit(pairs, settings),
        GRID_TOLERANCE,
    )


def make_stored_model(spark, pairs):
    """Build a model that omits some IDs in ``pairs`` and adds idle IDs that exceed the max norm."""
    users, items = split_state_by_side(
        brute_force.initial_state(pairs, replace(SHORT_RUN_SETTINGS, seed=9))
    )
    users = {key: vector for key, vector in users.items() if key % 3} | {
        5000: np.ones(5)
    }
    items = {key: vector for key, vector in items.items() if key % 5} | {
        5000: np.ones(5)
    }
    return make_factors(spark, users, items, sums=2.0)


def test_warm_start_updates_existing_adds_new_and_preserves_idle_ids(
    spark, pairs, folder
):
    stored_model = make_stored_model(spark, pairs)
    settings = replace(SHORT_RUN_SETTINGS, epochs=1)
    stored_state = collect_state(stored_model.stacked())
    initial_state = brute_force.initial_state(pairs, settings)
    result_df = refresh.warm_start(
        make_pairs_df(spark, pairs), stored_model, settings, folder
    )
    continued_state = {
        key: stored_state[key] for key in stored_state.keys() & initial_state.keys()
    }
    expected = stored_state | brute_force.fit(pairs, settings, start=continued_state)
    assert_same_state(collect_state(result_df), expected, GRID_TOLERANCE)
    origins = {(True, True): "continued", (False, True): "new", (True, False): "idle"}
    for row in result_df.collect():
        assert (
            row.origin
            == origins[
                (row.side, row.id) in stored_state, (row.side, row.id) in initial_state
            ]
        )
        assert row.origin != "idle" or (row.features, row.grad_sq_sum) == (
            [1.0] * 5,
            2.0,
        )


def test_fold_in_trains_only_new_users(session, pairs, folder):
    stored_model = make_stored_model(session, pairs)
    stored_state = collect_state(stored_model.stacked())
    new_user_pairs = [
        (u, i)
        for u, i in pairs
        if ("user", u) not in stored_state and ("item", i) in stored_state
    ]
    item_state = {key: value for key, value in stored_state.items() if key[0] == "item"}
    expected = brute_force.fit(
        new_user_pairs, SHORT_RUN_SETTINGS, start=item_state, frozen_side="item"
    )
    users_df = refresh.fold_in_users(
        make_pairs_df(session, pairs), stored_model, SHORT_RUN_SETTINGS, folder
    )
    user_state = collect_state(
        users_df.selectExpr("*", "'user' AS side", "user_id AS id")
    )
    assert_same_state(user_state | item_state, expected, GRID_TOLERANCE)
    histories = brute_force.items_by_user(new_user_pairs)
    assert all(row.n_rows == len(histories[row.user_id]) for row in users_df.collect())


def test_warm_start_rejects_rank_mismatch(spark, pairs, folder):
    stored_model = make_stored_model(spark, pairs)
    with pytest.raises(ValueError, match="rank 5"):
        refresh.warm_start(
            make_pairs_df(spark, pairs), stored_model, Settings(), folder
        )


def test_logged_batches_resume_from_last_complete_checkpoint(session, odd_dir, folder):
    table_names = ("batch_samples", "batch_candidates")
    batch_dfs = [read_table(session, odd_dir, n) for n in table_names]
    initial_factors = read_factors(session, odd_dir)
    logged.train_on_logged_batches(
        *batch_dfs, initial_factors, Settings(), folder, stop_after=2
    )
    assert len(os.listdir(f"{folder}/checkpoints")) == 1
    partial_checkpoint_path = f"{folder}/checkpoints/v00000099-0badf00d/rows"
    initial_factors.stacked().limit(3).write.parquet(partial_checkpoint_path)
    assert CheckpointStore(session, folder).latest().n_steps == 1

    resumed = logged.resume_logged_batches(session, folder)
    batch_rows = [read_rows(odd_dir, name) for name in table_names]
    expected = brute_force.fit_logged(read_state(odd_dir), *batch_rows, Settings())
    assert_same_state(collect_state(resumed.stacked()), expected, 1e-9)


def test_fit_learns_synthetic_clusters(spark, folder):
    rng = np.random.default_rng(7)
    clustered_pairs = [
        (u, i) for u in range(200) for i in range(u % 4, 100, 4) if rng.random() < 0.6
    ]
    train_pairs = [p for n, p in enumerate(clustered_pairs) if n % 5]
    valid_pairs = clustered_pairs[::5]
    settings = Settings(epochs=1, batches_per_epoch=6, step_size=0.2)
    factors = trainer.fit(make_pairs_df(spark, train_pairs), settings, folder)
    users, items = split_state_by_side(collect_state(factors.stacked()))
    initial_vectors = split_state_by_side(
        brute_force.initial_state(train_pairs, settings)
    )
    start_score = brute_force.score(train_pairs, valid_pairs, *initial_vectors)
    assert brute_force.score(train_pairs, valid_pairs, users, items) > 1.5 * start_score
    intra_cluster, inter_cluster = [], []
    for user, distances in brute_force.pairwise_distances(users, items).items():
        for item, distance in distances.items():
            (intra_cluster if user % 4 == item % 4 else inter_cluster).append(distance)
    assert np.mean(intra_cluster) < 0.5 * np.mean(inter_cluster)
