"""The training jobs learn from the supplied tables, and cope with tables that have no rows."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from metricrank import Settings
from metricrank.plans import preparation, storage, streams, training
from tests import brute_force
from tests.helpers import (
    assert_same_state,
    read_pairs,
    read_rows,
    read_state,
    run_concurrently,
    split_state_by_side,
    state_from_coordinates,
)

JOBS = (
    streams.stream_online_training,
    training.run_experiment,
    training.resume_training,
    training.resume_fit,
    training.recover_text_run,
    training.repeated_holdout,
    training.config_sweep,
    training.training_history,
    training.train_and_recommend,
    training.fit_model,
    training.fold_in_users,
    training.warm_start_training,
    preparation.prepare_training_data,
)


def run_all(spark, tables):
    def run(job):
        return job(spark, tables).toArrow().to_pylist()

    futures = run_concurrently({job.__name__: partial(run, job) for job in JOBS})
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    return run_all(spark, data_dir)


@pytest.fixture(scope="module")
def log(data_dir):
    return read_pairs(data_dir, "usage_log")


@pytest.fixture(scope="module")
def score_of(log, data_dir):
    holdout = read_pairs(data_dir, "usage_holdout")
    return lambda state: brute_force.score(log, holdout, *split_state_by_side(state))


@pytest.fixture(scope="module")
def untrained(log):
    return brute_force.initial_state(brute_force.filter_by_support(log), Settings())


def assert_in_unit_ball(state):
    assert all(vector @ vector <= 1 + 1e-12 for vector, _ in state.values())


def test_fit_raises_the_score(rows_of, score_of, untrained):
    state = state_from_coordinates(rows_of("fit_model"))
    assert state.keys() == untrained.keys()
    assert_in_unit_ball(state)
    assert np.mean([total > 0 for _, total in state.values()]) >= 0.9
    assert score_of(state) >= 1.15 * score_of(untrained)


def test_history_measures_the_same_run(rows_of, score_of, untrained, log):
    history = sorted(rows_of("training_history"), key=str)
    train = brute_force.filter_by_support(log)
    assert [(row["epoch"], row["n_rows"]) for row in history] == [
        (n, len(train)) for n in range(3)
    ]
    for row, state in zip(
        history[::2], (untrained, state_from_coordinates(rows_of("fit_model")))
    ):
        assert row["valid_score"] == pytest.approx(score_of(state), rel=1e-9)
        loss = brute_force.loss(train, *split_state_by_side(state))
        assert row["train_loss"] == pytest.approx(loss, rel=1e-9)
    assert history[2]["train_loss"] <= history[0]["train_loss"] / 2


def test_a_resumed_run_ends_with_the_bits_of_an_unbroken_one(rows_of):
    resumed = rows_of("resume_fit")
    assert {row["resumed_after"] for row in resumed} == {16}
    assert_same_state(
        state_from_coordinates(resumed), state_from_coordinates(rows_of("fit_model"))
    )


def test_a_text_checkpoint_is_trained_into_a_whole_model(spark, rows_of, data_dir):
    first, _, last = sorted(rows_of("recover_text_run"), key=lambda row: row["epoch"])
    lines = read_rows(data_dir, "checkpoint_lines")
    pairs = [row["line"].split(",") for row in lines if row["folder"] == "Usage"]
    users, items = map(set, zip(*pairs))
    n_complete = storage.text_checkpoint_damage(spark, data_dir).first().n_complete
    assert (last["epoch"], last["n_rows"], last["n_items"]) == (
        2,
        len(pairs),
        len(items),
    )
    assert (last["n_restored"], last["n_fresh"]) == (
        n_complete,
        len(users) - n_complete,
    )
    assert (
        first["train_loss"] > 1 and last["valid_score"] >= 1.25 * first["valid_score"]
    )


def test_trained_lists_predict_the_holdout(rows_of, log, data_dir):
    users, items = split_state_by_side(state_from_coordinates(rows_of("fit_model")))
    used = brute_force.items_by_user(log)
    later = set(read_pairs(data_dir, "usage_holdout"))
    expected, by_chance = [], 0
    for user, distances in brute_force.pairwise_distances(users, items).items():
        nearest, unused = (
            brute_force.nearest(distances, used[user], 10),
            items.keys() - used[user],
        )
        expected += [(user, n, item, d) for n, (d, item) in enumerate(nearest, start=1)]
        by_chance += len(nearest) * np.mean([(user, item) in later for item in unused])
    assert sorted(
        tuple(row.values()) for row in rows_of("train_and_recommend")
    ) == sorted(expected)
    assert sum((user, item) in later for user, _, item, _ in expected) >= 3 * by_chance


def test_warm_start_lowers_the_loss(rows_of, untrained, log, data_dir):
    state = state_from_coordinates(rows_of("warm_start_training"))
    stored = read_state(data_dir)
    assert state.keys() == stored.keys() | untrained.keys()
    assert all(state[key][1] >= total for key, (_, total) in stored.items())
    before, after = (
        brute_force.loss(
            brute_force.filter_by_support(log),
            *split_state_by_side({k: model[k] for k in untrained})
        )
        for model in (untrained | stored, state)
    )
    assert after <= 0.85 * before


def test_fold_in_lowers_the_loss_of_new_users(rows_of, log, data_dir):
    users, items = split_state_by_side(read_state(data_dir))
    taken = [(user, item) for user, item in log if user not in users and item in items]
    learned = state_from_coordinates(rows_of("fold_in_users"))
    assert learned.keys() == {("user", user) for user, _ in taken}
    assert_in_unit_ball(learned)
    before, after = (
        brute_force.loss(taken, split_state_by_side(model)[0], items)
        for model in (brute_force.initial_state(taken, Settings()), learned)
    )
    assert after <= 0.9 * before


def test_a_restarted_run_equals_an_unbroken_one(rows_of, data_dir):
    batches = [
        read_rows(data_dir, name) for name in ("batch_samples", "batch_candidates")
    ]
    expected = brute_force.fit_logged(read_state(data_dir), *batches, Settings())
    assert_same_state(
        state_from_coordinates(rows_of("resume_training")), expected, 1e-10
    )


def test_online_training_uses_every_row_and_raises_the_score(rows_of, score_of, log):
    rows = rows_of("stream_online_training")
    counts = Counter(
        key for user, item in log for key in (("user", user), ("item", item))
    )
    assert {(row["side"], row["id"]): row["n_rows"] for row in rows} == counts
    state = state_from_coordinates(rows)
    assert_in_unit_ball(state)
    assert score_of(state) >= 1.2 * score_of(brute_force.initial_state(log, Settings()))


def test_every_repeat_learns_from_a_split_of_its_own(rows_of, log):
    rows = rows_of("repeated_holdout")
    n_rows = len(brute_force.filter_by_support(log))
    assert sorted(row["repeat_no"] for row in rows) == [0, 1, 2]
    assert len({row["final_score"] for row in rows}) == 3
    for row in rows:
        assert row["n_rows"] == n_rows
        assert abs(row["n_train"] - 0.8 * n_rows) <= 5 * (0.16 * n_rows) ** 0.5
        assert row["final_score"] >= 1.05 * row["start_score"]


def test_sweep_trains_the_valid_settings_and_marks_the_best(rows_of):
    rows = {row["config_id"]: row for row in rows_of("config_sweep")}
    valid = [row for row in rows.values() if row["is_valid"]]
    assert sorted(row["config_id"] for row in valid) == [102, 103, 106]
    assert list(rows[103].values())[2:8] == [0.25, 30, 0.5, 6, 0.06, 0.1]
    assert list(rows[107].values()) == [107, False, *[None] * 8, False]
    assert all(row["final_score"] > row["start_score"] for row in valid)
    best = max(valid, key=lambda row: row["final_score"])
    assert [row for row in rows.values() if row["is_best"]] == [best]


def test_experiment_learns_from_the_prepared_split(rows_of):
    (result,), pairs = rows_of("run_experiment"), rows_of("prepare_training_data")
    assert (
        result["rows_after"]
        == sum(pair["n_rows"] for pair in pairs)
        < result["rows_before"]
    )
    assert result["n_train"] == sum(pair["n_train"] for pair in pairs)
    assert result["n_bad"] > 0 and result["start_loss"] > 0
    assert 1 >= result["final_score"] >= 1.05 * result["start_score"]


def test_without_rows_there_is_no_model_and_no_score(spark, empty_dir):
    rows_of = run_all(spark, empty_dir)
    reports = {
        "run_experiment": [(0, 0, 0, 0, 0, 0, None, None, None)],
        "repeated_holdout": [(n, 0, 0, None, None) for n in range(3)],
        "training_history": [(n, 0, None, 0, None) for n in range(3)],
        "recover_text_run": [(n, 0, 0, 0, 0, None, 0, None) for n in range(3)],
        "config_sweep": [(1, True, 1.0, 20, 1.0, 10, 0.05, 0.05, None, None, True)],
    }
    for job in JOBS:
        rows = [tuple(row.values()) for row in rows_of(job.__name__)]
        assert rows == reports.get(job.__name__, []), job.__name__
