"""Large-model training writes only per-step deltas and fetches each vector once per block."""

import glob
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from metricrank import Settings
from metricrank.operators.sampling import pack_samples
from metricrank.operators.skew import estimate_row_bytes
from metricrank.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from metricrank.training import pages, refresh, step, trainer
from metricrank.training.checkpoints import CheckpointStore
from metricrank.training.kernel import needed_items
from tests.helpers import (
    assert_same_state,
    make_factors,
    make_pairs_df,
    find_shuffled_scans,
    sorted_rows,
    collect_state,
)
from tests.test_skew import get_executed_plan

# Initial vectors exceed max_sq_norm, so users are clipped whether or not they are sampled.
SETTINGS = Settings(
    rank=3,
    n_candidates=4,
    max_sq_norm=0.01,
    epochs=1,
    batches_per_epoch=4,
    n_strata=2,
    samples_per_stratum=20,
    checkpoint_interval=9,
)
PAIRS = [(user, user * n % 30) for user in range(2000) for n in (1, 7)]


def make_session(spark, max_broadcast_vectors):
    session = spark.newSession()
    session.conf.set(
        BROADCAST_BYTES_KEY,
        str(max_broadcast_vectors * estimate_row_bytes(SETTINGS.rank + 1)),
    )
    return session


def test_steps_between_checkpoints_write_deltas_and_resume_bit_identically(
    spark, folder
):
    uninterrupted = trainer.fit(
        make_pairs_df(spark, PAIRS), SETTINGS, f"{folder}/whole"
    )
    session = make_session(spark, 50)
    stopped = trainer.fit(make_pairs_df(session, PAIRS), SETTINGS, folder, stop_after=3)

    delta_paths = sorted(glob.glob(f"{folder}/between_checkpoints/*/rows"))
    first_delta, second_delta = (
        collect_state(spark.read.parquet(path)) for path in delta_paths
    )
    checkpoint = collect_state(CheckpointStore(session, folder).latest().state)
    assert (
        0 < len(first_delta) < len(checkpoint) / 4
        and 0 < len(second_delta) < len(checkpoint) / 20
    )
    assert first_delta.keys() & second_delta.keys()
    assert_same_state(
        collect_state(stopped.stacked()), checkpoint | first_delta | second_delta
    )
    terms_df = session.range(9).selectExpr(
        "'user' AS side", "id", "array(1D, 1D, 1D) AS gradient"
    )
    next_delta_df = step.apply_terms(
        stopped.stacked(), terms_df, SETTINGS, only_changed=True
    )
    assert set(find_shuffled_scans(next_delta_df)) == {"Range"}

    resumed = trainer.resume_fit(session, folder)
    assert_same_state(
        collect_state(resumed.stacked()), collect_state(uninterrupted.stacked())
    )
    assert not glob.glob(f"{folder}/between_checkpoints/*")


def make_skewed_batch(spark):
    """Build a batch of 3,000 samples, half of which are duplicates of one pair."""
    pair_exprs = [
        "IF(id % 2 = 0, 1L, id % 40) AS user_id",
        "IF(id % 2 = 0, 0L, id % 90 * 5) AS item_id",
    ]
    return pack_samples(spark.range(3000).selectExpr("0 AS step", *pair_exprs), 3000)


def model(spark):
    rng = np.random.default_rng(0)
    users = dict(enumerate(rng.normal(size=(40, 3))))
    items = dict(zip(range(-500, 1000, 5), rng.normal(size=(300, 3))))
    return replace(make_factors(spark, users, items), n_users=40, n_items=300)


def test_block_fetch_and_broadcast_catalog_give_same_gradients(spark):
    def group_gradient_terms(session):
        factors = model(session)
        batch_df = make_skewed_batch(session).repartition(3)
        terms_df = step.drawn_terms(
            batch_df, factors, step.CandidatePool(factors), SETTINGS, 0
        )
        return terms_df.selectExpr("side", "id", "posexplode(gradient)").groupBy(
            "side", "id", "pos"
        )

    block_session = make_session(spark, 20)
    block_session.conf.set(GROUP_ROWS_KEY, "250")
    broadcast_df, fetched_df = (
        group_gradient_terms(session).sum("col") for session in (spark, block_session)
    )
    assert sorted_rows(fetched_df) == sorted_rows(broadcast_df)


@pytest.mark.parametrize("n_blocks", [1, 3])
def test_block_fetches_each_required_vector_once(spark, n_blocks):
    items_df = model(spark).items
    batch_df = make_skewed_batch(spark).selectExpr("*", "user_id AS draw_key")
    batch_df = batch_df.selectExpr("*", f"int(item_id % {n_blocks}) AS block")
    get_required_items = partial(needed_items, n_items=300, settings=SETTINGS)
    responses = (
        pages.ItemPages(items_df, 3)
        .fetch(batch_df, get_required_items, items_df)
        .collect()
    )
    vectors = dict(items_df.select("item_id", "features").collect())
    ids = np.arange(-500, 1000, 5)
    for block in range(n_blocks):
        payload = b"".join(
            response.entries for response in responses if response.block == block
        )
        entries = np.frombuffer(payload, pages._entry_dtype(3))
        positions, positive_ids = get_required_items(
            batch_df.filter(f"block = {block}").toArrow().to_batches()
        )
        assert sorted(entries["id"]) == sorted({*ids[positions], *positive_ids})
        assert entries["features"].tolist() == [
            vectors[key] for key in ids[entries["position"]]
        ]


ONE_STEP_SETTINGS = replace(SETTINGS, batches_per_epoch=1)


@pytest.fixture
def step_plans(monkeypatch):
    """Record the executed plan of every training step."""
    plans = []

    def spy_apply_terms(*args):
        updated_df = step.apply_terms(*args)
        plans.append(get_executed_plan(updated_df))
        return updated_df

    monkeypatch.setattr(trainer, "apply_terms", spy_apply_terms)
    return plans


def test_state_that_fits_a_one_off_broadcast_is_not_broadcast_per_step(
    spark, folder, step_plans
):
    small, large = (
        trainer.fit(make_pairs_df(session, PAIRS), ONE_STEP_SETTINGS, f"{folder}/{n}")
        for n, session in enumerate((spark, make_session(spark, 5000)))
    )
    assert ["Broadcast" in plan for plan in step_plans] == [True, False]
    assert_same_state(collect_state(large.stacked()), collect_state(small.stacked()))


def test_gradients_are_not_broadcast_when_batch_samples_every_user(
    spark, folder, step_plans
):
    settings = replace(ONE_STEP_SETTINGS, samples_per_stratum=10_000)
    trainer.fit(make_pairs_df(make_session(spark, 5000), PAIRS), settings, folder)
    assert ["Broadcast" in plan for plan in step_plans] == [False]


def test_lower_rank_does_not_trigger_broadcast_of_many_users(spark, folder, step_plans):
    trainer.fit(
        make_pairs_df(make_session(spark, 1500), PAIRS),
        replace(ONE_STEP_SETTINGS, rank=1),
        folder,
    )
    assert ["Broadcast" in plan for plan in step_plans] == [False]


def test_fold_in_of_many_users_does_not_broadcast(spark, folder, step_plans):
    session = make_session(spark, 5000)
    base_model = make_factors(
        session, {0: np.ones(3)}, {n: np.full(3, n / 99) for n in range(30)}
    )
    users_df = refresh.fold_in_users(
        make_pairs_df(session, PAIRS), base_model, ONE_STEP_SETTINGS, folder
    )
    assert ["Broadcast" in plan for plan in step_plans] == [False]
    assert users_df.count() == 1999


DENSE_SETTINGS = replace(SETTINGS, batches_per_epoch=3, samples_per_stratum=None)


def test_dense_steps_write_full_state_instead_of_deltas(spark, folder):
    stopped = trainer.fit(
        make_pairs_df(make_session(spark, 50), PAIRS),
        DENSE_SETTINGS,
        folder,
        stop_after=2,
    )
    small = trainer.fit(
        make_pairs_df(spark, PAIRS), DENSE_SETTINGS, f"{folder}/small", stop_after=2
    )
    assert "Join" not in get_executed_plan(stopped.stacked())
    assert_same_state(collect_state(stopped.stacked()), collect_state(small.stacked()))


def test_intermediate_state_is_deleted_when_training_completes(spark, folder):
    session = make_session(spark, 50)
    trainer.fit(make_pairs_df(session, PAIRS), DENSE_SETTINGS, folder, stop_after=2)
    assert len(glob.glob(f"{folder}/held_state/*")) == 1
    assert trainer.resume_fit(session, folder).users.count() == 2000
    assert not glob.glob(f"{folder}/held_state/*")
