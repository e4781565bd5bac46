"""A run with many users materializes its evaluation data once and reports the same metrics."""

from dataclasses import replace

import pytest

from metricrank.evaluation.ranks import heldout_ranks, training_ranks
from metricrank.operators.splits import count_split_pairs
from metricrank.sources.versions import VersionedFolder
from metricrank.training import history
from tests.helpers import make_pairs_df, find_shuffled_scans
from tests.test_large_training import PAIRS, SETTINGS, make_session

# Some of these pairs are also in the training set, and some users and items have no embedding.
HELD_OUT = [(user, user * n % 33) for user in range(-5, 90) for n in (1, 2, 2, 5)]


def run_with_history(session, folder, stop_after=None):
    train_df = make_pairs_df(session, PAIRS[:200])
    settings = replace(SETTINGS, batches_per_epoch=1)
    entries_df = count_split_pairs(train_df, make_pairs_df(session, HELD_OUT))
    return history.fit_with_history(
        train_df, entries_df, settings, folder, stop_after=stop_after
    )


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    return run_with_history(spark, str(tmp_path_factory.mktemp("small")))[1]


def test_epoch_evaluation_does_not_shuffle_pairs_or_embeddings(spark, expected, folder):
    session = make_session(spark, 50)
    factors, epochs = run_with_history(session, folder)
    assert epochs == expected and epochs[0].n_users > 50
    eval_data = VersionedFolder(session, f"{folder}/measured").current()
    assert not find_shuffled_scans(
        training_ranks(eval_data.read("pair_counts"), factors)
    )
    assert not find_shuffled_scans(heldout_ranks(eval_data.read("validation"), factors))


def test_resumes_from_stored_eval_data_when_items_exceed_broadcast_limit(
    spark, expected, folder
):
    run_with_history(make_session(spark, 50), folder, stop_after=0)
    assert (
        VersionedFolder(spark, f"{folder}/measured")
        .current()
        .read("pair_counts")
        .count()
        == 100
    )
    assert history.resume_with_history(make_session(spark, 20), folder)[1] == expected
