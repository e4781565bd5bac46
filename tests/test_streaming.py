"""Tests that streaming jobs process rows exactly once across micro-batches, crashes and restarts."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from metricrank import Settings
from metricrank.runtime import create_small_df
from metricrank.sources.tables import read_table
from metricrank.sources.versions import VersionedFolder
from metricrank.streaming import online
from metricrank.streaming.ingest import UsageIngest, read_landing_stream
from metricrank.streaming.monitoring import SupportCounts
from metricrank.streaming.online import OnlineTraining
from metricrank.streaming.replay import split_by_hash, split_by_time, replay
from metricrank.streaming.updates import LatestVectors
from tests import brute_force
from tests.helpers import assert_same_state, read_pairs, sorted_rows, collect_state

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ARRIVALS_SCHEMA = "user_id BIGINT, item_id BIGINT, arrived_at TIMESTAMP"
SETTINGS = Settings(
    rank=3, n_candidates=4, drop_rate=0.2, max_sq_norm=0.02, checkpoint_interval=2
)
DAYS = (-1, 0, 1, 5)


def test_ingest_processes_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files. The second duplicates a line from the first, and the third is empty.
    for name, text in (
        ("a.txt", "t|1|2\nbroken\n"),
        ("b.txt", "t|1|2\nt|3|4\n"),
        ("c.txt", ""),
    ):
        (landing_dir / name).write_text(text)
        job = UsageIngest(spark, f"{tmp_path}/job")
        job.start(read_landing_stream(spark, str(landing_dir))).awaitTermination()
    assert sorted_rows(job.result()) == [(1, 2), (1, 2), (3, 4)]
    assert sorted_rows(job.quarantine().drop("file_name")) == [("broken", "short")]


def test_batch_merged_before_crash_is_counted_once(spark, folder):
    class CrashingSupportCounts(SupportCounts):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("crashed")

    df = create_small_df(
        spark,
        [(1, 2, EPOCH + timedelta(hours=n // 2)) for n in range(4)],
        ARRIVALS_SCHEMA,
    )
    with pytest.raises(StreamingQueryException, match="crashed"):
        replay(
            [df],
            f"{folder}/landing",
            CrashingSupportCounts(spark, folder, min_support=5),
        )
    job = replay([df], f"{folder}/landing", SupportCounts(spark, folder, min_support=5))
    result_df = job.result().selectExpr("side", "id", "n_rows", "hour(qualified_at)")
    assert sorted_rows(result_df) == [("item", 2, 8, 1), ("user", 1, 8, 1)]


def test_many_small_batches_match_single_batch(spark, odd_dir, folder):
    updates_df = read_table(spark, odd_dir, "factor_updates")
    single_batch_job, multi_batch_job = (
        LatestVectors(spark, f"{folder}/{name}", 10) for name in ("whole", "cut")
    )
    single_batch_job.process(updates_df, 0)
    for batch_id, batch_df in enumerate(split_by_hash(updates_df, "update_id", 10)):
        multi_batch_job.process(batch_df, batch_id)
    assert sorted_rows(multi_batch_job.result()) == sorted_rows(
        single_batch_job.result()
    )
    rejected_dfs = [
        job.quarantine().select("update_id", "verdict")
        for job in (single_batch_job, multi_batch_job)
    ]
    assert sorted_rows(rejected_dfs[0]) == sorted_rows(rejected_dfs[1]) != []


@pytest.fixture(scope="module")
def daily(odd_dir):
    pairs = read_pairs(odd_dir, "usage_log")
    return {day: pairs[n :: len(DAYS)] for n, day in enumerate(DAYS)}


def make_arrivals_df(spark, pairs_by_day):
    rows = [
        (*pair, EPOCH + timedelta(days=day, hours=n % 24))
        for day, pairs in pairs_by_day.items()
        for n, pair in enumerate([*pairs, (None, 1)])
    ]
    return create_small_df(spark, rows, ARRIVALS_SCHEMA)


def assert_trained_on(job, pairs_by_day):
    assert_same_state(
        collect_state(job.result()), brute_force.fit_daily(pairs_by_day, SETTINGS), 1e-6
    )
    ids = (
        key
        for pairs in pairs_by_day.values()
        for u, i in pairs
        for key in (("user", u), ("item", i))
    )
    assert {
        (row.side, row.id): row.n_rows for row in job.result().collect()
    } == Counter(ids)


def test_online_training_matches_reference_when_dates_span_batches(
    session, daily, folder
):
    batches = split_by_time(make_arrivals_df(session, daily), "arrived_at", 3)
    replay(batches, f"{folder}/landing", OnlineTraining(session, folder, SETTINGS))
    job = OnlineTraining(session, folder, SETTINGS)
    job.flush()
    assert_trained_on(job, daily)


def test_online_training_skips_committed_dates_after_crash(
    spark, daily, folder, monkeypatch
):
    attempted_steps = []
    original_drawn_terms = online.drawn_terms

    def crash_on_third_date(*args, step):
        attempted_steps.append(step)
        if len(attempted_steps) == 3:
            raise RuntimeError("crashed")
        return original_drawn_terms(*args, step=step)

    monkeypatch.setattr(online, "drawn_terms", crash_on_third_date)
    with pytest.raises(RuntimeError, match="crashed"):
        OnlineTraining(spark, folder, SETTINGS).process(
            make_arrivals_df(spark, daily), 0
        )
    job = OnlineTraining(spark, folder, SETTINGS)
    job.process(make_arrivals_df(spark, daily), 0)
    job.flush()
    assert attempted_steps == [-1, 0, 1, 1, 5]
    assert_trained_on(job, daily)


def test_large_model_does_not_increase_commit_frequency(cramped, daily, folder):
    job = OnlineTraining(cramped, folder, SETTINGS)
    job.process(make_arrivals_df(cramped, {day: daily[day] for day in (-1, 0, 1)}), 0)
    assert (
        VersionedFolder(cramped, f"{folder}/model")
        .current()
        .name.startswith("v00000000")
    )
    assert_trained_on(job, {day: daily[day] for day in (-1, 0)})


def test_late_row_is_assigned_to_next_date(spark, folder):
    job = OnlineTraining(spark, folder, SETTINGS)
    job.process(make_arrivals_df(spark, {0: [(1, 1), (2, 2)], 1: [(1, 2)]}), 0)
    job.process(make_arrivals_df(spark, {0: [(3, 3)]}), 1)
    job.flush()
    assert_trained_on(job, {0: [(1, 1), (2, 2)], 1: [(1, 2), (3, 3)]})
