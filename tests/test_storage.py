"""Tests that tables are replaced atomically and that an interrupted write loses no data."""

import os
import shutil
from collections import defaultdict
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from metricrank import Settings
from metricrank.runtime import run_folder, get_checkpoint_dir, create_small_df
from metricrank.sources import snapshots
from metricrank.sources.merged import MergedTable
from metricrank.sources.tables import SCHEMAS, read_table
from metricrank.sources.usage_counts import UsageCounts
from metricrank.sources.versions import Version, publish, read_published
from tests.helpers import make_factors, make_pairs_df, find_shuffled_scans, sorted_rows
from tests.test_observed_sizes import recorded_jobs


def fail_on_read(df):
    """Return a DataFrame with the same schema that fails any job that reads a row."""
    return df.repartition(1).filter("assert_true(user_id = -12345, 'stopped') IS NULL")


def test_snapshot_replaces_previous_snapshot(spark, folder):
    snapshots.snapshot_interactions(make_pairs_df(spark, [(9, 9)]), folder)
    stored_df = snapshots.snapshot_interactions(
        make_pairs_df(spark, [(1, 2), (1, 2)]), folder
    )
    assert (
        sorted_rows(stored_df)
        == sorted_rows(read_published(spark, folder))
        == [(1, 2), (1, 2)]
    )


def test_table_can_be_overwritten_by_query_that_reads_it(spark, folder):
    stored_df = publish(make_pairs_df(spark, [(1, 2)]), folder)
    assert sorted_rows(publish(stored_df.union(stored_df), folder)) == [(1, 2), (1, 2)]


def test_failed_write_keeps_previous_version_current(spark, folder):
    publish(make_pairs_df(spark, [(1, 2)]), folder)
    with pytest.raises(PySparkException, match="stopped"):
        publish(fail_on_read(make_pairs_df(spark, [(3, 4)])), folder)
    assert sorted_rows(read_published(spark, folder)) == [(1, 2)]


def test_overwrite_leaves_only_new_rows_on_disk(spark, folder):
    for n in (1, 2, 3):
        snapshots.snapshot_interactions(make_pairs_df(spark, [(n, n)]), folder)
    assert sorted_rows(spark.read.parquet(folder, recursiveFileLookup=True)) == [(3, 3)]


def test_cleanup_deletes_only_versions_written_by_current_run(spark, tmp_path):
    publish(make_pairs_df(spark, [(1, 1)]), f"{tmp_path}/elsewhere")
    target_dir = shutil.copytree(
        tmp_path / "elsewhere", tmp_path / "left_by_another_run"
    )
    (target_dir / "notes.txt").write_text("not the library's")
    previous_run_df = read_published(spark, str(target_dir))
    for n in (2, 3, 4):
        publish(make_pairs_df(spark, [(n, n)]), str(target_dir))
    remaining = sorted(name[:9] for name in os.listdir(target_dir))
    assert remaining == ["notes.txt", "v00000000", "v00000003"]
    assert sorted_rows(previous_run_df) == [(1, 1)]


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{folder}/none")


def test_model_round_trips_losslessly_and_replaces_previous_model(spark, folder):
    snapshots.save_model(make_factors(spark, {9: [1, 2, 3]}, {9: [1, 2, 3]}), folder)
    model = make_factors(spark, {1: [5e-324, 1 / 3]}, {1: [-1e308, 0.1]}, sums=1e-9)
    snapshots.save_model(model, folder, Settings(rank=2))
    loaded_model, settings = snapshots.load_model(spark, folder)
    assert (loaded_model.rank, settings) == (2, Settings(rank=2))
    assert sorted_rows(loaded_model.stacked()) == sorted_rows(model.stacked())
    assert len(os.listdir(folder)) == 1


def test_user_factor_upsert_is_idempotent(spark, odd_dir, folder):
    target_dir = f"{folder}/users"
    quarantine_dir = f"{folder}/quarantine"
    publish(read_table(spark, odd_dir, "user_factors"), target_dir)
    updates_df = read_table(spark, odd_dir, "factor_updates")
    upsert_results = (
        snapshots.upsert_user_factors(updates_df, target_dir, quarantine_dir, 10)
        for _ in range(2)
    )
    first_rows, second_rows = (
        sorted_rows(merged_df.drop("outcome")) for merged_df in upsert_results
    )
    assert first_rows == second_rows
    reject_reasons = {
        row.verdict for row in read_published(spark, quarantine_dir).collect()
    }
    assert reject_reasons == {
        "no_user",
        "no_vector",
        "wrong_length",
        "not_finite",
        "bad_sum",
    }


def test_batches_merge_exactly_once_across_retries_and_failures(spark, folder):
    def make_batch(day):
        used_at = datetime(2024, 3, day, tzinfo=timezone.utc)
        return create_small_df(
            spark, [(1, 2, used_at), (1, 2, None)], SCHEMAS["usage_holdout"]
        )

    assert UsageCounts(spark, folder).merge("day 9", make_batch(9))
    with pytest.raises(PySparkException, match="stopped"):
        UsageCounts(spark, folder).merge("day 8", fail_on_read(make_batch(8)))
    restarted_counts = UsageCounts(spark, folder)
    days = (9, 8, 7, 8, 6, 5, 4)
    was_merged = [restarted_counts.merge(f"day {day}", make_batch(day)) for day in days]
    assert was_merged == [False, True, True, False, True, True, True]
    summary_df = restarted_counts.read().selectExpr(
        "n_rows", "day(first_used)", "day(last_used)", "n_loads"
    )
    assert sorted_rows(summary_df) == [(12, 4, 9, 6)]


def test_merge_stores_one_row_per_key_and_rewrites_only_affected_buckets(spark, folder):
    def sum_by_user(df):
        return df.groupBy("user_id").sum("item_id").toDF("user_id", "item_id")

    table = MergedTable(
        spark, folder, "user_id BIGINT, item_id BIGINT", ["user_id"], sum_by_user, 16
    )
    table.merge(make_pairs_df(spark, [(user, 1) for user in range(200)]))
    old_files = set(table.read().inputFiles())
    for _ in range(3):
        table.merge(make_pairs_df(spark, [(7, 10)]))
    new_files = set(table.read().inputFiles())
    assert (len(old_files), len(old_files - new_files), len(new_files - old_files)) == (
        16,
        1,
        1,
    )
    stored_rows = sorted_rows(spark.read.parquet(*new_files))
    assert stored_rows == [(user, 31 if user == 7 else 1) for user in range(200)]
    assert len(os.listdir(folder)) == 3


def test_small_batches_avoid_rewriting_or_shuffling_large_table(
    spark, folder, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    def spy_write(version, table, df, buckets):
        repartitioned_df = df.repartition(buckets.count, *buckets.keys)
        shuffled_scans.extend(find_shuffled_scans(repartitioned_df))
        stored_df = original_write(version, table, df, buckets=buckets)
        written_counts.append(stored_df.count())
        return stored_df

    shuffled_scans = []
    written_counts = []
    original_write = Version.write
    monkeypatch.setattr(Version, "write", spy_write)
    table = MergedTable(spark, folder, "id BIGINT, n BIGINT", ["id"], sum_by_id)
    for id_range in ((0, 200_000), (0, 100), (50, 150)):
        table.merge(spark.range(*id_range).selectExpr("id", "1L AS n"))
    totals_df = table.read().groupBy("n").count()
    assert sorted_rows(totals_df) == [(1, 199_850), (2, 100), (3, 50)]
    assert find_shuffled_scans(table.read()) == []

    table.merge(spark.range(195_000, 205_000).selectExpr("id", "1L AS n"))
    stored_df = spark.read.parquet(*table.read().inputFiles())
    assert sorted_rows(stored_df.groupBy("n").count()) == [
        (1, 199_850),
        (2, 5100),
        (3, 50),
    ]
    assert written_counts == [200_000, 100, 150, 205_000]
    assert shuffled_scans == ["Scan ExistingRDD"] * 4


def test_merge_does_not_rescan_batch_to_measure_size(spark, folder):
    table = MergedTable(spark, folder, "id BIGINT", ["id"], lambda df: df.distinct())
    batch_df = spark.range(100).selectExpr("nullif(id % 50, 0) AS id")
    with recorded_jobs(spark) as jobs:
        table.merge(batch_df)
    # One job materializes the batch, one shuffles it into buckets and one writes them.
    assert len(jobs) == 3
    table.merge(batch_df.filter("id IS NULL"))
    table.merge(batch_df.filter("id < 0"))
    stored_df = spark.read.parquet(*table.read().inputFiles())
    assert sorted_rows(stored_df) == [(key,) for key in (*range(1, 50), None)]


def test_usage_merges_have_bounded_write_amplification(spark, folder):
    counts = UsageCounts(spark, folder)
    files = set()
    n_written = 0
    n_pairs = 0
    for week in range(8):
        # Batch sizes decrease, so no single batch is larger than one already stored.
        users_df = spark.range(n_pairs, n_pairs := n_pairs + 1000 - week)
        batch_df = users_df.selectExpr(
            "id AS user_id", "1 AS item_id", "timestamp(NULL) AS used_at"
        )
        counts.merge(f"week {week}", batch_df)
        previous_files = files
        files = set(counts.read().inputFiles())
        n_written += spark.read.parquet(*(files - previous_files)).count()
        assert counts.read().count() == n_pairs
        assert len(set(map(os.path.dirname, files))) <= 3
    assert n_written < 2.5 * n_pairs


def test_usage_counts_are_current_after_each_batch_with_or_without_compaction(
    spark, folder
):
    batches = [
        [(user, 1, 50) for user in range(60)],
        [(user, 1, 70) for user in range(20)] * 2
        + [(None, 1, 1), (1, None, 1), (1, 2, None)],
        [],
        [(user, 1, 10) for user in range(10, 20)] + [(1, 2, None)],
        [(None, None, None)],
        [(user, 1, None) for user in range(100)] + [(1, 2, 30)],
    ]
    events_by_pair = defaultdict(list)
    for week, rows in enumerate(batches):
        batch_df = create_small_df(
            spark, rows, "user_id BIGINT, item_id BIGINT, second BIGINT"
        )
        batch_df = batch_df.selectExpr("*", "timestamp_seconds(second) AS used_at")
        restarted_counts = UsageCounts(spark, folder)
        assert [restarted_counts.merge(f"week {week}", batch_df) for _ in range(2)] == [
            True,
            False,
        ]
        for user, item, second in rows:
            if None not in (user, item):
                events_by_pair[user, item].append((week, second))
        expected = []
        for pair, events in sorted(events_by_pair.items()):
            times = [second for _, second in events if second is not None] or [None]
            expected.append(
                (*pair, len(events), min(times), max(times), len(dict(events)))
            )
        stored_df = restarted_counts.read().selectExpr(
            "user_id",
            "item_id",
            "n_rows",
            "bigint(first_used)",
            "bigint(last_used)",
            "n_loads",
        )
        assert sorted_rows(stored_df) == expected


def stub_cluster_session(conf):
    """Return a minimal stub of a cluster session for resolving the checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_run_folders_are_unique_and_under_checkpoint_dir():
    session = stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = run_folder(session, "job")
    second = run_folder(session, "job")
    assert first != second and first.startswith("hdfs:///shared/metricrank/job-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_cluster_session({}))
