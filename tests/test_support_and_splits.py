"""Tests for the support filter, holdout split and evaluation sets, using hand-computed cases."""

import pytest

from metricrank.operators import splits, support
from metricrank.operators.interactions import select_interactions
from metricrank.sources.tables import read_table
from tests.helpers import make_pairs_df, sorted_rows

ROWS = [(1, 10), (1, 11), (2, 10), (3, 12), (3, 12)]
TRAIN = [(1, 10), (1, 10), (1, 14), (2, 11), (2, 13), (3, 12)]
VALID = [(1, 11), (1, 10), (2, 10), (2, 12), (2, 12), (3, 12), (4, 10), (2, 99)]


def test_min_support_filter_is_single_pass_and_counts_duplicates(spark):
    df = make_pairs_df(spark, ROWS)
    assert sorted_rows(support.filter_min_support(df, 2, 2)) == [
        (1, 10),
        (3, 12),
        (3, 12),
    ]
    assert sorted_rows(support.support_report(df, 2, 2)) == [(2, 2, 5, 3)]


@pytest.mark.parametrize(("threshold", "n_kept"), [(10, 59_935), (25, 49_439)])
def test_min_support_filter_on_purchases(spark, data_dir, threshold, n_kept):
    orders_df, line_items_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("orders", "lineitem")
    )
    purchases_df = orders_df.join(
        line_items_df, orders_df.o_orderkey == line_items_df.l_orderkey
    ).selectExpr("o_custkey AS user_id", "l_partkey AS item_id")
    assert (
        support.filter_min_support(purchases_df, threshold, threshold).count() == n_kept
    )


def test_support_core_cascades_removals_until_convergence(session):
    chain_pairs = [(user, item) for user in range(6) for item in (user, user + 1)]
    core_pairs = [(50, 6), (50, 6)]
    core_df = support.support_core(
        make_pairs_df(session, chain_pairs + core_pairs), 2, 2
    )
    assert sorted_rows(core_df) == [(50, 6, 2)]


def test_active_users_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    active_users_df = support.active_users(
        select_interactions(read_table(spark, odd_dir, "usage_log"))
    )
    plan = active_users_df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan


def test_split_depends_on_seed_and_repeat_but_not_on_row_order(spark):
    pairs = [(n % 7, n % 5) for n in range(300)]
    baseline = sorted_rows(splits.holdout_split(make_pairs_df(spark, pairs), seed=1))
    shuffled_df = make_pairs_df(spark, pairs[::-1]).repartition(5)
    assert sorted_rows(splits.holdout_split(shuffled_df, seed=1)) == baseline
    assert sorted_rows(splits.holdout_split(shuffled_df, seed=-1)) != baseline
    assert sorted_rows(splits.holdout_split(shuffled_df, seed=1, repeat=1)) != baseline


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="train_fraction"):
        splits.holdout_split(make_pairs_df(spark, ROWS), seed=1, train_fraction=80)


def test_eval_sets_hold_out_unseen_pairs_of_known_users_and_items(session):
    train_df = make_pairs_df(session, TRAIN)
    validation_df = make_pairs_df(session, VALID)
    eval_sets_df = splits.eval_sets(train_df, validation_df)
    assert sorted_rows(eval_sets_df) == [
        (1, [10, 10, 14], [11]),
        (2, [11, 13], [10, 12, 12]),
    ]
    entries_df = splits.eval_entries(train_df, validation_df)
    assert sorted_rows(entries_df) == sorted_rows(
        splits.explode_eval_sets(eval_sets_df)
    )
