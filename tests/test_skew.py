"""Tests that skew handling spreads hot keys across tasks without changing the results."""

import random
from collections import Counter
from contextlib import contextmanager

import pytest

from metricrank.operators.numbering import (
    top_k_per_group,
    add_global_index,
    add_group_index,
    add_group_index_with_duplicates,
)
from metricrank.operators.skew import (
    HotKeys,
    lookup_join,
    measure_table_bytes,
    repeat_rows,
    salted_join,
)
from metricrank.operators.splits import eval_entries
from metricrank.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, create_small_df
from tests.helpers import sorted_rows


def make_skewed_df(spark):
    """Return 3,000 rows, of which a third are identical and up to a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 400 END AS key"
    return spark.range(3000, numPartitions=8).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS payload"
    )


def make_names_df(spark):
    return spark.range(0, 300).selectExpr("int(id) AS key", "concat('n', id) AS name")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def small_tasks_kept_apart(spark):
    """Temporarily disable AQE partition coalescing, which would merge the small test partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_rows(df):
    """Return the row count of the largest partition."""
    with small_tasks_kept_apart(df.sparkSession):
        return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(cramped, how):
    skewed_df = make_skewed_df(cramped)
    lookup_df = make_names_df(cramped)
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert sorted_rows(salted_df) == sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(cramped):
    skewed_df = make_skewed_df(cramped)
    lookup_df = make_names_df(cramped)
    assert max_partition_rows(skewed_df.join(lookup_df, "key")) >= 1000
    assert max_partition_rows(salted_join(skewed_df, lookup_df, ["key"])) < 700


def test_uniform_keys_are_not_salted(cramped):
    assert HotKeys.of(make_names_df(cramped), ["key"]) is None


def test_lookup_join_broadcasts_only_below_size_limit(cramped):
    skewed_df = make_skewed_df(cramped)
    lookup_df = make_names_df(cramped)
    assert "BroadcastHashJoin [key" in get_executed_plan(
        lookup_join(skewed_df, lookup_df.filter("key < 9"), ["key"])
    )
    assert "BroadcastHashJoin [key" not in get_executed_plan(
        lookup_join(skewed_df, lookup_df, ["key"])
    )


@pytest.mark.parametrize("limit", ["1500", "1000000"])
def test_thousands_of_hot_keys_are_all_salted(spark, limit):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "20")
    session.conf.set(BROADCAST_BYTES_KEY, limit)
    df = session.range(2000 * 48, numPartitions=8).selectExpr("id % 2000 AS key")
    marked_df = HotKeys.of(df, ["key"]).mark(df)
    assert sorted_rows(marked_df.groupBy("_n_salts").count()) == [(3, 2000 * 48)]
    joined_df = salted_join(
        df, session.range(2000).selectExpr("id AS key", "-id AS name"), ["key"]
    )
    assert tuple(joined_df.selectExpr("count(*)", "max(abs(key + name))").first()) == (
        2000 * 48,
        0,
    )


def test_hot_keys_and_large_tables_are_detected_despite_compression(spark, folder):
    spark.range(700_000).selectExpr(
        "7L AS key", "repeat('x', 300) AS name"
    ).write.parquet(f"{folder}/table")
    lookup_df = spark.read.parquet(f"{folder}/table")
    assert HotKeys.of(lookup_df, ["key"]).size == 1
    df = spark.range(10).selectExpr("id AS key")
    assert "BroadcastExchange" not in get_executed_plan(
        lookup_join(df, lookup_df, ["key"], "left")
    )


def test_measured_size_accounts_for_array_length(spark):
    df = spark.range(10).selectExpr("id", "array_repeat(1D, 1000) AS features")
    assert measure_table_bytes(df) > 80_000
    assert measure_table_bytes(df.limit(0)) == 0


def test_repeat_rows_spreads_large_count_across_partitions(cramped):
    counts_df = create_small_df(
        cramped, [(1, 1), (2, 100), (3, 5001)], "key INT, n BIGINT"
    )
    repeated_df = repeat_rows(counts_df, "n")
    expected = [
        (key, n + 1) for key, total in sorted_rows(counts_df) for n in range(total)
    ]
    assert sorted_rows(repeated_df) == expected
    assert max_partition_rows(repeated_df) < 1500


@pytest.mark.parametrize("by", [["key"], []])
def test_row_index_matches_running_count(session, by):
    rng = random.Random(1)
    keys = [None, 1, 1, 2, 2, 2, 2, *range(10, 14)]
    rows = [(rng.choice(keys), rng.choice([None, 0.5, 1.5]), n) for n in range(1100)]
    counts, expected = Counter(), {}
    for key, _, n in sorted(rows, key=lambda row: (row[1] or 9, row[2])):
        expected[n] = counts[key if by else 0]
        counts[key if by else 0] += 1
    df = create_small_df(session, rows, "key INT, score DOUBLE, n INT")
    if by:
        indexed_df = add_group_index(df, "position", by, ["score", "n"])
    else:
        indexed_df, total = add_global_index(df, "position", ["score", "n"])
        assert total == len(rows)
    assert sorted_rows(indexed_df.select("n", "position")) == sorted(expected.items())


def test_duplicates_get_consecutive_indices(session):
    values_by_key = {1: [3] * 500 + list(range(200)) * 2, 2: [5, 5, 4], None: [7] * 150}
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    df = create_small_df(session, rows, "key INT, value INT")
    indexed_df = add_group_index_with_duplicates(df, "position", ["key"], ["value"])
    assert sorted_rows(indexed_df) == [
        (key, value, n)
        for key, values in values_by_key.items()
        for n, value in enumerate(sorted(values))
    ]


def test_large_group_is_indexed_across_partitions(cramped):
    df = cramped.range(4000, numPartitions=8).selectExpr("7 AS key", "id")
    assert max_partition_rows(add_group_index(df, "position", ["key"], ["id"])) < 2000


def test_hot_user_eval_entries_are_spread_across_partitions(cramped):
    user_expr = "IF(id % 3 = 0, -1, id % 200) AS user_id"
    train_df = cramped.range(3000, numPartitions=8).selectExpr(
        user_expr, "id AS item_id"
    )
    validation_df = train_df.selectExpr("user_id", "(item_id + 1) % 3000 AS item_id")
    with small_tasks_kept_apart(cramped):
        hot_user_df = eval_entries(train_df, validation_df).filter("user_id = -1")
    assert hot_user_df.count() == 2000 and max_partition_rows(hot_user_df) < 1500


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_executed_plan(
        top_k_per_group(make_skewed_df(spark), ["key"], ["payload"], 3)
    )
