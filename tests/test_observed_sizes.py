"""Table sizes are observed during the write, and every broadcast is still checked against them."""

from contextlib import contextmanager
from uuid import uuid4

from metricrank import runtime
from metricrank.operators.skew import materialize_and_join
from metricrank.operators.support import SupportFilter
from metricrank.runtime import (
    scratch_table,
    materialize_with_count,
    materialize_with_metrics,
)
from tests.helpers import sorted_rows
from tests.test_skew import max_partition_rows, get_executed_plan


@contextmanager
def recorded_jobs(spark):
    """Yield a list that is filled on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def make_skewed_interactions(spark):
    """Build 6,000 rows over 25 items: a third for user -1, and 20 each for 200 other users."""
    user_expr = "IF(id % 3 = 0, -1, id % 300) AS user_id"
    return spark.range(6000, numPartitions=8).selectExpr(
        user_expr, "id % 25 AS item_id"
    )


def test_observed_metrics_need_no_extra_job(spark):
    with recorded_jobs(spark) as job_ids:
        stored_df, metrics = materialize_with_metrics(
            spark.range(90), scratch_table, n="count(*)", top="max(id)"
        )
    assert (len(job_ids), metrics, stored_df.count()) == (1, {"n": 90, "top": 89}, 90)
    assert (
        materialize_with_count(spark.range(9).groupBy("id").count().filter("id < 0"))[1]
        == 0
    )


def test_metrics_fall_back_to_materialized_table_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_SECONDS_TO_AWAIT_FIGURES", 0)
    assert materialize_with_count(spark.range(7), lambda _: spark.range(7))[1] == 7


def test_support_filter_uses_one_pass_to_count_and_one_to_filter(spark):
    with recorded_jobs(spark) as job_ids:
        support_filter = SupportFilter(make_skewed_interactions(spark), min_user=21)
        filtered_df = support_filter.kept_rows()
    # One job for each side of the shuffle, and none for size estimation or sampling.
    assert (
        len(job_ids) == 2
        and get_executed_plan(filtered_df).count("BroadcastHashJoin") == 2
    )
    assert support_filter.figures == {"n_users": 1, "n_items": 25, "rows_before": 6000}
    assert filtered_df.count() == 2000


def test_large_user_table_uses_shuffle_join_salted_from_counts(cramped):
    with recorded_jobs(cramped) as job_ids:
        filtered_df = SupportFilter(make_skewed_interactions(cramped)).kept_rows()
    assert len(job_ids) == 2
    assert "BroadcastHashJoin [item_id" in get_executed_plan(filtered_df)
    assert "BroadcastHashJoin [user_id" not in get_executed_plan(filtered_df)
    assert (
        sorted_rows(filtered_df) == sorted_rows(make_skewed_interactions(cramped))
        and max_partition_rows(filtered_df) < 2000
    )


def test_observed_size_includes_nested_arrays(cramped):
    def get_join_plan(array_length):
        nested_expr = f"struct(array_repeat(1D, {array_length}) AS features) AS state"
        lookup_df = cramped.range(3).selectExpr("*", nested_expr)
        return get_executed_plan(
            materialize_and_join(cramped.range(5), lookup_df, ["id"])
        )

    assert "BroadcastExchange" in get_join_plan(
        5
    ) and "BroadcastExchange" not in get_join_plan(500)
