"""Tests for reach estimates from stored sketches against exact distinct user counts."""

import duckdb
import pytest

from metricrank.plans import timelines
from metricrank.sources.reach import ReachSummaries
from metricrank.sources.tables import read_table


def assert_near_exact(report_df, exact_sql, data_dir):
    """Assert that keys and row counts are exact and each estimate is within 5% or two users."""
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW usage_log AS FROM '{data_dir}/usage_log.parquet'")
        exact_counts = {row[:-1]: row[-1] for row in db.sql(exact_sql).fetchall()}
    rows = report_df.collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_users = exact_counts[row[:-1]]
        assert 1 <= row.est_users <= row.n_rows
        assert abs(row.est_users - n_users) <= max(2, 0.05 * n_users)


@pytest.mark.parametrize(
    "case",
    [("spark", "data_dir"), ("cramped", "odd_dir"), ("spark", "empty_dir")],
    ids=str,
)
def test_reach_estimates_are_within_tolerance(request, case):
    session, data_dir = map(request.getfixturevalue, case)
    rollup = timelines.reach_rollup
    trailing = timelines.trailing_reach
    assert_near_exact(
        rollup(session, data_dir), timelines.EXACT_REACH_ROLLUP_SQL, data_dir
    )
    assert_near_exact(
        trailing(session, data_dir), timelines.EXACT_TRAILING_REACH_SQL, data_dir
    )


def test_high_cardinality_sketches_merge_across_loads_with_bounded_size(spark, folder):
    duckdb.sql(f"""COPY (
        SELECT (hash(n) % 150000)::BIGINT AS user_id, (n % 10 = 0)::BIGINT AS item_id,
               to_timestamp(1709251200 + 2 * n) AS used_at, used_at AS arrived_at
        FROM range(400000) t(n)) TO '{folder}/usage_log.parquet'""")
    usage_df = read_table(spark, folder, "usage_log")
    summaries = ReachSummaries(spark, f"{folder}/reach")
    loads = {"on time": usage_df.filter("second(used_at) > 0 OR minute(used_at) > 9")}
    loads["late"] = usage_df.filter("second(used_at) = 0 AND minute(used_at) <= 9")
    merged = [
        summaries.merge(name, loads[name]) for name in ("on time", "late", "on time")
    ]
    assert merged == [True, True, False]

    report_df = ReachSummaries(spark, f"{folder}/reach").rollup()
    assert_near_exact(report_df, timelines.EXACT_REACH_ROLLUP_SQL, folder)
    assert not any("usage_log" in path for path in report_df.inputFiles())
    n_summaries, max_sketch_bytes = (
        summaries.read().selectExpr("count(*)", "max(length(users))").first()
    )
    assert n_summaries == 10 * 2 and max_sketch_bytes < 17_000
