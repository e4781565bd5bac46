"""Stored daily sketches of each item's users, for estimating reach over any period.

Distinct user counts are not additive, because the same user appears on multiple days and items.
HyperLogLog sketches are mergeable: the union of two sketches represents the union of their users.
The log is therefore read once, incrementally, and every report is a union of stored sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricrank.functions.dates import utc_date
from metricrank.operators.interactions import select_timestamped_interactions
from metricrank.sources.merged import MergedTable

_SCHEMA = "day DATE, item_id BIGINT, n_rows BIGINT, users BINARY"
_KEYS = ("day", "item_id")
# 2^14 registers: at most 16 KB, with a standard error of 0.8%. Small sets are stored sparsely.
_HLL_LG_CONFIG_K = 14
_REPORT_AGGREGATES = (
    "sum(n_rows) AS n_rows",
    "greatest(1L, least(hll_sketch_estimate(hll_union_agg(users)), sum(n_rows))) AS est_users",
)


def _combine(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_KEYS).agg(
        expr("sum(n_rows) AS n_rows"), expr("hll_union_agg(users) AS users")
    )


class ReachSummaries:
    """An exact row count and an HLL sketch of users, per item and UTC event date.

    Reports contain the exact ``n_rows`` and the estimate ``est_users``, clamped to ``[1, n_rows]``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, _SCHEMA, _KEYS, _combine)

    def merge(self, name: str, usage: DataFrame) -> bool:
        """Merge a load of ``(user_id, item_id, used_at)``. Return False if it was already merged.

        Late-arriving rows are merged into their event date. Rows containing nulls are ignored.
        """
        summaries = (
            select_timestamped_interactions(usage)
            .groupBy(expr(f"{utc_date('used_at')} AS day"), "item_id")
            .agg(
                expr("count(*) AS n_rows"),
                expr(f"hll_sketch_agg(user_id, {_HLL_LG_CONFIG_K}) AS users"),
            )
        )
        return self._table.merge_once(name, summaries)

    def read(self) -> DataFrame:
        """Return the stored summaries as ``(day, item_id, n_rows, users)``."""
        return self._table.read()

    def rollup(self) -> DataFrame:
        """Return ``(grain, period_start, item_id, n_rows, est_users)`` by 'day', 'week' and 'all'.

        Weeks start on Monday. A null ``item_id`` marks the total across items, and ``period_start``
        is null for the 'all' grain.
        """
        periods = (["day"], ["week"], [])
        grouping_sets = [
            [*period, *items] for period in periods for items in (["item_id"], [])
        ]
        grain_sql = "IF(day IS NOT NULL, 'day', IF(week IS NOT NULL, 'week', 'all'))"
        return (
            self.read()
            .selectExpr("*", "date_sub(day, weekday(day)) AS week")
            .groupingSets(grouping_sets, "day", "week", "item_id")
            .agg(*map(expr, _REPORT_AGGREGATES))
            .selectExpr(
                f"{grain_sql} AS grain",
                "coalesce(day, week) AS period_start",
                "item_id",
                "n_rows",
                "est_users",
            )
        )

    def trailing(self, n_days: int = 7) -> DataFrame:
        """Return ``(day, item_id, n_rows, est_users)`` over a trailing window of ``n_days``.

        There is one window ending on each day that the item was used.
        """
        if n_days < 1:
            raise ValueError(f"n_days must be positive, not {n_days}")
        return (
            self.read()
            .selectExpr("*", f"explode(sequence(0, {n_days - 1})) AS age")
            .groupBy(expr("date_add(day, age) AS last_day"), "item_id")
            .agg(*map(expr, _REPORT_AGGREGATES), expr("min(age) = 0 AS was_used"))
            .filter("was_used")
            .selectExpr("last_day AS day", "item_id", "n_rows", "est_users")
        )
