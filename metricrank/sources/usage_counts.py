"""A table of user-item counts maintained by incremental loads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from metricrank.functions.dates import utc_week_start
from metricrank.operators.interactions import PAIR_KEYS, select_interactions
from metricrank.runtime import scratch_table
from metricrank.sources.merged import MergedTable

_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, n_rows BIGINT, first_used TIMESTAMP, last_used TIMESTAMP, "
    "n_loads BIGINT"
)


def _combine(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR_KEYS).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("min(first_used) AS first_used"),
        expr("max(last_used) AS last_used"),
        expr("sum(n_loads) AS n_loads"),
    )


class UsageCounts:
    """Tracks the row count, first and last use, and load count of each user-item pair.

    Each load touches every bucket. To avoid rewriting the full history on every load, existing
    rows are compacted only once an equal number of new rows has accumulated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, _SCHEMA, PAIR_KEYS, _combine, stored_per_new_row=1
        )

    def done_loads(self) -> list[str]:
        """Return the names of the loads already merged into the table."""
        return self._table.done_loads()

    def merge(self, load_name: str, usage: DataFrame) -> bool:
        """Merge a load of ``(user_id, item_id, used_at)``. Returns False if already merged."""
        counts = (
            select_interactions(usage, "used_at")
            .groupBy(*PAIR_KEYS)
            .agg(
                expr("count(*) AS n_rows"),
                expr("min(used_at) AS first_used"),
                expr("max(used_at) AS last_used"),
                expr("1L AS n_loads"),
            )
        )
        return self._table.merge_once(load_name, counts)

    def read(self) -> DataFrame:
        """Return ``(user_id, item_id, n_rows, first_used, last_used, n_loads)``."""
        return self._table.read()


def split_into_weekly_loads(usage: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one load per UTC week of ``arrived_at``, oldest first, named by its Monday's date.

    The log is partitioned by week in a single pass, so each load scans only its own partition.
    """
    week_start_expr = (
        f"string(date_from_unix_date({utc_week_start('arrived_at')})) AS monday"
    )
    usage_by_week = scratch_table(
        usage.selectExpr("*", week_start_expr), partition_by="monday"
    )
    for (week_start,) in sorted(usage_by_week.select("monday").distinct().collect()):
        yield week_start, usage_by_week.filter(col("monday") == week_start).drop(
            "monday"
        )
