"""Skew-resistant window functions over each key's rows in time order.

A window function puts all rows of a key into one task. Here that applies only to non-hot keys.
Hot-key rows are split into evenly sized range partitions (``stretches``), and the window runs
within each. State is carried over from earlier partitions by a second window, over one summary row
per key and partition. The task count scales with the row count, so memory per task stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.operators.skew import HotKeys, materialize_and_join
from metricrank.runtime import (
    repartition_by_row_count,
    scratch_table,
    num_partitions_for,
)

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``, ascending with nulls first.

    Rows that tie on key and order have no defined order, and may span several range partitions.
    No state is carried between the range partitions of a null key.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    stretches: DataFrame | None = None
    n_crowded: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Timeline:
        """Build a timeline from a DataFrame, which is read more than once."""
        hot_keys = HotKeys.of(df, [key])
        n_rows = df.count()
        if hot_keys is None:
            return cls(key, tuple(order), repartition_by_row_count(df, n_rows, key))
        non_hot_df, hot_df = hot_keys.split(df)
        n_hot_rows = hot_df.count()
        # Range bounds are sampled, so materialize to give summaries and windows the same partitions.
        range_partitioned = scratch_table(
            hot_df.selectExpr("*", "spark_partition_id() AS _origin")
            .repartitionByRange(
                num_partitions_for(df.sparkSession, n_hot_rows), key, *order, "_origin"
            )
            .selectExpr(*df.columns, "spark_partition_id() AS _stretch")
        )
        return cls(
            key,
            tuple(order),
            repartition_by_row_count(non_hot_df, n_rows - n_hot_rows, key),
            repartition_by_row_count(range_partitioned, n_hot_rows, key, "_stretch"),
            n_hot_rows,
        )

    def with_previous(self, name: str, value: str) -> Timeline:
        """Add the last non-null ``value`` among the key's preceding rows."""
        sort_key = f"struct({', '.join(self.order)})"
        summary_expr = f"max_by({value}, {sort_key}) FILTER (WHERE {value} IS NOT NULL)"
        window_expr = f"last({value}, true)"
        carry_expr = "last(_summary, true)"
        return self._with(
            name,
            window_expr,
            _PRECEDING_FRAME,
            summary_expr,
            carry_expr,
            "coalesce(_own, _inherited)",
        )

    def with_running_count(self, name: str, condition: str) -> Timeline:
        """Add a per-key running count of rows matching ``condition``, including ties."""
        count_expr = f"count_if({condition})"
        merge_expr = "_own + coalesce(_inherited, 0)"
        return self._with(
            name, count_expr, _CUMULATIVE_FRAME, count_expr, "sum(_summary)", merge_expr
        )

    def rows(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return all rows after applying ``transform``, which must process each key independently.

        It is applied to non-hot and hot keys separately, so grouping the former needs no shuffle.
        """
        if self.stretches is None:
            return transform(self.ordinary)
        return transform(self.ordinary).unionByName(
            transform(self.stretches.drop("_stretch"))
        )

    def totals(
        self,
        group_cols: Sequence[str],
        partition_cols: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        **aggregations: tuple[str, str],
    ) -> DataFrame:
        """Like ``rows``, but aggregate by key and ``group_cols`` before applying ``transform``.

        Each aggregation is ``(function, expression)``, where the function is min, max or sum. Hot
        keys are partially aggregated within their range partitions, then repartitioned into tasks
        of bounded size by key and ``partition_cols``, a subset of ``group_cols``.
        """
        agg_exprs = [
            expr(f"{func}({value}) AS {name}")
            for name, (func, value) in aggregations.items()
        ]
        non_hot_df = transform(
            self.ordinary.groupBy(self.key, *group_cols).agg(*agg_exprs)
        )
        if self.stretches is None:
            return non_hot_df
        partial_aggs = self.stretches.groupBy(self.key, "_stretch", *group_cols).agg(
            *agg_exprs
        )
        repartitioned = repartition_by_row_count(
            partial_aggs, self.n_crowded, self.key, *partition_cols
        )
        merge_exprs = (
            expr(f"{func}({name}) AS {name}")
            for name, (func, _) in aggregations.items()
        )
        return non_hot_df.unionByName(
            transform(repartitioned.groupBy(self.key, *group_cols).agg(*merge_exprs))
        )

    def _with(
        self,
        name: str,
        window_expr: str,
        frame: str,
        summary_expr: str,
        carry_expr: str,
        merge_expr: str,
    ) -> Timeline:
        """Add column ``name`` by evaluating ``window_expr`` over ``frame``.

        For hot keys, ``summary_expr`` aggregates each range partition, ``carry_expr`` accumulates
        the summaries of earlier partitions, and ``merge_expr`` combines that with the local result.
        """

        def build_window_sql(*keys: str) -> str:
            window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self.order)} {frame}"
            return f"{window_expr} OVER ({window})"

        non_hot_df = self.ordinary.selectExpr(
            "*", f"{build_window_sql(self.key)} AS {name}"
        )
        if self.stretches is None:
            return replace(self, ordinary=non_hot_df)
        partition_keys = [self.key, "_stretch"]
        carry_sql = f"{carry_expr} OVER (PARTITION BY {self.key} ORDER BY _stretch {_PRECEDING_FRAME})"
        summaries = self.stretches.groupBy(partition_keys).agg(
            expr(f"{summary_expr} AS _summary")
        )
        joined = materialize_and_join(
            self.stretches.selectExpr(
                "*", f"{build_window_sql(*partition_keys)} AS _own"
            ),
            summaries.selectExpr(*partition_keys, f"{carry_sql} AS _inherited"),
            partition_keys,
            "left",
        )
        hot_df = joined.selectExpr(*self.stretches.columns, f"{merge_expr} AS {name}")
        return replace(self, ordinary=non_hot_df, stretches=hot_df)


def asof_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, since: str, tie: str
) -> DataFrame:
    """Join each row to the version of its key that is in effect at ``time_col``.

    The match is the version with the latest ``since`` at or before that time, with ties broken by
    the greatest ``tie``. A null ``since`` or time is treated as the earliest possible time. Rows
    with no matching version or a null key get nulls. Versions equal in key, ``since`` and ``tie``
    must be exact duplicates, and the two tables must share no column name except the key.

    Both sides are unioned into one timeline, so the cost is that of a sort, however many versions
    a key has. A range join on ``since <= time_col`` would match each row to every earlier version.
    """
    value_cols = [name for name in versions.columns if name != key]
    query_rows = df.selectExpr(
        f"{key} AS key", f"{time_col} AS time", "true AS asks", "struct(*) AS row"
    )
    version_rows = versions.filter(f"{key} IS NOT NULL").selectExpr(
        f"{key} AS key",
        f"{since} AS time",
        "false AS asks",
        f"{tie} AS tie",
        f"struct({', '.join(value_cols)}) AS version",
    )
    combined = query_rows.unionByName(version_rows, allowMissingColumns=True)
    timeline = Timeline.of(combined, "key", ["time", "asks", "tie"])
    matched = timeline.with_previous("in_force", "version").rows().filter("asks")
    return matched.select("row.*", "in_force.*")
