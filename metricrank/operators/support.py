"""Minimum-support filtering: drop users and items with too few rows to train on reliably.

Support is a row count, so duplicates of a pair are each counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from metricrank.operators.interactions import explode_by_side, count_rows, pair_counts
from metricrank.operators.skew import (
    HotKeys,
    join_with_hot_keys,
    lookup_join,
    estimate_row_bytes,
    materialize_and_join,
)
from metricrank.runtime import (
    get_broadcast_threshold,
    cut_lineage,
    get_hot_key_threshold,
    run_folder,
    scratch_table,
    materialize_with_metrics,
)
from metricrank.sources.versions import VersionedFolder

MIN_SUPPORT = 10


def active_users(rows: DataFrame, min_user: int = MIN_SUPPORT) -> DataFrame:
    """Return ``(user_id, n_rows)`` for users with at least ``min_user`` rows."""
    return count_rows(rows, "user_id").filter(f"n_rows >= {min_user}")


def popular_items(rows: DataFrame, min_item: int = MIN_SUPPORT) -> DataFrame:
    """Return ``(item_id, n_rows)`` for items with at least ``min_item`` rows."""
    return count_rows(rows, "item_id").filter(f"n_rows >= {min_item}")


class SupportFilter:
    """Filters interactions to active users and popular items, reusing one set of support counts.

    Users and items are counted in a single pass. The numbers of qualifying and hot ids are observed
    while the counts are materialized, so choosing a join strategy needs no sizing or sampling job.

    Attributes:
        figures: Summary metrics: the qualifying ``n_users`` and ``n_items``, and ``rows_before``.
    """

    def __init__(
        self, rows: DataFrame, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT
    ):
        self._rows = rows
        self._least = {"user": max(1, min_user), "item": max(1, min_item)}
        # A user and an item with the same id share a row, so the grouping key is a single number.
        counts = (
            rows.selectExpr(
                "posexplode(array(bigint(user_id), bigint(item_id))) AS (side, id)"
            )
            .groupBy("id")
            .agg(
                expr("count_if(side = 0) AS as_user"),
                expr("count_if(side = 1) AS as_item"),
            )
        )
        metric_exprs = {"rows_before": "coalesce(sum(as_user), 0L)"}
        hot_threshold = get_hot_key_threshold(rows.sparkSession)
        for side, min_support in self._least.items():
            metric_exprs[f"n_{side}s"] = f"count_if(as_{side} >= {min_support})"
            metric_exprs[f"n_hot_{side}s"] = f"count_if(as_{side} > {hot_threshold})"
        self._counts, self._seen = materialize_with_metrics(
            counts, cut_lineage, **metric_exprs
        )
        self.figures = {
            name: self._seen[name] for name in ("n_users", "n_items", "rows_before")
        }

    def kept_rows(self) -> DataFrame:
        """Return the rows whose user and item both meet their minimum support."""
        n_rows = self.figures["rows_before"]
        filtered = self._keep(self._keep(self._rows, "item", n_rows), "user", n_rows)
        return filtered.select(*self._rows.columns)

    def report(self) -> DataFrame:
        """Return the metrics described in ``support_report``, shuffling only per-user counts."""
        user_counts = count_rows(self._keep(self._rows, "item"), "user_id")
        return self._keep(user_counts, "user").selectExpr(
            *(f"{value}L AS {name}" for name, value in self.figures.items()),
            "coalesce(sum(n_rows), 0L) AS rows_after",
        )

    def _keep(self, rows: DataFrame, side: str, n_rows: int = 0) -> DataFrame:
        join_keys = [f"{side}_id"]
        counts = self._counts.selectExpr(f"id AS {side}_id", f"as_{side} AS n_rows")
        qualified_ids = counts.filter(f"n_rows >= {self._least[side]}").select(
            join_keys
        )
        if self._seen[f"n_{side}s"] * estimate_row_bytes(1) <= get_broadcast_threshold(
            rows.sparkSession
        ):
            return rows.join(broadcast(qualified_ids), join_keys, "semi")
        hot_keys = HotKeys.of_counts(counts, join_keys, self._seen[f"n_hot_{side}s"])
        return join_with_hot_keys(
            hot_keys, rows, qualified_ids, join_keys, "semi", n_rows
        )


def filter_min_support(
    rows: DataFrame, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT
) -> DataFrame:
    """Filter interactions to active users and popular items.

    Both counts are computed once, before filtering, so a retained id can end up below its
    threshold. Use ``support_core`` to iterate until every id meets its threshold.
    """
    return SupportFilter(rows, min_user, min_item).kept_rows()


def support_report(
    rows: DataFrame, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT
) -> DataFrame:
    """Return one row: qualifying ``n_users`` and ``n_items``, ``rows_before``, ``rows_after``."""
    return SupportFilter(rows, min_user, min_item).report()


def support_threshold_sweep(rows: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count what the filter retains for every combination of user and item thresholds.

    Returns ``(min_user, min_item, n_rows, kept_users, kept_items)``. Each id is assigned a level,
    the highest threshold that it meets. An id is retained if both its own level and the highest
    level among the ids it is paired with meet their thresholds, so the rows are aggregated by
    level once instead of being filtered per combination.
    """
    levels = sorted(set(thresholds), reverse=True)
    level_expr = f"CASE {' '.join(f'WHEN n_rows >= {n} THEN {n}' for n in levels)} END"
    rows_with_levels = rows
    for side in ("item", "user"):
        id_levels = count_rows(rows, f"{side}_id").selectExpr(
            f"{side}_id", f"{level_expr} AS {side}_level"
        )
        rows_with_levels = materialize_and_join(
            rows_with_levels, id_levels, [f"{side}_id"]
        )

    id_level_counts = count_rows(
        explode_by_side(rows_with_levels, "user_level", "item_level"),
        "side",
        "id",
        "user_level",
        "item_level",
    )
    level_desc_window = (
        "PARTITION BY side, id ORDER BY user_level DESC, item_level DESC"
    )
    level_totals = (
        id_level_counts.selectExpr(
            "*", f"row_number() OVER ({level_desc_window}) = 1 AS is_best"
        )
        .groupBy("user_level", "item_level")
        .agg(
            expr("sum(IF(side = 'user', n_rows, 0)) AS n_rows"),
            expr("count_if(is_best AND side = 'user') AS kept_users"),
            expr("count_if(is_best AND side = 'item') AS kept_items"),
        )
    )
    zero_row = rows.sparkSession.sql("SELECT 0, 0, 0L, 0L, 0L")
    explode_thresholds = f"explode(array({', '.join(map(str, levels))}))"
    meets_thresholds = "user_level >= min_user AND item_level >= min_item"
    return (
        level_totals.union(zero_row)
        .selectExpr("*", f"{explode_thresholds} AS min_user")
        .selectExpr("*", f"{explode_thresholds} AS min_item")
        .groupBy("min_user", "min_item")
        .agg(
            *(
                expr(f"sum(IF({meets_thresholds}, {name}, 0)) AS {name}")
                for name in ("n_rows", "kept_users", "kept_items")
            )
        )
    )


def support_core(
    rows: DataFrame, min_user: int = MIN_SUPPORT, min_item: int = MIN_SUPPORT
) -> DataFrame:
    """Return the k-core of the interactions, as ``(user_id, item_id, n_rows)``.

    This is the largest subset in which every id meets its minimum support. Ids below their
    threshold are pruned until none remain. The pairs are written once. Each iteration shuffles only
    the pairs of the pruned ids, to subtract them from the support of the ids they are paired with.
    """
    spark = rows.sparkSession
    is_below_threshold = f"n_rows < IF(side = 'user', {min_user}, {min_item})"
    pairs = scratch_table(pair_counts(rows))
    checkpoints = VersionedFolder(spark, run_folder(spark, "support-core"))
    updates = explode_by_side(pairs, "n_rows", "true AS remains")
    while True:
        updated_support = (
            updates.groupBy("side", "id")
            .agg(expr("sum(n_rows) AS n_rows"), expr("bool_or(remains) AS remains"))
            .filter("remains")
        )
        support, metrics = materialize_with_metrics(
            updated_support,
            checkpoints.publish,
            n_ids="count(*)",
            n_weak=f"count_if({is_below_threshold})",
        )
        n_ids = metrics["n_ids"]
        n_below_threshold = metrics["n_weak"]
        if not n_below_threshold:
            core = _filter_pairs_by_ids(
                _filter_pairs_by_ids(pairs, "item", support, n_ids),
                "user",
                support,
                n_ids,
            )
            return core.select(*pairs.columns)
        updates = support.filter(f"NOT {is_below_threshold}")
        for side, other_side in (("user", "item"), ("item", "user")):
            pruned_pairs = _filter_pairs_by_ids(
                pairs, side, support.filter(is_below_threshold), n_below_threshold
            )
            decrements = pruned_pairs.selectExpr(
                f"'{other_side}'", f"{other_side}_id", "-n_rows", "false"
            )
            updates = updates.union(decrements)


def _filter_pairs_by_ids(
    pairs: DataFrame, side: str, ids: DataFrame, n_ids: int
) -> DataFrame:
    """Return the pairs whose user or item, per ``side``, is in the ``(side, id)`` table ``ids``."""
    side_ids = ids.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id")
    return lookup_join(
        pairs, side_ids, [f"{side}_id"], "semi", n_ids * estimate_row_bytes(1)
    )
