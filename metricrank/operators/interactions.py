"""Basic transformations on ``(user_id, item_id)`` interactions. Duplicate rows are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.operators.numbering import add_global_index

PAIR_KEYS = ["user_id", "item_id"]


def select_interactions(usage: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``(user_id, item_id)`` and ``extra_exprs``, dropping rows with a null id."""
    return usage.filter("user_id IS NOT NULL AND item_id IS NOT NULL").selectExpr(
        "bigint(user_id) AS user_id", "bigint(item_id) AS item_id", *extra_exprs
    )


def select_timestamped_interactions(usage: DataFrame) -> DataFrame:
    """Select ``(user_id, item_id, used_at)``, dropping rows where any of them is null."""
    return select_interactions(usage.filter("used_at IS NOT NULL"), "used_at")


def count_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n_rows``."""
    return rows.groupBy(*keys).agg(expr("count(*) AS n_rows"))


def pair_counts(rows: DataFrame) -> DataFrame:
    """Count the interactions per distinct pair: ``(user_id, item_id, n_rows)``."""
    return count_rows(rows, *PAIR_KEYS)


def explode_by_side(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Unpivot each row into two ``(side, id)`` rows: one for its user and one for its item."""
    return rows.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)", *extra_exprs
    )


def item_list_expr(count_col: str) -> str:
    """Build an aggregate over distinct pairs that lists sorted items, each ``count_col`` times.

    Only one entry per distinct item is shuffled and collected. Duplicates are expanded afterwards.
    """
    runs = f"sort_array(collect_list(IF({count_col} > 0, struct(item_id, {count_col} AS copies), NULL)))"
    return (
        f"flatten(transform({runs}, run -> array_repeat(run.item_id, int(run.copies))))"
    )


def user_histories(rows: DataFrame) -> DataFrame:
    """Return ``(user_id, history, n_rows)`` with each user's sorted items, including duplicates.

    This is an export format that holds a user's full history in one row. Training and evaluation
    work on flat rows and never build these lists.
    """
    return (
        pair_counts(rows)
        .groupBy("user_id")
        .agg(
            expr(f"{item_list_expr('n_rows')} AS history"),
            expr("sum(n_rows) AS n_rows"),
        )
    )


def item_catalog(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct ``(item_id, item_idx)`` rows, indexed from 0 by id, and the item count."""
    return add_global_index(rows.select("item_id").distinct(), "item_idx", ["item_id"])


def approx_item_reach(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count interactions and approximate distinct users: ``(item_id, n_rows, est_users)``.

    Builds one HyperLogLog sketch per item in a single pass. The default size has a standard error
    below 1%, and sketches of rare items stay in a compact sparse representation.
    """
    estimate = f"hll_sketch_estimate(hll_sketch_agg(user_id, {sketch_bits}))"
    return (
        rows.groupBy("item_id")
        .agg(expr("count(*) AS n_rows"), expr(f"{estimate} AS estimate"))
        .selectExpr(
            "item_id", "n_rows", "greatest(1L, least(estimate, n_rows)) AS est_users"
        )
    )
