"""Validate, deduplicate and upsert a feed of user vector updates.

The feed's schema is ``(update_id, user_id, features, grad_sq_sum, saved_at)``. Rows may arrive out
of order and more than once. Rows with the same ``update_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.functions.vectors import is_finite
from metricrank.operators.numbering import top_k_per_group


def with_validation_status(updates: DataFrame, rank: int) -> DataFrame:
    """Add ``verdict``: the first validation check that the update fails, or 'ok'."""
    status_expr = f"""CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN features IS NULL THEN 'no_vector'
        WHEN size(features) != {rank} THEN 'wrong_length'
        WHEN NOT forall(features, x -> {is_finite("x")}) THEN 'not_finite'
        WHEN NOT {is_finite("grad_sq_sum")} OR grad_sq_sum < 0 THEN 'bad_sum'
        ELSE 'ok' END"""
    return updates.selectExpr("*", f"{status_expr} AS verdict")


def filter_invalid_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their ``verdict``."""
    return with_validation_status(updates, rank).filter("verdict != 'ok'")


def filter_valid_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return the rows that pass validation."""
    return (
        with_validation_status(updates, rank).filter("verdict = 'ok'").drop("verdict")
    )


def build_validation_report(updates: DataFrame, rank: int) -> DataFrame:
    """Return one row per update: ``(update_id, user_id, verdict, n_copies)``."""
    return (
        with_validation_status(updates, rank)
        .groupBy("update_id", "user_id", "verdict")
        .agg(expr("count(*) AS n_copies"))
    )


def get_latest_per_user(updates: DataFrame) -> DataFrame:
    """Return each user's latest row by ``saved_at``, breaking ties by the highest ``update_id``."""
    return top_k_per_group(
        updates, ["user_id"], ["saved_at DESC", "update_id DESC"], 1
    ).drop("place")


def get_latest_valid_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return each user's latest valid update. An invalid row never supersedes an older valid one."""
    return get_latest_per_user(filter_valid_updates(updates, rank))


def upsert_users(users: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert one update per user and record the ``outcome``: 'kept', 'updated' or 'inserted'."""
    state_struct = "struct(features, grad_sq_sum)"
    return (
        users.selectExpr("user_id", f"{state_struct} AS stored")
        .join(
            latest_updates.selectExpr("user_id", f"{state_struct} AS offered"),
            "user_id",
            "full",
        )
        .selectExpr(
            "user_id",
            "coalesce(offered, stored).features AS features",
            "coalesce(offered, stored).grad_sq_sum AS grad_sq_sum",
            """CASE WHEN offered IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted'
               ELSE 'updated' END AS outcome""",
        )
    )
