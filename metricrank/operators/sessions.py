"""Sessionization: split each user's events into sessions by an inactivity gap.

The input is usage data with ``user_id``, ``item_id`` and ``used_at``. Rows with a null in any of
these are ignored, and duplicates are counted. A user's rows are ordered by time and then by item.
Session length is unbounded, so a shared account's session may span many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions.dates import MICROS_PER_MINUTE
from metricrank.functions.vectors import squared_distance
from metricrank.operators.interactions import (
    PAIR_KEYS,
    count_rows,
    select_timestamped_interactions,
)
from metricrank.operators.skew import materialize_and_join
from metricrank.operators.timeline import Timeline
from metricrank.runtime import scratch_table

SESSION_GAP_MINUTES = 30

_EVENT_STRUCT = "struct(used_at, item_id)"
_SESSION_ITEM_KEYS = ("session_no", "item_id")


def _with_previous_event(usage: DataFrame) -> Timeline:
    timeline = Timeline.of(
        select_timestamped_interactions(usage), "user_id", ["used_at", "item_id"]
    )
    return timeline.with_previous("before", _EVENT_STRUCT)


def _same_session_expr(gap_minutes: int) -> str:
    if gap_minutes < 0:
        raise ValueError(f"gap_minutes must not be negative, but is {gap_minutes}")
    elapsed_micros = "unix_micros(used_at) - unix_micros(before.used_at)"
    return f"coalesce({elapsed_micros} <= {gap_minutes * MICROS_PER_MINUTE}, false)"


def _assign_session_numbers(usage: DataFrame, gap_minutes: int) -> Timeline:
    is_session_start = f"NOT {_same_session_expr(gap_minutes)}"
    return _with_previous_event(usage).with_running_count(
        "session_no", is_session_start
    )


def _aggregate_session_items(
    timeline: Timeline,
    partition_cols: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return timeline.totals(
        _SESSION_ITEM_KEYS,
        partition_cols,
        aggregate_fn,
        first_use=("min", "used_at"),
        last_use=("max", "used_at"),
        n_rows=("sum", "1L"),
    )


def sessionize(usage: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Return one row per ``user_id`` and ``session_no``, numbered chronologically from 1.

    Each row has ``started_at``, ``ended_at``, ``first_item_id``, ``last_item_id``, ``n_rows``, and
    ``n_items``, the number of distinct items.
    """

    def aggregate_by_session(session_items: DataFrame) -> DataFrame:
        return session_items.groupBy("user_id", "session_no").agg(
            expr("min(first_use) AS started_at"),
            expr("max(last_use) AS ended_at"),
            expr("min(struct(first_use, item_id)).item_id AS first_item_id"),
            expr("max(struct(last_use, item_id)).item_id AS last_item_id"),
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_items"),
        )

    return _aggregate_session_items(
        _assign_session_numbers(usage, gap_minutes),
        _SESSION_ITEM_KEYS,
        aggregate_by_session,
    )


def count_sessions_per_pair(
    usage: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Count the rows and sessions of each pair, as ``(user_id, item_id, n_rows, n_sessions)``.

    Training weights a pair by its row count. The session count distinguishes recurring use from a
    single burst.
    """

    def aggregate_by_pair(session_items: DataFrame) -> DataFrame:
        pairs = session_items.groupBy(*PAIR_KEYS)
        return pairs.agg(expr("sum(n_rows) AS n_rows"), expr("count(*) AS n_sessions"))

    return _aggregate_session_items(
        _assign_session_numbers(usage, gap_minutes), ["item_id"], aggregate_by_pair
    )


def item_transitions(
    usage: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Count item transitions, as ``(item_id, next_item_id, n_transitions, n_users, share)``.

    A transition is two consecutive rows in a session with different items. ``share`` is the
    fraction of all transitions from ``item_id``.
    """
    is_transition = f"{_same_session_expr(gap_minutes)} AND before.item_id != item_id"

    def count_per_user(events: DataFrame) -> DataFrame:
        transitions = events.filter(is_transition).selectExpr(
            "user_id", "before.item_id AS item_id", "item_id AS next_item_id"
        )
        return count_rows(transitions, *transitions.columns)

    transition_counts = scratch_table(
        _with_previous_event(usage)
        .rows(count_per_user)
        .groupBy("item_id", "next_item_id")
        .agg(expr("sum(n_rows) AS n_transitions"), expr("count(*) AS n_users"))
    )
    totals = transition_counts.groupBy("item_id").agg(
        expr("sum(n_transitions) AS total")
    )
    return materialize_and_join(transition_counts, totals, ["item_id"]).selectExpr(
        *transition_counts.columns, "n_transitions / total AS share"
    )


def with_item_distance(transitions: DataFrame, factors: Factors) -> DataFrame:
    """Add the squared ``distance`` between a transition's items, null if either has no vector."""
    joined = factors.join_vectors(transitions, "item", "_from", how="left")
    joined = factors.join_vectors(joined, "item", "_to", key="next_item_id", how="left")
    distance = squared_distance("_from", "_to", factors.rank)
    return joined.selectExpr(*transitions.columns, f"{distance} AS distance")
