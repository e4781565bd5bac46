"""Point-in-time scoring of historical usage, with the user vectors that existed at the time.

A vector saved after an interaction has usually been trained on it, so scoring with the latest
vectors leaks future data and overstates model quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from metricrank.factors import Factors
from metricrank.functions.dates import MICROS_PER_HOUR, utc_date
from metricrank.functions.sums import stable_sum
from metricrank.functions.vectors import squared_distance
from metricrank.operators.embeddings import pair_distances
from metricrank.operators.interactions import select_timestamped_interactions
from metricrank.operators.timeline import asof_join
from metricrank.operators.updates import (
    get_latest_valid_updates,
    filter_valid_updates,
    upsert_users,
)
from metricrank.runtime import scratch_table, materialize_with_count


def replay_as_of(usage: DataFrame, factors: Factors, updates: DataFrame) -> DataFrame:
    """Score each complete usage row with the user vector in effect at ``used_at``.

    Returns ``(user_id, item_id, used_at, update_id, saved_at, origin, distance)``. ``origin`` is
    'update' for the user's latest valid update at or before the interaction, 'stored' when falling
    back to the model's vector, or 'none'. The distance is null if either vector is missing.
    """
    versions = filter_valid_updates(updates, factors.rank).unionByName(
        factors.users.select("user_id", "features"), allowMissingColumns=True
    )
    interactions = select_timestamped_interactions(usage)
    versions = versions.select("user_id", "update_id", "saved_at", "features")
    joined = asof_join(
        interactions, versions, "user_id", "used_at", since="saved_at", tie="update_id"
    )
    origin = """CASE WHEN update_id IS NOT NULL THEN 'update'
                WHEN features IS NOT NULL THEN 'stored' ELSE 'none' END AS origin"""
    distance = (
        f"{squared_distance('features', 'item_features', factors.rank)} AS distance"
    )
    return factors.join_vectors(joined, "item", "item_features", how="left").selectExpr(
        *interactions.columns, "update_id", "saved_at", origin, distance
    )


def compute_hindsight_gap(
    usage: DataFrame, factors: Factors, updates: DataFrame
) -> DataFrame:
    """Compare point-in-time distances with those from the latest vectors, by UTC ``use_date``.

    ``distance_then`` and ``distance_now`` are means over the ``n_rows`` that could be scored at the
    time. Of those, ``n_updated`` had an update in effect, with a mean age of ``mean_age_hours``.
    """
    replayed = replay_as_of(usage, factors, updates).filter("distance IS NOT NULL")
    replayed = replayed.selectExpr(
        "user_id",
        "item_id",
        f"{utc_date('used_at')} AS use_date",
        f"(unix_micros(used_at) - unix_micros(saved_at)) / {MICROS_PER_HOUR} AS age",
        "distance AS old_distance",
    )
    latest_users = upsert_users(
        factors.users, get_latest_valid_updates(updates, factors.rank)
    )
    latest_users, n_users = materialize_with_count(
        latest_users.select("user_id", "features")
    )
    latest_factors = Factors(
        latest_users, factors.items, factors.rank, n_users, factors.n_items
    )
    return (
        pair_distances(scratch_table(replayed), latest_factors)
        .groupBy("use_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(age) AS n_updated"),
            expr(f"try_divide({stable_sum('age')}, count(age)) AS mean_age_hours"),
            expr(f"{stable_sum('old_distance')} / count(*) AS distance_then"),
            expr(f"{stable_sum('distance')} / count(*) AS distance_now"),
        )
    )
