"""Snapshots of interactions, evaluation sets and models. Each write atomically replaces the last."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from metricrank.evaluation.metrics import ProgressMetrics
from metricrank.factors import Factors
from metricrank.operators.updates import (
    get_latest_valid_updates,
    filter_invalid_updates,
    upsert_users,
)
from metricrank.settings import Settings
from metricrank.sources.versions import VersionedFolder, publish, read_published


def snapshot_interactions(interactions: DataFrame, path: str) -> DataFrame:
    """Snapshot interactions, one row each, so that every later pass reads the same data."""
    return publish(interactions.select("user_id", "item_id"), path)


def snapshot_eval_sets(eval_sets: DataFrame, path: str) -> DataFrame:
    """Snapshot ``(user_id, seen, held_out)`` so that later runs are scored on the same holdout."""
    return publish(eval_sets.select("user_id", "seen", "held_out"), path)


def save_model(
    factors: Factors,
    path: str,
    settings: Settings | None = None,
    history: Sequence[ProgressMetrics] = (),
) -> Factors:
    """Save user and item factors and optimiser state losslessly, and return the stored model."""
    metadata = {
        "rank": factors.rank,
        "settings": settings and asdict(settings),
        "history": [asdict(metrics) for metrics in history],
    }
    with VersionedFolder(factors.users.sparkSession, path).replace(metadata) as version:
        users = version.write(
            "users", factors.users.select("user_id", "features", "grad_sq_sum")
        )
        items = version.write(
            "items", factors.items.select("item_id", "features", "grad_sq_sum")
        )
    return Factors(users, items, factors.rank)


def load_model(spark: SparkSession, path: str) -> tuple[Factors, Settings | None]:
    """Load the latest model at ``path``, along with its settings if they were saved."""
    version = VersionedFolder(spark, path).current()
    factors = Factors(
        version.read("users"), version.read("items"), version.facts["rank"]
    )
    settings = version.facts["settings"]
    return factors, settings and Settings(**settings)


def load_history(spark: SparkSession, path: str) -> list[ProgressMetrics]:
    """Load the per-epoch metrics saved with the model at ``path``."""
    metadata = VersionedFolder(spark, path).current().facts
    return [ProgressMetrics(**metrics) for metrics in metadata.get("history", [])]


def upsert_user_factors(
    updates: DataFrame, target: str, quarantine: str, rank: int
) -> DataFrame:
    """Upsert ``updates`` into the user factors published at ``target``.

    Invalid updates go to ``quarantine``. The old table stays current until the new one is committed.
    Returns the stored result, with the ``outcome`` of the upsert for each user.
    """
    publish(filter_invalid_updates(updates, rank), quarantine)
    existing_users = read_published(updates.sparkSession, target)
    return publish(
        upsert_users(existing_users, get_latest_valid_updates(updates, rank)), target
    )
