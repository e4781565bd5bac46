"""Training with per-epoch evaluation. Metrics are saved before each epoch's updates begin."""

from __future__ import annotations

import logging
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession

from metricrank.evaluation.metrics import ProgressMetrics, measure_progress
from metricrank.evaluation.ranks import group_counts_by_user, group_entries_by_user
from metricrank.factors import Factors
from metricrank.operators.interactions import pair_counts
from metricrank.operators.skew import apply_per_key
from metricrank.runtime import create_small_df, materialize_with_count
from metricrank.search.tiles import tile_capacity
from metricrank.settings import Settings
from metricrank.sources.versions import BucketSpec, Version, VersionedFolder
from metricrank.training.checkpoints import is_large_state
from metricrank.training.data import TrainingSet
from metricrank.training.trainer import fit, resume_fit

_log = logging.getLogger(__name__)

_USER_BUCKETS = BucketSpec(keys=("user_id",), order=("user_id",))


def fit_with_history(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: Settings,
    folder: str,
    initial_state: DataFrame | None = None,
    stop_after: int | None = None,
) -> tuple[Factors, list[ProgressMetrics]]:
    """Like ``fit``, but evaluate the model before each epoch and after the last one.

    ``validation_df`` holds evaluation entries or stored evaluation sets, and never affects the
    embeddings. It is saved in ``folder``, where the metrics so far are published as ``history``.
    """
    spark = train_df.sparkSession
    training_set = TrainingSet.store(train_df, folder, settings.n_strata)
    with VersionedFolder(spark, f"{folder}/measured").replace() as version:
        _store_evaluation_data(version, training_set, validation_df, settings.rank)
    recorder = _HistoryRecorder(spark, folder)
    return (
        fit(training_set, settings, folder, recorder, initial_state, stop_after),
        recorder.history,
    )


def resume_with_history(
    spark: SparkSession, folder: str, stop_after: int | None = None
) -> tuple[Factors, list[ProgressMetrics]]:
    """Resume ``fit_with_history`` from its folder alone. Results match an uninterrupted run."""
    recorder = _HistoryRecorder(spark, folder)
    return resume_fit(spark, folder, recorder, stop_after), recorder.history


def history_to_dataframe(
    spark: SparkSession, history: list[ProgressMetrics]
) -> DataFrame:
    """Return ``(epoch, n_rows, train_loss, n_users, valid_score)``. Epoch 0 is before training."""
    return create_small_df(
        spark,
        [(epoch, *astuple(metrics)) for epoch, metrics in enumerate(history)],
        "epoch INT, n_rows BIGINT, train_loss DOUBLE, n_users BIGINT, valid_score DOUBLE",
    )


def prepare_entries_for_scoring(
    entries: DataFrame, training_set: TrainingSet, rank: int, path: str
) -> DataFrame:
    """Return stored entries in the cheapest layout for scoring models fit on ``training_set``.

    With many users and a broadcastable catalogue, they are grouped into one row per user and
    written to ``path``, bucketed like the state. Otherwise they are returned unchanged.
    """
    item_ids = _get_broadcastable_item_ids(training_set, rank)
    if item_ids is None:
        return entries
    folder = VersionedFolder(entries.sparkSession, path)
    return folder.publish(
        group_entries_by_user(entries, item_ids), buckets=_USER_BUCKETS
    )


def _get_broadcastable_item_ids(
    training_set: TrainingSet, rank: int
) -> DataFrame | None:
    """Return the item ids if there are many users and the catalogue is broadcastable, else None."""
    if not is_large_state(
        training_set.histories.sparkSession, training_set.strata.n_users, rank
    ):
        return None
    item_ids, n_items = materialize_with_count(training_set.item_ids())
    return item_ids if n_items <= tile_capacity(item_ids, rank) else None


def _store_evaluation_data(
    version: Version, training_set: TrainingSet, validation_df: DataFrame, rank: int
) -> None:
    """Write the pair counts and validation data used to evaluate each epoch.

    With many users and a broadcastable catalogue, the data is grouped into one row per user and
    bucketed like the state, so evaluation shuffles neither pairs nor embeddings.
    """
    tables = {
        "pair_counts": pair_counts(training_set.rows),
        "validation": validation_df,
    }
    item_ids = _get_broadcastable_item_ids(training_set, rank)
    if item_ids is not None:
        tables["pair_counts"] = group_counts_by_user(
            apply_per_key(training_set.rows, "user_id", pair_counts)
        )
        if "set_id" not in validation_df.columns:
            tables["validation"] = group_entries_by_user(validation_df, item_ids)
    for name, df in tables.items():
        version.write(
            name, df, buckets=_USER_BUCKETS if "targets" in df.columns else None
        )


class _HistoryRecorder:
    """Epoch callback that saves metrics. Repeating an epoch overwrites it and drops later ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self._measured = VersionedFolder(spark, f"{folder}/measured").current()
        self._folder = VersionedFolder(spark, f"{folder}/history")
        version = self._folder.latest()
        self.history = [
            ProgressMetrics(**metrics)
            for metrics in (version.facts["epochs"] if version else [])
        ]

    def __call__(self, epoch: int, factors: Factors) -> None:
        counts_df, validation_df = map(
            self._measured.read, ("pair_counts", "validation")
        )
        self.history[epoch:] = [measure_progress(counts_df, validation_df, factors)]
        history_df = history_to_dataframe(self._folder.spark, self.history).coalesce(1)
        self._folder.publish(
            history_df, {"epochs": [asdict(metrics) for metrics in self.history]}
        )
        _log.info("after %d epochs: %s", epoch, self.history[-1])
