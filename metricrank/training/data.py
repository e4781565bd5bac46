"""Stored training data and the mini-batches sampled from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.interactions import PAIR_KEYS, select_interactions
from metricrank.operators.sampling import (
    Strata,
    lookup_sampled_items,
    index_user_histories,
    pack_samples,
    pack_samples_by_user,
)
from metricrank.operators.skew import lookup_join, estimate_row_bytes
from metricrank.settings import Settings
from metricrank.sources.versions import BucketSpec, VersionedFolder
from metricrank.training.checkpoints import is_large_state

# Bucketed like the state, and sorted by step so that each step can skip other steps' Parquet pages.
_BATCH_BUCKETS = BucketSpec(keys=("user_id",), order=("step",), shuffle=False)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, stored and indexed for sampling. Can be shared by multiple runs.

    Attributes:
        histories: ``(user_id, item_id, position)``, one stored row per interaction.
        strata: The users, indexed for stratified sampling.
        path: The storage path of ``histories``.
    """

    histories: DataFrame
    strata: Strata
    path: str

    @classmethod
    def store(cls, interactions: DataFrame, folder: str, n_strata: int) -> TrainingSet:
        """Write interactions to ``folder`` so that every step samples from the same rows."""
        pairs = select_interactions(interactions)
        with VersionedFolder(
            interactions.sparkSession, f"{folder}/training_rows"
        ).replace() as version:
            histories = version.write(
                "rows", index_user_histories(pairs, pairs.count())
            )
        return cls(histories, Strata.of(histories, n_strata), f"{version.path}/rows")

    @classmethod
    def load(cls, spark: SparkSession, path: str, n_strata: int) -> TrainingSet:
        """Load the training set stored at ``path``."""
        histories = spark.read.parquet(path)
        return cls(histories, Strata.of(histories, n_strata), path)

    @property
    def rows(self) -> DataFrame:
        """The stored interactions."""
        return self.histories.select(*PAIR_KEYS)

    def user_ids(self) -> DataFrame:
        """Return ``(side, id)`` for every user."""
        return self.strata.users.selectExpr("'user' AS side", "user_id AS id")

    def item_ids(self) -> DataFrame:
        """Return ``(side, id)`` for every item."""
        return self.histories.selectExpr("'item' AS side", "item_id AS id").distinct()

    def ids(self) -> DataFrame:
        """Return ``(side, id)`` for every user and item."""
        return self.user_ids().union(self.item_ids())

    def draws_by_user(self, settings: Settings, steps: range) -> bool:
        """Return whether there are too many users to broadcast and no hot key in these steps."""
        n_users = self.strata.n_users
        is_balanced = not self.strata.has_hot_user(
            settings.stratum_samples(n_users) * len(steps)
        )
        return is_balanced and is_large_state(
            self.histories.sparkSession, n_users, settings.rank
        )

    def batches(self, settings: Settings, steps: range) -> DataFrame:
        """Return the samples for the given steps, in the format of ``pack_samples``.

        Sampling does not depend on the model, so one scan of the rows serves many steps.
        """
        n_samples = settings.stratum_samples(self.strata.n_users)
        batch_size = len(self.strata.sizes) * n_samples
        by_user = self.draws_by_user(settings, steps)
        draws = self.strata.draw(n_samples, settings.seed, steps, shuffle=by_user)
        if by_user:
            n_draws = batch_size * len(steps)
            samples = lookup_sampled_items(
                draws, self.histories, n_draws + self.strata.n_rows
            )
            return pack_samples_by_user(samples, n_draws)
        histories_bytes = self.strata.n_rows * estimate_row_bytes(3)
        samples = lookup_join(
            draws, self.histories, ["user_id", "position"], table_bytes=histories_bytes
        )
        return pack_samples(samples, batch_size)


class PresampledBatches:
    """A run's mini-batches, sampled in advance and stored by step.

    Sampling joins against all training rows, so each pass covers at least one epoch, and enough
    steps to yield roughly as many samples as there are rows. With many users, the batches are
    bucketed like the user embeddings to avoid a shuffle on each step.
    """

    def __init__(self, data: TrainingSet, settings: Settings, path: str):
        self._data, self._settings = data, settings
        self._folder = VersionedFolder(data.histories.sparkSession, path)
        self._steps = range(0)
        self._stored: DataFrame | None = None

    @property
    def by_user(self) -> bool:
        """Whether the batches are bucketed by user, which requires many users and no hot key."""
        return self._data.draws_by_user(self._settings, self._steps)

    def including(self, step: int) -> DataFrame:
        """Return stored batches for a range of steps including ``step``, sampling if needed."""
        if step not in self._steps:
            settings = self._settings
            strata = self._data.strata
            batch_size = settings.n_strata * settings.stratum_samples(strata.n_users)
            n_steps_ahead = max(settings.batches_per_epoch, strata.n_rows // batch_size)
            self._steps = range(step, min(step + n_steps_ahead, settings.n_steps))
            samples = self._data.batches(settings, self._steps)
            layout = (
                {"buckets": _BATCH_BUCKETS}
                if self.by_user
                else {"partition_by": "step"}
            )
            self._stored = self._folder.publish(samples, **layout)
        return self._stored

    def discard(self) -> None:
        self._folder.discard_own()
