"""Checkpoints for resuming an interrupted training run."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from metricrank.operators.skew import estimate_row_bytes
from metricrank.runtime import RollingCheckpointer, get_broadcast_threshold
from metricrank.settings import Settings
from metricrank.sources.versions import VersionedFolder
from metricrank.training.layers import STATE_BUCKETS, STATE_WRITE_OPTIONS, DeltaLayers

# Each step sends a small state through the driver twice, so the broadcast threshold is treated as
# a budget shared across a run's steps.
_BROADCASTS_PER_LIMIT = 32


def is_large_state(spark: SparkSession, n_ids: int, rank: int) -> bool:
    """Return whether the state has too many users and items to broadcast on every step.

    A large state is bucketed by id to avoid shuffling it on each step.
    """
    return _BROADCASTS_PER_LIMIT * n_ids * estimate_row_bytes(
        rank + 1
    ) > get_broadcast_threshold(spark)


@dataclass(frozen=True)
class Checkpoint:
    """Everything needed to resume a training run.

    Attributes:
        state: ``(side, id, features, grad_sq_sum)``.
        n_steps: The number of completed training steps.
        settings: The settings of the run.
        source: The path of the stored training data.
    """

    state: DataFrame
    n_steps: int
    settings: Settings
    source: str


class IntermediateState:
    """Materializes the full state between checkpoints, retaining only the latest copy."""

    def __init__(self, spark: SparkSession, run_folder: str):
        self._small = RollingCheckpointer()
        self._large = VersionedFolder(spark, f"{run_folder}/held_state")

    def hold(self, state: DataFrame, in_buckets: bool) -> DataFrame:
        """Materialize the state and return the stored copy."""
        if in_buckets:
            return self._large.publish(
                state, buckets=STATE_BUCKETS, **STATE_WRITE_OPTIONS
            )
        return self._small.cut(state)

    def discard(self) -> None:
        """Delete the intermediate state once a checkpoint has superseded it."""
        self._small.discard()
        self._large.discard_own()


class CheckpointStore:
    """A folder of checkpoints. The previous checkpoint is retained until the next is committed."""

    def __init__(self, spark: SparkSession, run_folder: str):
        self._folder = VersionedFolder(spark, f"{run_folder}/checkpoints")
        self._layers = DeltaLayers(spark, f"{run_folder}/between_checkpoints")
        self._held = IntermediateState(spark, run_folder)

    def save(self, checkpoint: Checkpoint, in_buckets: bool = False) -> DataFrame:
        """Save the state together with its progress metadata, and return the saved state."""
        metadata = {
            "n_steps": checkpoint.n_steps,
            "settings": asdict(checkpoint.settings),
            "source": checkpoint.source,
        }
        buckets = STATE_BUCKETS if in_buckets else None
        saved_state = self._folder.publish(
            checkpoint.state, metadata, buckets=buckets, **STATE_WRITE_OPTIONS
        )
        self._layers.discard()
        self._held.discard()
        return saved_state

    def hold(self, state: DataFrame, in_buckets: bool = False) -> DataFrame:
        """Materialize the full state between checkpoints, retaining it until it is superseded."""
        return self._held.hold(state, in_buckets)

    def hold_changes(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        """Like ``hold``, but for a large state in which a step changed only some rows."""
        return self._layers.add(state, changes)

    def latest(self) -> Checkpoint:
        """Return the latest committed checkpoint, ignoring partially written ones."""
        version = self._folder.current()
        metadata = version.facts
        settings = Settings(**metadata["settings"])
        return Checkpoint(
            version.read(), metadata["n_steps"], settings, metadata["source"]
        )
