"""Training loop: epochs of batches sampled from stored interactions, resumable from checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricrank.factors import Factors
from metricrank.operators.embeddings import init_embeddings
from metricrank.settings import Settings
from metricrank.training.checkpoints import Checkpoint, CheckpointStore, is_large_state
from metricrank.training.data import PresampledBatches, TrainingSet
from metricrank.training.step import CandidatePool, apply_terms, drawn_terms

# Later steps re-read every delta layer, so layers only pay off with at least this many ids per sample.
_IDS_PER_LAYERED_SAMPLE = 8

EpochListener = Callable[[int, Factors], None]
"""Called with the number of completed epochs and the model, before each epoch and after the last.

The model is backed by a checkpoint that the run later replaces, so it must be used immediately.
"""


class TrainingRun:
    """Runs training steps over a state with columns ``(side, id, features, grad_sq_sum)``.

    With ``fixed_items``, the state holds only users, which are trained against those frozen vectors.
    """

    def __init__(
        self,
        data: TrainingSet,
        settings: Settings,
        folder: str,
        on_epoch: EpochListener | None = None,
        fixed_items: DataFrame | None = None,
    ):
        if data.strata.n_strata != settings.n_strata:
            raise ValueError("the training set was stored for another number of strata")
        spark = data.histories.sparkSession
        self._data = data
        self._settings = settings
        self._fixed_items = fixed_items
        self._on_epoch = on_epoch or (lambda epoch, factors: None)
        self._checkpoints = CheckpointStore(spark, folder)
        self._n_items = (
            data.item_ids() if fixed_items is None else fixed_items
        ).count()
        self._batch_size = len(data.strata.sizes) * settings.stratum_samples(
            data.strata.n_users
        )
        n_ids = data.strata.n_users + self._n_items
        self._is_large = is_large_state(spark, n_ids, settings.rank)
        self._is_layered = (
            self._is_large and n_ids >= _IDS_PER_LAYERED_SAMPLE * self._batch_size
        )
        self._batches = PresampledBatches(data, settings, f"{folder}/batches")
        self._candidates: CandidatePool | None = None

    def start(self, state: DataFrame, stop_after: int | None = None) -> Factors:
        """Checkpoint the initial state and train from it."""
        return self.finish(self._save(state, 0), 0, stop_after)

    def finish(
        self, state: DataFrame, n_steps: int, stop_after: int | None = None
    ) -> Factors:
        """Run the remaining steps on a checkpointed state that has completed ``n_steps`` steps.

        ``stop_after`` interrupts the run after that many steps in total, as a timeout would.
        """
        settings = self._settings
        end_step = (
            settings.n_steps
            if stop_after is None
            else min(stop_after, settings.n_steps)
        )
        for step in range(n_steps, end_step):
            epoch, batch_idx = divmod(step, settings.batches_per_epoch)
            if batch_idx == 0:
                self._on_epoch(epoch, self._factors(state))
            is_epoch_end = batch_idx == settings.batches_per_epoch - 1
            if is_epoch_end or batch_idx % settings.checkpoint_interval == 0:
                state = self._save(self._step(state, step), step + 1)
            elif self._is_layered:
                changes = self._step(state, step, only_changed=True)
                state = self._checkpoints.hold_changes(state, changes)
            else:
                state = self._checkpoints.hold(self._step(state, step), self._is_large)
        self._batches.discard()
        if self._candidates:
            self._candidates.release()
        if end_step == settings.n_steps:
            self._on_epoch(settings.epochs, self._factors(state))
        return self._factors(state)

    def _step(
        self, state: DataFrame, step: int, only_changed: bool = False
    ) -> DataFrame:
        factors = self._factors(state)
        samples = self._batches.including(step)
        if self._candidates is None:
            self._candidates = CandidatePool(
                factors, self._batch_size, not self._batches.by_user
            )
        elif self._fixed_items is None:
            self._candidates.follow(factors)
        terms = drawn_terms(samples, factors, self._candidates, self._settings, step)
        return apply_terms(
            state, terms, self._settings, not self._is_large, only_changed
        )

    def _factors(self, state: DataFrame) -> Factors:
        side_counts = self._data.strata.n_users, self._n_items
        factors = Factors.from_stacked(state, self._settings.rank, *side_counts)
        return (
            factors
            if self._fixed_items is None
            else replace(factors, items=self._fixed_items)
        )

    def _save(self, state: DataFrame, n_steps: int) -> DataFrame:
        checkpoint = Checkpoint(state, n_steps, self._settings, self._data.path)
        return self._checkpoints.save(checkpoint, in_buckets=self._is_large)


def fit(
    rows: DataFrame | TrainingSet,
    settings: Settings,
    folder: str,
    on_epoch: EpochListener | None = None,
    start: DataFrame | None = None,
    stop_after: int | None = None,
) -> Factors:
    """Learn an embedding for every user and item in the interactions.

    Ids present in ``start`` take their initial vector and AdaGrad accumulator from it; the rest are
    initialized randomly. Training rows and checkpoints are written to ``folder``. A checkpoint is
    saved at the start of each epoch, after its first batch, and every ``checkpoint_interval``
    batches thereafter. The result is read from the last checkpoint.
    """
    is_stored = isinstance(rows, TrainingSet)
    data = rows if is_stored else TrainingSet.store(rows, folder, settings.n_strata)
    state = init_embeddings(data.ids(), settings.rank, settings.seed)
    if start is not None:
        state_struct = "struct(features, grad_sq_sum)"
        overrides = start.selectExpr("side", "id", f"{state_struct} AS given")
        state = state.join(overrides, ["side", "id"], "left").selectExpr(
            "side", "id", f"inline(array(coalesce(given, {state_struct})))"
        )
    return TrainingRun(data, settings, folder, on_epoch).start(state, stop_after)


def resume_fit(
    spark: SparkSession,
    folder: str,
    on_epoch: EpochListener | None = None,
    stop_after: int | None = None,
) -> Factors:
    """Resume an interrupted ``fit`` from ``folder``. The result matches an uninterrupted run."""
    checkpoint = CheckpointStore(spark, folder).latest()
    data = TrainingSet.load(spark, checkpoint.source, checkpoint.settings.n_strata)
    run = TrainingRun(data, checkpoint.settings, folder, on_epoch)
    return run.finish(checkpoint.state, checkpoint.n_steps, stop_after)
