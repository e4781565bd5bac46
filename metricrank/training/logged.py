"""Train by replaying batches logged by an earlier run, including their candidates and dropout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metricrank.factors import Factors
from metricrank.operators.skew import salted_join
from metricrank.settings import Settings
from metricrank.sources.versions import Version, VersionedFolder
from metricrank.training.checkpoints import Checkpoint, CheckpointStore, is_large_state
from metricrank.training.step import apply_terms, compute_logged_gradient_terms


def train_on_logged_batches(
    samples: DataFrame,
    candidates: DataFrame,
    initial_factors: Factors,
    settings: Settings,
    folder: str,
    stop_after: int | None = None,
) -> Factors:
    """Run one training step per ``batch_no`` in the samples, in ascending order.

    The inputs are first written to ``folder``, partitioned by batch, so each step reads only its
    own partition. A checkpoint is saved after the first batch and every ``checkpoint_interval``
    batches thereafter. ``stop_after`` interrupts the run after that many batches, as a timeout
    would; use ``resume_logged_batches`` to finish it.
    """
    spark = samples.sparkSession
    with VersionedFolder(spark, f"{folder}/logged_batches").replace() as version:
        stored_samples = version.write("samples", samples, partition_by="batch_no")
        batched_candidates = salted_join(
            candidates, stored_samples.select("sample_id", "batch_no"), ["sample_id"]
        )
        version.write("candidates", batched_candidates, partition_by="batch_no")
    checkpoints = CheckpointStore(spark, folder)
    state = checkpoints.save(
        Checkpoint(initial_factors.stacked(), 0, settings, version.path)
    )
    return _run_remaining_steps(
        Checkpoint(state, 0, settings, version.path), checkpoints, stop_after
    )


def resume_logged_batches(spark: SparkSession, folder: str) -> Factors:
    """Resume an interrupted run from ``folder``, replaying batches after its last checkpoint."""
    checkpoints = CheckpointStore(spark, folder)
    return _run_remaining_steps(checkpoints.latest(), checkpoints, stop_after=None)


def _run_remaining_steps(
    resume_from: Checkpoint, checkpoints: CheckpointStore, stop_after: int | None
) -> Factors:
    state = resume_from.state
    settings = resume_from.settings
    version = Version.at(state.sparkSession, resume_from.source)
    samples = version.read("samples")
    candidates = version.read("candidates")
    batch_numbers = sorted(map(int, version.partitions("samples")))[:stop_after]
    side_counts = state.selectExpr("count_if(side = 'user')", "count_if(side = 'item')")
    n_users, n_items = side_counts.first()
    is_large = is_large_state(state.sparkSession, n_users + n_items, settings.rank)
    for step in range(resume_from.n_steps, len(batch_numbers)):
        in_batch = f"batch_no = {batch_numbers[step]}"
        factors = Factors.from_stacked(state, settings.rank, n_users, n_items)
        terms = compute_logged_gradient_terms(
            samples.filter(in_batch),
            candidates.filter(in_batch),
            factors,
            n_items,
            settings,
        )
        apply_step = partial(apply_terms, state, terms, settings, is_small=not is_large)
        if step % settings.checkpoint_interval == 0:
            state = checkpoints.save(
                Checkpoint(apply_step(), step + 1, settings, resume_from.source),
                is_large,
            )
        elif is_large:
            state = checkpoints.hold_changes(state, apply_step(only_changed=True))
        else:
            state = checkpoints.hold(apply_step())
    return Factors.from_stacked(state, settings.rank, n_users, n_items)
