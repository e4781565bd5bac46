"""Recover a complete model from the text checkpoint of an interrupted run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from metricrank.settings import Settings
from metricrank.sources import text_checkpoint
from metricrank.sources.snapshots import save_model
from metricrank.training.history import fit_with_history


def recover_text_run(
    spark: SparkSession, checkpoint_path: str, settings: Settings, folder: str
) -> int:
    """Train on a text checkpoint's rows and save the model and its history to ``folder/model``.

    Text checkpoints have no item vectors, so items are reinitialized, as are users with a missing
    vector or AdaGrad accumulator. Each epoch is validated on the checkpoint's evaluation sets.
    Returns the number of restored users.
    """
    restored_users = text_checkpoint.restore_text_checkpoint(
        spark, checkpoint_path, settings.rank
    ).users
    initial_state = restored_users.filter("complete").selectExpr(
        "'user' AS side", "user_id AS id", "features", "grad_sq_sum"
    )
    training_rows = text_checkpoint.read_training_rows(spark, checkpoint_path)
    eval_sets = text_checkpoint.read_eval_sets(spark, checkpoint_path)
    factors, history = fit_with_history(
        training_rows, eval_sets, settings, folder, initial_state
    )
    save_model(factors, f"{folder}/model", settings, history)
    return initial_state.count()
