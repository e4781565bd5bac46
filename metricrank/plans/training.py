"""Jobs that train a model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from metricrank.factors import Factors
from metricrank.operators.skew import settle
from metricrank.operators.splits import count_split_pairs
from metricrank.operators.support import filter_min_support
from metricrank.plans.common import (
    EXPLODE_FEATURES,
    SEED,
    SETTINGS,
    read_train_and_holdout,
    read_train_interactions,
    unpack_checkpoint,
    unpack_usage_files,
)
from metricrank.runtime import run_folder
from metricrank.serving import recommend_top_k
from metricrank.sources.settings_xml import write_settings
from metricrank.sources.snapshots import load_history, load_model, save_model
from metricrank.sources.tables import read_factors, read_table
from metricrank.sources.text_checkpoint import (
    TRAINING_ROWS_FOLDER,
    EVAL_SETS_FOLDER,
    GRAD_SUMS_FOLDER,
    VECTORS_FOLDER,
)
from metricrank.sources.versions import publish
from metricrank.training import experiments, history, logged, recovery, refresh, trainer
from metricrank.training.checkpoints import CheckpointStore

ONE_EPOCH_SETTINGS = replace(SETTINGS, epochs=1)
N_REPEATS = 3
BATCHES_BEFORE_STOP = 8
STEPS_BEFORE_STOP = 18


def _read_min_support_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return settle(filter_min_support(read_train_interactions(spark, data_dir)))


def _read_holdout_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_split_pairs(*read_train_and_holdout(spark, data_dir), by_user=True)


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn vectors that place users closer to the items they interact with than to other items."""
    factors = trainer.fit(
        _read_min_support_interactions(spark, data_dir),
        SETTINGS,
        run_folder(spark, "fit"),
    )
    return factors.stacked().selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss and validation score before each epoch and after the last."""
    train_df = _read_min_support_interactions(spark, data_dir)
    holdout_df = _read_holdout_entries(spark, data_dir)
    _, epoch_metrics = history.fit_with_history(
        train_df, holdout_df, SETTINGS, run_folder(spark, "history")
    )
    return history.history_to_dataframe(spark, epoch_metrics)


def resume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt training near the end and resume from a checkpoint, without changing the result."""
    run_dir = run_folder(spark, "resume-fit")
    train_df = _read_min_support_interactions(spark, data_dir)
    holdout_df = _read_holdout_entries(spark, data_dir)
    history.fit_with_history(
        train_df, holdout_df, SETTINGS, run_dir, stop_after=STEPS_BEFORE_STOP
    )
    checkpoint_step = CheckpointStore(spark, run_dir).latest().n_steps
    factors, epoch_metrics = history.resume_with_history(spark, run_dir)
    model = save_model(factors, f"{run_dir}/model", SETTINGS, epoch_metrics)
    return model.stacked().selectExpr(
        "side",
        "id",
        EXPLODE_FEATURES,
        "grad_sq_sum",
        f"{checkpoint_step} AS resumed_after",
    )


def recover_text_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a full model from an interrupted run's text checkpoint and return epoch metrics."""
    run_dir = run_folder(spark, "recover")
    subdirs = (TRAINING_ROWS_FOLDER, EVAL_SETS_FOLDER, VECTORS_FOLDER, GRAD_SUMS_FOLDER)
    checkpoint_dir = unpack_checkpoint(spark, data_dir, run_dir, *subdirs)
    n_restored = recovery.recover_text_run(spark, checkpoint_dir, SETTINGS, run_dir)
    model, _ = load_model(spark, f"{run_dir}/model")
    return history.history_to_dataframe(
        spark, load_history(spark, f"{run_dir}/model")
    ).selectExpr(
        "epoch",
        "n_rows",
        f"{model.items.count()}L AS n_items",
        f"{n_restored}L AS n_restored",
        f"{model.users.count() - n_restored}L AS n_fresh",
        "train_loss",
        "n_users AS n_scored",
        "valid_score",
    )


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions, train and save a model, and publish the top ten items per user."""
    run_dir = run_folder(spark, "train-and-recommend")
    factors = trainer.fit(
        _read_min_support_interactions(spark, data_dir), SETTINGS, run_dir
    )
    model = save_model(factors, f"{run_dir}/model", SETTINGS)
    return publish(
        recommend_top_k(model, read_train_interactions(spark, data_dir)),
        f"{run_dir}/lists",
    )


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored model, train for one epoch and save the result as a new model."""
    run_dir = run_folder(spark, "warm-start")
    base_model = read_factors(spark, data_dir)
    state_df = refresh.warm_start(
        _read_min_support_interactions(spark, data_dir),
        base_model,
        ONE_EPOCH_SETTINGS,
        run_dir,
    )
    save_model(
        Factors.from_stacked(state_df, base_model.rank),
        f"{run_dir}/model",
        ONE_EPOCH_SETTINGS,
    )
    return state_df.selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum", "origin")


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn vectors for logged users missing from the model, keeping the item vectors frozen."""
    train_df = read_train_interactions(spark, data_dir)
    base_model = read_factors(spark, data_dir)
    new_users_df = refresh.fold_in_users(
        train_df, base_model, SETTINGS, run_folder(spark, "fold-in")
    )
    return new_users_df.selectExpr("user_id", EXPLODE_FEATURES, "n_rows")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model on the logged batches, stopping and resuming partway through."""
    run_dir = run_folder(spark, "logged-batches")
    logged.train_on_logged_batches(
        read_table(spark, data_dir, "batch_samples"),
        read_table(spark, data_dir, "batch_candidates"),
        read_factors(spark, data_dir),
        SETTINGS,
        run_dir,
        stop_after=BATCHES_BEFORE_STOP,
    )
    factors = logged.resume_logged_batches(spark, run_dir)
    return factors.stacked().selectExpr("side", "id", EXPLODE_FEATURES, "grad_sq_sum")


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate on three holdout splits to measure how the score varies by split."""
    interactions_df = _read_min_support_interactions(spark, data_dir)
    run_dir = run_folder(spark, "repeated-holdout")
    return experiments.repeated_holdout(
        interactions_df, ONE_EPOCH_SETTINGS, run_dir, N_REPEATS
    )


def config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hand-written configs, train one model per valid config and flag the best."""
    results_df = experiments.config_sweep(
        read_table(spark, data_dir, "run_configs"),
        _read_min_support_interactions(spark, data_dir),
        _read_holdout_entries(spark, data_dir),
        ONE_EPOCH_SETTINGS,
        run_folder(spark, "config-sweep"),
    )
    return results_df.selectExpr(
        "config_id",
        "problem IS NULL AS is_valid",
        "margin",
        "n_candidates",
        "max_sq_norm",
        "rank AS n_dims",
        "step_size",
        "drop_rate",
        "start_score",
        "final_score",
        "is_best",
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw usage files to final score, with default settings for one epoch."""
    run_dir = run_folder(spark, "experiment")
    settings_file = f"{run_dir}/settings.xml"
    write_settings(spark, settings_file, SETTINGS)
    usage_files = unpack_usage_files(spark, data_dir, run_dir)
    return experiments.run_experiment(
        spark, settings_file, SEED, 1, f"{run_dir}/run", usage_files
    )
