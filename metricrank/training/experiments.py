"""End-to-end experiments that train and evaluate models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from metricrank.evaluation.metrics import evaluate
from metricrank.factors import Factors
from metricrank.runtime import cut_lineage, create_small_df
from metricrank.settings import Settings
from metricrank.sources.settings_xml import (
    XML_ELEMENTS,
    validate_configs,
    read_settings,
)
from metricrank.sources.snapshots import save_model
from metricrank.sources.versions import publish
from metricrank.training.data import TrainingSet
from metricrank.training.history import fit_with_history, prepare_entries_for_scoring
from metricrank.training.preparation import StoredSplit, prepare_training_data
from metricrank.training.trainer import fit

_log = logging.getLogger(__name__)

# A full experiment uses a much larger batch size than the library defaults.
EXPERIMENT_DEFAULTS = Settings(n_strata=256, samples_per_stratum=10_000)

_EXPERIMENT_COLUMNS = (
    "n_bad BIGINT, n_users BIGINT, n_items BIGINT, rows_before BIGINT, rows_after BIGINT, "
    "n_train BIGINT, start_loss DOUBLE, start_score DOUBLE, final_score DOUBLE"
)


def run_experiment(
    spark: SparkSession,
    settings_file: str,
    seed: int,
    epochs: int,
    checkpoint_dir: str,
    input_dir: str,
    defaults: Settings = EXPERIMENT_DEFAULTS,
) -> DataFrame:
    """Read raw usage files, filter, split, train and evaluate. Return one row of metrics.

    The settings file is validated before any data is read. The quarantine, split, checkpoints,
    ``model``, ``history`` and ``result`` are written to ``checkpoint_dir``, overwriting those of
    any previous run.
    """
    settings = read_settings(
        spark, settings_file, replace(defaults, seed=seed, epochs=epochs)
    )
    split = prepare_training_data(spark, input_dir, checkpoint_dir, seed)
    factors, history = fit_with_history(
        split.train, split.entries, settings, checkpoint_dir
    )
    save_model(factors, f"{checkpoint_dir}/model", settings, history)
    initial, final = history[0], history[-1]
    counts = [
        split.report[n]
        for n in ("n_bad", "n_users", "n_items", "rows_before", "rows_after")
    ]
    metrics = (
        *counts,
        initial.n_rows,
        initial.train_loss,
        initial.valid_score,
        final.valid_score,
    )
    return publish(
        create_small_df(spark, [metrics], _EXPERIMENT_COLUMNS),
        f"{checkpoint_dir}/result",
    )


@dataclass(frozen=True)
class _TrialResult:
    factors: Factors
    start_score: float | None
    final_score: float | None


def _run_trial(
    data: TrainingSet, entries: DataFrame, settings: Settings, folder: str
) -> _TrialResult:
    scores = {}

    def record_score(epoch: int, factors: Factors) -> None:
        if epoch in (0, settings.epochs):
            scores[epoch] = evaluate(entries, factors).first().score

    factors = fit(data, settings, folder, record_score)
    return _TrialResult(factors, scores[0], scores[settings.epochs])


def _run_concurrently(
    spark: SparkSession, run: Callable, arguments: Iterable, n_at_once: int
) -> list:
    """Run training jobs concurrently to keep the cluster busy between each job's steps."""
    with ThreadPoolExecutor(n_at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), arg) for arg in arguments
        ]
        return [future.result() for future in futures]


def repeated_holdout(
    rows: DataFrame, settings: Settings, folder: str, n_repeats: int, n_at_once: int = 3
) -> DataFrame:
    """Run repeated holdout validation to measure how much the score varies across splits.

    Returns ``(repeat_no, n_rows, n_train, start_score, final_score)``. Each repeat stores its
    split, evaluation sets and checkpoints in its own subfolder.
    """
    spark = rows.sparkSession
    rows = publish(rows, f"{folder}/rows")
    n_rows = rows.count()

    def run(repeat: int) -> tuple:
        repeat_folder = f"{folder}/repeat_{repeat}"
        split = StoredSplit.store(rows, repeat_folder, settings.seed, repeat=repeat)
        data = TrainingSet.store(split.train, repeat_folder, settings.n_strata)
        entries = prepare_entries_for_scoring(
            split.entries, data, settings.rank, f"{repeat_folder}/eval_lists"
        )
        trial = _run_trial(data, entries, settings, repeat_folder)
        return repeat, n_rows, data.strata.n_rows, trial.start_score, trial.final_score

    return create_small_df(
        spark,
        _run_concurrently(spark, run, range(n_repeats), n_at_once),
        "repeat_no INT, n_rows BIGINT, n_train BIGINT, start_score DOUBLE, final_score DOUBLE",
    )


def config_sweep(
    configs: DataFrame,
    rows: DataFrame,
    entries: DataFrame,
    defaults: Settings,
    folder: str,
    n_at_once: int = 3,
) -> DataFrame:
    """Validate each ``(config_id, body)`` row, then train one model per valid config.

    Returns the columns of ``validate_configs`` plus ``start_score``, ``final_score`` and
    ``is_best``. The model with the highest final score is saved as ``best_model``, with ties broken
    by the lowest config id.
    """
    spark = rows.sparkSession
    validated_df = cut_lineage(validate_configs(configs, defaults))
    valid_settings = {}
    for config in validated_df.toLocalIterator():
        if config.problem:
            _log.warning("config %d is invalid: %s", config.config_id, config.problem)
        else:
            overrides = {name: config[name] for name, _ in XML_ELEMENTS.values()}
            valid_settings[config.config_id] = replace(defaults, **overrides)

    scores = []
    if valid_settings:
        data = TrainingSet.store(rows, folder, defaults.n_strata)
        entries = publish(entries, f"{folder}/eval_sets")
        max_rank = max(settings.rank for settings in valid_settings.values())
        entries = prepare_entries_for_scoring(
            entries, data, max_rank, f"{folder}/eval_lists"
        )

        def run(config_id: int) -> _TrialResult:
            return _run_trial(
                data, entries, valid_settings[config_id], f"{folder}/config_{config_id}"
            )

        trials = dict(
            zip(
                valid_settings, _run_concurrently(spark, run, valid_settings, n_at_once)
            )
        )
        best_id = max(
            trials,
            key=lambda config_id: (trials[config_id].final_score or 0, -config_id),
        )
        save_model(
            trials[best_id].factors, f"{folder}/best_model", valid_settings[best_id]
        )
        scores = [
            (key, t.start_score, t.final_score, key == best_id)
            for key, t in trials.items()
        ]
    schema = "config_id BIGINT, start_score DOUBLE, final_score DOUBLE, is_best BOOLEAN"
    scored_df = validated_df.join(
        create_small_df(spark, scores, schema), "config_id", "left"
    )
    return scored_df.fillna(False, ["is_best"])
