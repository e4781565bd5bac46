"""End-to-end tests for experiments run from files, the CLI and the Spark ML estimator."""

import json
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel

from metricrank import InvalidSettings, Settings
from metricrank.__main__ import main
from metricrank.ml import MetricLearner, MetricModel
from metricrank.operators.splits import count_split_pairs
from metricrank.sources.snapshots import load_model
from metricrank.sources.tables import read_table
from metricrank.sources.versions import read_published
from metricrank.training.experiments import config_sweep, run_experiment
from metricrank.training.preparation import StoredSplit, prepare_training_data
from tests import brute_force
from tests.helpers import (
    make_pairs_df,
    read_pairs,
    split_state_by_side,
    sorted_rows,
    collect_state,
)

SHORT_RUN_SETTINGS = Settings(
    epochs=1, batches_per_epoch=2, n_strata=4, samples_per_stratum=30
)


@pytest.fixture
def pairs(odd_dir):
    return read_pairs(odd_dir, "usage_log")


@pytest.fixture
def usage_files(tmp_path, pairs):
    usage_dir = tmp_path / "usage"
    usage_dir.mkdir()
    (usage_dir / "a.txt").write_text(
        "".join(f"t|{user}|{item}\n" for user, item in pairs)
    )
    (usage_dir / "b.txt").write_text("time|user|item\n\n")
    return str(usage_dir)


@pytest.fixture
def settings_file(tmp_path):
    (tmp_path / "settings.xml").write_text("<config><rank>3</rank></config>")
    return str(tmp_path / "settings.xml")


def test_prepared_data_reconciles_with_input(session, usage_files, pairs, folder):
    prepare_training_data(session, usage_files, f"{folder}/out", seed=1)
    split = StoredSplit.load(session, f"{folder}/out")
    filtered_pairs = brute_force.filter_by_support(pairs)
    assert (split.report["n_bad"], split.report["rows_before"]) == (2, len(pairs))
    assert split.report["rows_after"] == len(filtered_pairs)
    train = Counter(sorted_rows(split.train))
    valid = Counter(sorted_rows(split.valid))
    assert train + valid == Counter(filtered_pairs)
    users, items = map(set, zip(*train))

    def count_heldout(user, item):
        return valid[user, item] * (
            user in users and item in items and not train[user, item]
        )

    assert sorted_rows(split.pair_summary()) == sorted(
        (*pair, n, train[pair], valid[pair], count_heldout(*pair))
        for pair, n in Counter(filtered_pairs).items()
    )


def test_rerun_overwrites_experiment_output(spark, usage_files, settings_file, folder):
    output_dir = f"{folder}/out"
    run_experiment(
        spark, settings_file, 1, 0, output_dir, usage_files, SHORT_RUN_SETTINGS
    )
    result = run_experiment(
        spark, settings_file, 2, 1, output_dir, usage_files, SHORT_RUN_SETTINGS
    ).first()
    (model, settings), split = load_model(
        spark, f"{output_dir}/model"
    ), StoredSplit.load(spark, output_dir)
    assert (model.rank, settings.seed) == (3, 2)
    train = sorted_rows(split.train)
    valid = sorted_rows(split.valid)
    untrained = split_state_by_side(brute_force.initial_state(train, settings))
    trained = split_state_by_side(collect_state(model.stacked()))
    assert result.n_train == len(train)
    assert result.start_loss == pytest.approx(brute_force.loss(train, *untrained))
    assert result.start_score == pytest.approx(
        brute_force.score(train, valid, *untrained)
    )
    assert result.final_score == pytest.approx(
        brute_force.score(train, valid, *trained)
    )
    assert read_published(spark, f"{output_dir}/result").collect() == [result]
    assert read_published(spark, f"{output_dir}/history").count() == 2


def test_missing_settings_file_fails_fast(spark, tmp_path):
    with pytest.raises(InvalidSettings, match="no settings file"):
        run_experiment(
            spark, f"{tmp_path}/none.xml", 1, 1, f"{tmp_path}/out", f"{tmp_path}/none"
        )
    assert not (tmp_path / "out").exists()


def test_cli_prints_metrics(spark, usage_files, settings_file, folder, capsys):
    main([settings_file, "5", "0", f"{folder}/out", usage_files])
    metrics = json.loads(capsys.readouterr().out)
    assert (
        metrics["n_bad"] == 2 and metrics["final_score"] == metrics["start_score"] > 0
    )


def test_config_sweep_saves_best_model_with_settings(spark, odd_dir, pairs, folder):
    train_df = make_pairs_df(spark, pairs)
    valid_df = make_pairs_df(spark, read_pairs(odd_dir, "usage_holdout"))
    configs_df = read_table(spark, odd_dir, "run_configs")
    results_df = config_sweep(
        configs_df,
        train_df,
        count_split_pairs(train_df, valid_df),
        SHORT_RUN_SETTINGS,
        folder,
    )
    assert sorted_rows(results_df.select("config_id", "rank", "is_best")) == [
        (-1, 3, True),
        (2, None, False),
        (3, None, False),
    ]
    model, settings = load_model(spark, f"{folder}/best_model")
    assert settings.rank == len(model.items.first().features) == 3


def test_estimator_works_in_saved_pipeline(spark, pairs, folder):
    usage_df = make_pairs_df(spark, pairs + [(None, 7)]).toDF("who", "app")
    learner = MetricLearner(
        userCol="who", itemCol="app", rank=3, maxIter=1, batchesPerEpoch=1
    )
    learner.save(f"{folder}/learner")
    assert MetricLearner.load(f"{folder}/learner").settings() == learner.settings()
    Pipeline(stages=[learner]).fit(usage_df, {learner.margin: 0.5}).save(
        f"{folder}/model"
    )

    (model,) = PipelineModel.load(f"{folder}/model").stages
    assert model.settings == Settings(rank=3, margin=0.5, epochs=1, batches_per_epoch=1)
    users, items = split_state_by_side(collect_state(model.factors.stacked()))
    query_df = make_pairs_df(spark, [(0, 7), (12345, 7)]).toDF("who", "app")
    distance = brute_force.pairwise_distances(users, items)[0][7]
    assert sorted_rows(model.transform(query_df)) == [
        (0, 7, distance),
        (12345, 7, None),
    ]
    for recs_df in (
        model.recommendForAllUsers(2, usage_df),
        model.recommendForAllItems(2, usage_df),
    ):
        recommended_pairs = sorted_rows(recs_df.select("user_id", "item_id"))
        assert recommended_pairs and set(recommended_pairs).isdisjoint(pairs)
    valid_df = make_pairs_df(spark, [(0, 1000)]).toDF("who", "app")
    expected_score = brute_force.score(pairs, [(0, 1000)], users, items)
    assert model.score(usage_df, valid_df) == pytest.approx(expected_score)


def test_model_with_validation_history_can_overwrite_its_source_path(
    spark, pairs, folder
):
    usage_df = make_pairs_df(spark, pairs).selectExpr(
        "*", "hash(user_id, item_id) % 5 = 0 AS later"
    )
    learner = MetricLearner().setRank(3).setMaxIter(1).setBatchesPerEpoch(1)
    fitted = learner.setValidationIndicatorCol("later").fit(usage_df)
    train_df, valid_df = (
        usage_df.filter(condition).drop("later") for condition in ("NOT later", "later")
    )
    assert learner.getRank() == 3
    assert [epoch.n_rows for epoch in fitted.history] == [train_df.count()] * 2
    assert fitted.history[-1].valid_score == fitted.score(train_df, valid_df)

    fitted.save(folder)
    with pytest.raises(FileExistsError):
        fitted.save(folder)
    loaded = MetricModel.load(folder).setDistanceCol("gap")
    loaded.write().overwrite().save(folder)
    for model in (loaded, MetricModel.load(folder)):
        assert (model.history, model.getDistanceCol()) == (fitted.history, "gap")
        assert sorted_rows(model.factors.stacked()) == sorted_rows(
            fitted.factors.stacked()
        )
