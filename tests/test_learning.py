"""Tests for model accuracy on held-out engines and for invariants of model outputs.

Most tests need only a few trees. The two RUL models are also tested with their default settings.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_dataframe, make_reading, make_degradation_readings
from tests.support import normalized_rmse
from wearline.learning import estimators
from wearline.learning.ensemble import Ensemble
from wearline.learning.training import TrainingSet
from wearline.plans import preparation
from wearline.settings import ExperimentSettings
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table

NUM_TREES = 10


@pytest.fixture(scope="module")
def awkward_training(strained, awkward_dir):
    readings_df = read_table(strained, awkward_dir, "train_readings")
    with TrainingSet.prepare(
        readings_df, ExperimentSettings(n_estimators=51)
    ) as training:
        yield training


@pytest.fixture(scope="module")
def default_training(spark, sample_dir):
    with TrainingSet.prepare(
        read_table(spark, sample_dir, "train_readings")
    ) as training:
        yield training


@pytest.fixture(scope="module")
def default_boosting(default_training):
    """Start the slowest fit in the background on first use so it overlaps with other tests."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        train_df = default_training.development
        yield pool.submit(estimators.fit_life_boosting, default_training, train_df)


def get_root_sample_counts(model):
    """Return the number of rows or bootstrap samples each tree was trained on."""
    return [tree._java_obj.rootNode().impurityStats().count() for tree in model.trees]


@pytest.mark.parametrize("trees", [1, 24, 51, 300, 1001])
def test_tree_group_sizes_are_balanced_and_sum_to_total(trees):
    group_sizes = estimators.get_tree_group_sizes(trees)
    assert sum(group_sizes) == trees and max(group_sizes) - min(group_sizes) <= 1


@pytest.mark.usefixtures("default_boosting")
def test_default_forest_bootstraps_each_tree_from_all_rows(default_training):
    train_df = default_training.development
    forest = estimators.fit_life_forest(default_training, train_df)
    sample_counts = [
        count for member in forest.members for count in get_root_sample_counts(member)
    ]
    assert sample_counts == pytest.approx([train_df.count()] * 300, rel=0.05)


def test_feature_space_matches_selected_features(spark, sample_dir, default_training):
    selected_df = (
        preparation.select_features(spark, sample_dir)
        .where("kept")
        .orderBy("feature_position")
    )
    assert list(default_training.space.names) == [
        row.feature for row in selected_df.collect()
    ]


def test_training_rejects_constant_readings(spark):
    df = make_dataframe(
        spark, "train_readings", [make_reading(1, 1, 1), make_reading(2, 2, 1)]
    )
    with pytest.raises(ValueError, match="nothing to learn"), TrainingSet.prepare(df):
        pass


def test_multi_group_forest_save_load_round_trip(strained, awkward_training, tmp_path):
    forest = estimators.fit_life_forest(awkward_training, awkward_training.rows)
    forest.save(Folder(strained, tmp_path))
    scored_df = forest.predict(
        awkward_training.space.assemble(awkward_training.rows), "before"
    )
    result = (
        Ensemble.load(Folder(strained, tmp_path)).predict(scored_df, "after").toPandas()
    )
    assert forest.tree_counts == [26, 25]
    assert result.before.between(0, 125).all() and (result.before == result.after).all()


def test_future_readings_of_held_out_engine_do_not_leak_into_predictions(spark):
    rows = make_degradation_readings(dict.fromkeys(range(5), 70), seed=0)
    rows = [
        row | {"sensor_1": None} if row["time_in_cycles"] == 1 else row for row in rows
    ]

    def predict_early_cycles(readings):
        settings = ExperimentSettings(n_estimators=3)
        with TrainingSet.prepare(
            make_dataframe(spark, "train_readings", readings), settings
        ) as training:
            forest = estimators.fit_life_forest(training, training.development)
            early_df = training.space.assemble(
                training.validation.where("time_in_cycles <= 30")
            )
            scored_df = estimators.with_predicted_rul(early_df, forest)
            return sorted(
                scored_df.select(
                    "unit_number", "time_in_cycles", "predicted_rul"
                ).collect()
            )

    baseline = predict_early_cycles(rows)
    for row in rows:
        if row["unit_number"] == baseline[0].unit_number and row["time_in_cycles"] > 30:
            row["sensor_1"] = 1e6
    assert predict_early_cycles(rows) == baseline


def test_risk_model_fits_when_all_labels_are_positive(spark):
    df = make_dataframe(
        spark, "train_readings", make_degradation_readings({1: 9, 2: 9, 3: 9}, seed=0)
    )
    with TrainingSet.prepare(df, ExperimentSettings(n_estimators=2)) as training:
        classifier = estimators.fit_risk_forest(training, training.development)
        scored_df = estimators.with_risk(
            training.space.assemble(training.validation), classifier
        )
        assert {row.risk for row in scored_df.collect()} == {1.0}


def test_tree_size_is_configurable(awkward_training):
    settings = ExperimentSettings(n_estimators=2, forest_depth=10, boosting_leaves=63)
    training = replace(awkward_training, settings=settings)
    fit_functions = estimators.fit_life_forest, estimators.fit_life_boosting
    members = (fit(training, training.rows).members[0] for fit in fit_functions)
    assert [max(tree.depth for tree in model.trees) for model in members] == [10, 5]


def test_default_boosting_runs_all_rounds_on_all_rows(
    default_training, default_boosting
):
    training = default_training
    ensemble = default_boosting.result()
    (model,) = ensemble.members
    assert get_root_sample_counts(model) == [training.development.count()] * 300
    assert all((tree.numNodes + 1) // 2 <= 31 for tree in model.trees)
    scored_df = estimators.with_predicted_rul(
        training.space.assemble(training.validation), ensemble
    )
    result = scored_df.select("rul", "predicted_rul").toPandas()
    assert normalized_rmse(result.rul, result.predicted_rul) < 0.6
