"""Models trained on binned rows for large tables must match the quality of Spark ML models."""

import gc
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tests.support import normalized_rmse
from wearline.learning import estimators
from wearline.learning.ensemble import Ensemble
from wearline.learning.training import FeatureSpace, TrainingSet
from wearline.session import MIN_BINNED_ROWS, MIN_SEGMENT_ROWS, tune_for_wide_rows
from wearline.settings import ExperimentSettings
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table

ROWS = 6_000
FEATURE_SPACE = FeatureSpace(("wear", "heat", "mode", "noise", "still"), (0.0,) * 5)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every training table as large."""
    session = tune_for_wide_rows(spark.newSession())
    session.conf.set(MIN_BINNED_ROWS, 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 400)
    return session


@pytest.fixture(scope="module")
def training(large):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(ROWS, 3)), columns=["wear", "heat", "noise"])
    pdf = pdf.assign(mode=rng.integers(3, size=ROWS) * 1.0, still=1.0)
    rul = 70 - 30 * pdf.wear + 8 * pdf.heat * pdf["mode"] + rng.normal(0, 9, ROWS)
    pdf["rul"] = rul.clip(0, 125).astype(int)
    pdf["maintenance_due"] = (pdf.rul <= 30).astype("int32")
    pdf["weight"] = np.where(pdf.maintenance_due, 4.0, 0.5)
    return TrainingSet(
        large.createDataFrame(pdf), FEATURE_SPACE, ROWS, 1, ExperimentSettings()
    )


def forbid_spark_ml_tree_fit(monkeypatch):
    """Fail the test if Spark ML fits a tree model, which caches its own copy of the rows."""
    for estimator in (RandomForestRegressor, RandomForestClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator, "fit", lambda *_: pytest.fail("The rows were not binned")
        )


@pytest.fixture
def no_wide_copies(monkeypatch):
    forbid_spark_ml_tree_fit(monkeypatch)


def with_n_estimators(training, n_estimators):
    return replace(training, settings=ExperimentSettings(n_estimators=n_estimators))


def get_root_weights(ensemble):
    trees = (tree for member in ensemble.members for tree in member.trees)
    return [tree._java_obj.rootNode().impurityStats().count() for tree in trees]


def assert_models_match(training, actual, expected):
    expected = Ensemble((expected.fit(FEATURE_SPACE.assemble(training.rows)),))
    scored_df = expected.predict(
        actual.predict(FEATURE_SPACE.assemble(training.rows), "grown"), "expected"
    )
    predictions = scored_df.select("grown", "expected").toPandas()
    assert np.allclose(predictions.grown, predictions.expected, rtol=0, atol=1e-9)
    assert actual.feature_importances() == pytest.approx(expected.feature_importances())


@pytest.mark.usefixtures("no_wide_copies")
def test_life_forest_bootstraps_from_all_rows_and_releases_cache(large, training):
    cached_rdd_ids = set(large.sparkContext._jsc.getPersistentRDDs())
    configured = with_n_estimators(training, 51)
    forest, refitted = (
        estimators.fit_life_forest(configured, training.rows) for _ in range(2)
    )
    root_weights = get_root_weights(forest)
    assert (
        root_weights == pytest.approx([ROWS] * 51, rel=0.05)
        and len(set(root_weights)) > 35
    )
    assert forest.feature_importances() == refitted.feature_importances()
    assert set(large.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.usefixtures("no_wide_copies")
def test_risk_forest_balances_class_weights(training):
    (forest,) = estimators.fit_risk_forest(
        with_n_estimators(training, 10), training.rows
    ).members
    root_stats = [
        list(tree._java_obj.rootNode().impurityStats().stats()) for tree in forest.trees
    ]
    assert np.mean(root_stats, axis=0) == pytest.approx([ROWS / 2] * 2, rel=0.05)


@pytest.mark.usefixtures("no_wide_copies")
@pytest.mark.parametrize("due", [0, 1])
def test_risk_forest_fits_single_class_data(training, due):
    df = training.rows.where(f"maintenance_due = {due}")
    forest = estimators.fit_risk_forest(with_n_estimators(training, 2), df)
    scored_df = estimators.with_risk(FEATURE_SPACE.assemble(df), forest)
    assert [row.risk for row in scored_df.select("risk").distinct().collect()] == [due]


def make_full_tree(depth, num_features):
    return {
        node: (node % num_features, 10 + node % 12, 2 * node + 1)
        for node in range(2**depth - 1)
    }


def make_random_blocks(num_blocks, block_size, scale=1):
    rng = np.random.default_rng(1)
    bins = rng.integers(32, size=(num_blocks, 7, block_size), dtype=np.uint8)
    targets = rng.integers(126, size=(num_blocks, 1, block_size)) * float(scale)
    return [((0, i), bins[i], targets[i]) for i in range(num_blocks)]


@pytest.mark.parametrize("segment_rows", [20, 20_000])
def test_large_table_features_match_default_without_shuffle_after_window(
    spark, sample_dir, monkeypatch, segment_rows
):
    plans, original_write = [], Folder.write_table

    def record_plan_and_write(folder, name, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(folder, name, df)

    def collect_features(session):
        with TrainingSet.prepare(
            read_table(session, sample_dir, "train_readings")
        ) as prepared:
            return prepared.rows.orderBy("reading_id").toArrow()

    session = spark.newSession()
    session.conf.set(MIN_BINNED_ROWS, 0)
    session.conf.set(MIN_SEGMENT_ROWS, segment_rows)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(Folder, "write_table", record_plan_and_write)
    assert collect_features(session).equals(collect_features(spark))
    after_window, _, _ = plans[0].partition("Window")
    assert "Exchange" not in after_window


def test_fits_that_saturate_cluster_run_sequentially(training):
    active_fits = []

    def fit():
        active_fits.append(None)
        time.sleep(0.05)
        concurrency = len(active_fits)
        active_fits.pop()
        return concurrency

    assert replace(training, row_count=10**9).run_fits(fit, fit, fit) == [1, 1, 1]


@pytest.fixture(scope="module")
def engines(large, sample_dir):
    """Yield a training set with held-out engines and a row count inflated to cluster scale."""
    readings_df = read_table(large, sample_dir, "train_readings")
    with TrainingSet.prepare(
        readings_df, ExperimentSettings(n_estimators=3, forest_depth=2)
    ) as prepared:
        yield replace(prepared, row_count=10**9)


def test_each_pooled_engine_is_written_to_single_file(large, sample_dir, monkeypatch):
    monkeypatch.setattr("wearline.learning.training._MIN_FILE_ROWS", 2_000)
    readings_df = read_table(large, sample_dir, "train_readings")
    other_columns = readings_df.drop("unit_number").columns
    pooled_df = readings_df.selectExpr(
        "concat('7/', unit_number) AS unit_number", *other_columns
    )
    with TrainingSet.prepare(pooled_df) as prepared:
        engine_files_df = prepared.rows.select(
            "unit_number", "_metadata.file_name"
        ).distinct()
        assert engine_files_df.count() == prepared.engine_count
        assert prepared.rows.count() == readings_df.count()


def compute_prediction_error(pdf, label_col, prediction_col="predicted_rul"):
    labeled_pdf = pdf.dropna(subset=label_col)
    return normalized_rmse(labeled_pdf[label_col], labeled_pdf[prediction_col])
