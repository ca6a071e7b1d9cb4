"""Fleet scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.columns import CYCLE, READING_ID, UNIT
from wearline.functions.numeric import to_indicator
from wearline.learning.saved_models import load_models
from wearline.operators import dashboard, features, forests, outliers
from wearline.session import run_concurrently, materialize
from wearline.sinks.dashboard_export import write_dashboard
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table


def score_fleet_readings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict RUL, risk and the maintenance decision for every fleet reading."""
    models, _ = load_models(spark, model_dir or data_dir)
    readings = read_table(spark, data_dir, "fleet_readings")
    features_df = features.with_model_features(readings, models.features)
    decision = to_indicator(col("risk") >= models.threshold).alias(
        "maintenance_predicted"
    )
    return models.score(features_df).select(
        READING_ID, UNIT, CYCLE, "predicted_rul", "risk", decision
    )


def score_endpoint_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engine's latest outlier score, flagged if below the training 1st percentile."""
    forest = forests.build_isolation_forest(read_table(spark, data_dir, "model_nodes"))

    def compute_threshold() -> float | None:
        readings = read_table(spark, data_dir, "train_readings")
        features_df = features.with_model_features(readings, forest.features)
        return outliers.outlier_limit(forests.with_outlier_score(features_df, forest))

    def score_latest_readings() -> DataFrame:
        readings = read_table(spark, data_dir, "fleet_readings")
        latest_features = features.compute_recent_features(readings, forest.features)
        scored = forests.with_outlier_score(latest_features, forest)
        return materialize(scored.select(UNIT, CYCLE, "ood_score"))

    threshold, scores = run_concurrently(
        spark, compute_threshold, score_latest_readings
    )
    return outliers.with_outlier_flag(scores, threshold)


def saved_feature_importance(
    spark: SparkSession, data_dir: str, count: int = dashboard.TOP_FEATURES
) -> DataFrame:
    """Return the saved RUL forest's top features by importance."""
    nodes = read_table(spark, data_dir, "model_nodes")
    return forests.get_top_features(
        forests.feature_importance(nodes, forests.RUL_FOREST), count
    )


def export_fleet_dashboard(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each engine's current state and recent trend for the dashboard, and return them.

    Only the displayed readings are scored. A rerun replaces the previous export once the new one
    is complete.
    """
    models, metrics = load_models(spark, model_dir or data_dir)
    readings = read_table(spark, data_dir, "fleet_readings")
    recent_features = features.compute_recent_features(
        readings, models.features, dashboard.HISTORY_LENGTH
    )
    engine_records = materialize(
        dashboard.build_engine_records(
            models.score(recent_features),
            read_table(spark, data_dir, "fleet_truth"),
            models.threshold,
            models.settings.maintenance_horizon,
        )
    )
    with Folder.for_job(spark, output_dir, "dashboard").new_version() as staging:
        write_dashboard(staging, engine_records, models, metrics, dataset=data_dir)
    return engine_records
