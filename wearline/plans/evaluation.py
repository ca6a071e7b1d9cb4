"""Evaluate logged predictions by remaining useful life (RUL) error and expected monetary value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from wearline.functions.numeric import floor_at_zero
from wearline.operators import dashboard, economics, metrics
from wearline.plans.inputs import load_backtest_checkpoints, load_fleet_predictions
from wearline.session import materialize
from wearline.settings import EXPERIMENT, LIMITS
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table


def endpoint_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = LIMITS.threshold,
) -> DataFrame:
    """Return each engine's latest prediction, decision and ground truth, and write them to CSV."""
    predictions = materialize(load_fleet_predictions(spark, data_dir, threshold))
    with Folder.for_job(spark, output_dir, "predictions").new_version() as staging:
        staging.write_csv("predictions", predictions)
    return predictions


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet RUL error metrics, including a score that penalizes late predictions more."""
    predictions = load_fleet_predictions(spark, data_dir)
    error_metrics = metrics.regression_metrics(
        predictions, "rul_actual", "rul_predicted"
    )
    return error_metrics.withColumnRenamed("points", "engines")


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service's two RUL models on held-out checkpoints and flag the better one."""
    estimates_by_model = create_map(
        lit(metrics.FOREST), "rul_estimate", lit(metrics.BOOSTING), "rul_challenger"
    )
    candidates = load_backtest_checkpoints(spark, data_dir).select(
        "rul_raw", explode(estimates_by_model).alias("model_name", "estimate")
    )
    predictions = candidates.withColumn("predicted_rul", floor_at_zero(col("estimate")))
    return metrics.compare_models(predictions)


def maintenance_value(
    spark: SparkSession, data_dir: str, threshold: float = LIMITS.threshold
) -> DataFrame:
    """Compute the expected value of the fleet's maintenance decisions at the given threshold."""
    return economics.decision_value(
        load_fleet_predictions(spark, data_dir, threshold)
    ).select(
        lit(threshold).alias("threshold"),
        lit(EXPERIMENT.maintenance_horizon).alias("horizon"),
        "*",
    )


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current policy's settings and results to one metric per row for reporting."""
    summary = maintenance_value(spark, data_dir)
    return summary.unpivot([], summary.columns, "figure", "amount")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engines by actual and predicted maintenance label, including zero counts."""
    return economics.confusion_matrix(load_fleet_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each threshold's expected value on held-out checkpoints and flag the best one."""
    return economics.sweep_thresholds(
        load_backtest_checkpoints(spark, data_dir), "risk"
    )


def best_threshold_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes expected value for each policy's costs and horizon."""
    policies = read_table(spark, data_dir, "policy_options")
    return economics.best_threshold_by_policy(
        load_backtest_checkpoints(spark, data_dir), policies
    )


def maintenance_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engines that needed or were flagged for maintenance by descending risk."""
    return dashboard.maintenance_cases(load_fleet_predictions(spark, data_dir))


def prediction_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engines by actual RUL and by risk for the RUL, risk and parity charts."""
    return dashboard.prediction_rankings(load_fleet_predictions(spark, data_dir))
