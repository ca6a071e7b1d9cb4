"""Drift and outlier monitoring for the fleet, and the release gate for recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from wearline.columns import MEASUREMENTS, UNIT
from wearline.functions.literals import create_literal_df
from wearline.functions.numeric import count_nulls, to_indicator
from wearline.operators import drift, features, forests, metrics, outliers, quality
from wearline.operators.release import Evidence, decide_release
from wearline.operators.statistics import profile_columns
from wearline.plans.inputs import (
    load_backtest_scores,
    load_latest_fleet_scores,
    load_fleet_predictions,
)
from wearline.session import run_concurrently, materialize
from wearline.settings import LIMITS
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table


def drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training-to-fleet drift per non-constant signal and write it as CSV, highest first."""
    baseline = drift.signal_baseline(read_table(spark, data_dir, "train_readings"))
    report = drift.measure_drift(
        read_table(spark, data_dir, "fleet_readings"), baseline
    )
    with Folder.for_job(spark, output_dir, "drift").new_version() as staging:
        staging.write_csv("drift_report", report)
    return report


def approx_drift_report(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute drift using approximate training deciles as bin edges, and report the edges too."""
    baseline = drift.signal_baseline(
        read_table(spark, data_dir, "train_readings"), rank_error
    )
    counts = drift.bin_counts(read_table(spark, data_dir, "fleet_readings"), baseline)
    return drift.stability(counts, baseline)


def top_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for the saved RUL forest's most important raw and rolling features."""
    nodes = read_table(spark, data_dir, "model_nodes")
    importance = forests.feature_importance(nodes, forests.RUL_FOREST)
    top_features = forests.get_top_features(importance, drift.WATCHED_FEATURES)
    feature_names = [row.feature for row in top_features.select("feature").collect()]
    training, fleet = (
        features.with_model_features(read_table(spark, data_dir, table), feature_names)
        for table in ("train_readings", "fleet_readings")
    )
    return drift.feature_drift(training, fleet, feature_names)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag latest engine scores below the backtest's 1st percentile and add the outlier rate."""
    threshold, latest_scores = run_concurrently(
        spark,
        lambda: outliers.outlier_limit(load_backtest_scores(spark, data_dir)),
        lambda: materialize(
            load_latest_fleet_scores(spark, data_dir).select(UNIT, "ood_score")
        ),
    )
    flagged = outliers.with_outlier_flag(latest_scores, threshold)
    return flagged.withColumn("ood_rate", flagged.agg(outliers.outlier_rate()).scalar())


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to hold recommendations based on drift, outliers, coverage or data quality."""
    readings = read_table(spark, data_dir, "fleet_readings")

    def compute_max_psi() -> float | None:
        training = read_table(spark, data_dir, "train_readings")
        baseline = drift.learn_baseline(
            training, profile_columns(training, MEASUREMENTS)
        )
        return drift.measure_drift(readings, baseline).agg(F.max("psi")).first()[0]

    def compute_outlier_rate_and_coverage() -> tuple[float | None, float | None]:
        flagged = outliers.with_outlier_flag(
            load_latest_fleet_scores(spark, data_dir), LIMITS.ood_threshold
        )
        with_truth = flagged.join(
            read_table(spark, data_dir, "fleet_truth"), UNIT, "left"
        )
        within_interval = F.abs(col("rul") - col("predicted_rul")) <= LIMITS.radius
        return with_truth.agg(
            outliers.outlier_rate(), avg(to_indicator(within_interval))
        ).first()

    def has_quality_failures() -> bool:
        has_nulls = not readings.filter(count_nulls(MEASUREMENTS) > 0).isEmpty()
        return has_nulls or not quality.order_breaks(readings).isEmpty()

    max_psi, rates, quality_failed = run_concurrently(
        spark, compute_max_psi, compute_outlier_rate_and_coverage, has_quality_failures
    )
    evidence = Evidence(max_psi, *rates, quality_failed)
    return create_literal_df(
        spark,
        [(*decide_release(evidence), max_psi, *rates)],
        "release_status string, release_reasons array<string>, "
        "max_psi double, ood_rate double, coverage double",
    )


def model_card_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release status, error metrics and interval coverage for the model card."""
    gate_result = release_gate(spark, data_dir).first()
    predictions = load_fleet_predictions(spark, data_dir)
    return metrics.regression_metrics(
        predictions, "rul_actual", "rul_predicted"
    ).select(
        lit(gate_result.release_status).alias("release_status"),
        col("points").alias("engines"),
        *metrics.ERROR_METRICS,
        lit(gate_result.coverage).cast("double").alias("coverage"),
    )
