"""Uncertainty of logged predictions: remaining useful life (RUL) intervals and risk calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.columns import CYCLE, UNIT
from wearline.functions.literals import create_literal_df
from wearline.operators import conformal, economics, metrics, scores, splits
from wearline.operators.calibration import (
    Calibrator,
    RiskPolicy,
    choose_risk_policy,
    tally_by_risk,
)
from wearline.plans.inputs import (
    load_backtest_checkpoints,
    load_latest_fleet_scores,
    load_fleet_predictions,
    scored_cycles,
)
from wearline.session import materialize
from wearline.settings import OPERATIONS
from wearline.sources.tables import read_table

# Decimal places used when comparing calibrated risks from the score log with a threshold.
_POLICY_DECIMALS = 9


def conformal_radius(
    spark: SparkSession, data_dir: str, alpha: float = OPERATIONS.interval_alpha
) -> DataFrame:
    """Compute the RUL interval radius from the residuals on held-out checkpoints."""
    result = conformal.compute_conformal_radius(
        load_backtest_checkpoints(spark, data_dir), alpha
    )
    schema = "calibration_points bigint, residual_rank bigint, radius double"
    return create_literal_df(spark, [result], schema).withColumn(
        "interval_width", 2 * col("radius")
    )


def approx_conformal_radius(
    spark: SparkSession, data_dir: str, alpha: float = OPERATIONS.interval_alpha
) -> DataFrame:
    """Approximate the radius with a quantile sketch. Any error only widens the intervals."""
    num_points, _, radius = conformal.sketched_radius(
        load_backtest_checkpoints(spark, data_dir), alpha
    )
    return create_literal_df(
        spark, [(num_points, radius)], "calibration_points bigint, radius double"
    )


def rul_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's 90% interval, flagging lower bounds within the planning horizon."""
    checkpoints = load_backtest_checkpoints(spark, data_dir)
    radius = conformal.compute_conformal_radius(
        checkpoints, OPERATIONS.interval_alpha
    ).radius
    fleet_scores = load_latest_fleet_scores(spark, data_dir).select(
        UNIT, "cycle", "predicted_rul"
    )
    within_horizon = col("rul_lower_90") <= OPERATIONS.planned_rul_cycles
    return conformal.with_prediction_interval(fleet_scores, radius).withColumn(
        "within_horizon", within_horizon
    )


def interval_coverage_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of the RUL intervals for each policy's coverage target."""
    return conformal.coverage_by_policy(
        load_fleet_predictions(spark, data_dir),
        load_backtest_checkpoints(spark, data_dir),
        read_table(spark, data_dir, "policy_options"),
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from raw risk to failure rate on held-out checkpoints."""
    risk_counts = materialize(tally_by_risk(load_backtest_checkpoints(spark, data_dir)))
    return Calibrator.fit(risk_counts).apply(risk_counts)


def calibrated_fleet_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged fleet risk score with its calibrated value."""
    calibrator = Calibrator.fit(
        tally_by_risk(load_backtest_checkpoints(spark, data_dir))
    )
    return calibrator.apply(scored_cycles(spark, data_dir).select(UNIT, CYCLE, "risk"))


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw risk with the observed failure rate in six equal-frequency bins."""
    checkpoints = load_backtest_checkpoints(spark, data_dir).select(
        "risk", "maintenance_due"
    )
    return metrics.reliability_curve(materialize(checkpoints), "risk")


def calibrated_reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibrated reliability curve on engines not used to fit the calibrator."""
    checkpoints = _assign_split_roles(
        materialize(load_backtest_checkpoints(spark, data_dir))
    )
    is_calibration = col("assurance_role") == splits.CALIBRATION
    calibrator = Calibrator.fit(
        tally_by_risk(checkpoints.filter(is_calibration)), _POLICY_DECIMALS
    )
    calibrated = calibrator.apply(checkpoints.filter(~is_calibration))
    return metrics.reliability_curve(calibrated, "calibrated_risk")


def calibrated_risk_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate on half of the held-out engines and choose the threshold on the other half.

    Returns an empty DataFrame if either half has no engines.
    """
    return _policy_to_df(
        spark, backtest_policy(materialize(load_backtest_checkpoints(spark, data_dir)))
    )


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated policy and the ``fleet_value`` it would have earned."""
    policy = backtest_policy(materialize(load_backtest_checkpoints(spark, data_dir)))
    fleet_scores = policy.calibrator.replace_risk(
        load_latest_fleet_scores(spark, data_dir)
    )
    truth = read_table(spark, data_dir, "fleet_truth")
    value_df = economics.decision_value(
        scores.build_predictions(fleet_scores, truth, policy.threshold)
    )
    fleet_value = value_df.select("expected_value").scalar()
    return _policy_to_df(spark, policy).withColumn("fleet_value", fleet_value)


def backtest_policy(checkpoints: DataFrame) -> RiskPolicy:
    """Choose a risk policy by splitting the backtest engines into calibration and policy halves."""
    return choose_risk_policy(
        _assign_split_roles(checkpoints), decimals=_POLICY_DECIMALS
    )


def _assign_split_roles(checkpoints: DataFrame) -> DataFrame:
    roles = splits.assign_assurance_roles(checkpoints.select(UNIT).distinct())
    return materialize(checkpoints.join(roles, UNIT))


def _policy_to_df(spark: SparkSession, policy: RiskPolicy) -> DataFrame:
    column_types = {
        "calibration_engines": "bigint",
        "policy_engines": "bigint",
        "brier_raw": "double",
        "brier_isotonic": "double",
        "threshold_pct": "int",
        "policy_value": "bigint",
    }
    rows = (
        [[getattr(policy, name) for name in column_types]]
        if policy.policy_engines
        else []
    )
    return create_literal_df(
        spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
