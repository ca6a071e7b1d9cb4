"""Build alerts, triage decisions, the work queue and its audit log from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearline.columns import UNIT
from wearline.operators import alerts, conformal, outliers, triage
from wearline.plans.inputs import (
    load_backtest_checkpoints,
    load_backtest_scores,
    load_recent_scores,
    load_training_failures,
)
from wearline.plans.uncertainty import backtest_policy
from wearline.session import run_concurrently, materialize
from wearline.settings import EXPERIMENT, LIMITS, OPERATIONS, DecisionLimits
from wearline.sinks import audit
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table


def persistent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's current threshold breach streak, to tell persistent risk from noise."""
    alert_state = alerts.get_alert_state(
        _load_model_outputs(spark, data_dir), LIMITS.threshold
    )
    return alert_state.select(
        UNIT, "cycle", "consecutive_alert_cycles", "persistent_alert"
    )


def alert_lead_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the persistent-alert rule on failed engines for lead time and premature alerts."""
    scores, failures = run_concurrently(
        spark,
        lambda: materialize(
            alerts.select_risk_series(load_backtest_scores(spark, data_dir))
        ),
        lambda: load_training_failures(spark, data_dir),
    )
    return alerts.replay_alerts(scores, failures, LIMITS.threshold)


def triage_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's triage action, reason and deadline in cycles."""
    return _load_triaged_engines(spark, data_dir).select(
        UNIT, "triage", *triage.Action._fields
    )


def work_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the whole fleet by priority, with safety overrides, shop slots and backlog.

    Publishes the queue and its ``short_list`` as CSV, sorted by queue position.
    """
    queue = triage.work_queue(_load_triaged_engines(spark, data_dir))
    with Folder.for_job(spark, output_dir, "queue").new_version() as staging:
        run_concurrently(
            spark,
            lambda: staging.write_csv("work_queue", queue.orderBy("queue_position")),
            lambda: staging.write_csv("short_list", triage.short_list(queue)),
        )
    return queue.select(
        UNIT, "queue_position", "triage", "priority_score", "capacity_status"
    )


def queue_head(
    spark: SparkSession, data_dir: str, size: int = triage.SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top ``size`` entries of the work queue with their supporting metrics."""
    return triage.short_list(
        triage.head_of_queue(_load_triaged_engines(spark, data_dir), size), size
    )


def capacity_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engines that need a shop slot but were not assigned one."""
    queue = triage.work_queue(_load_triaged_engines(spark, data_dir))
    backlog = queue.filter(col("capacity_status") == triage.BACKLOG)
    return backlog.select(
        UNIT,
        "queue_position",
        "triage",
        "priority_score",
        "target_action_within_cycles",
    )


def triage_capacity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engines by triage action and by capacity status."""
    return triage.workload(_load_triaged_engines(spark, data_dir))


def backlog_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned count, backlog size and priority cutoff for each shop capacity policy."""
    policies = read_table(spark, data_dir, "policy_options")
    return triage.backlog_by_policy(_load_triaged_engines(spark, data_dir), policies)


def decision_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_at: str | None = None,
) -> DataFrame:
    """Append this run's decisions to the audit log, then read them back and return them.

    Retries are idempotent if they pass the first attempt's ``created_at``: the run is logged once.
    """
    input_tables = {"fleet_scores": read_table(spark, data_dir, "fleet_scores")}
    run_metadata, queue = run_concurrently(
        spark,
        lambda: audit.stamp_run(input_tables, EXPERIMENT, OPERATIONS, created_at),
        lambda: triage.work_queue(_load_triaged_engines(spark, data_dir)),
    )
    logged = audit.log_decisions(
        queue, Folder.for_job(spark, output_dir, "decision-log"), run_metadata
    )
    return logged.select(
        UNIT, "queue_position", "triage", "priority_score", "run_id", "created_at"
    )


def calibrated_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work queue with limits fitted on the backtest instead of the preset limits.

    Risk calibration, threshold, interval radius and outlier limit are all fitted on engines held
    out from the monitoring service's training. Calibration and threshold need two such engines.
    With fewer, ``calibrated`` is false and ``risk`` is the raw score. ``preset_limits`` lists the
    limits that could not be fitted and fell back to their preset values.
    """
    checkpoints = materialize(load_backtest_checkpoints(spark, data_dir))
    policy, interval, outlier_limit = run_concurrently(
        spark,
        lambda: backtest_policy(checkpoints),
        lambda: conformal.compute_conformal_radius(
            checkpoints, OPERATIONS.interval_alpha
        ),
        lambda: outliers.outlier_limit(load_backtest_scores(spark, data_dir)),
    )
    is_calibrated = policy.policy_engines > 0
    fitted_limits = {
        "threshold": policy.threshold if is_calibrated else None,
        "radius": interval.radius,
        "ood_threshold": outlier_limit,
    }
    fallback_names = [name for name, value in fitted_limits.items() if value is None]
    limits = DecisionLimits(
        **fitted_limits | {name: getattr(LIMITS, name) for name in fallback_names}
    )
    scores = _load_model_outputs(spark, data_dir)
    if is_calibrated:
        scores = policy.calibrator.replace_risk(scores)
    else:
        scores = scores.withColumnRenamed("risk", "raw_risk").withColumn(
            "risk", col("raw_risk")
        )
    metadata_columns = {
        "calibrated": lit(is_calibrated),
        "preset_limits": lit(",".join(fallback_names)),
    }
    return triage.work_queue(triage.triage_scores(scores, limits)).withColumns(
        metadata_columns
    )


def _load_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    recent_scores = load_recent_scores(spark, data_dir, OPERATIONS.persistence_window)
    return recent_scores.drop("score_id", "rul_estimate")


def _load_triaged_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.triage_scores(_load_model_outputs(spark, data_dir))
