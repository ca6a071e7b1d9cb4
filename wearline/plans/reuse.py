"""Inference and validation with a saved operational run, without retraining.

``model_dir`` is the run's output directory, or a directory containing its three tables. It
defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt

from wearline.columns import UNIT
from wearline.functions.dates import utc_month
from wearline.functions.numeric import to_indicator
from wearline.learning.saved_runs import SavedRun, assess, load_run
from wearline.operators import features, labels, metrics, quality, triage
from wearline.operators.calibration import RISK_DECIMALS
from wearline.operators.joins import lookup_join
from wearline.plans.inputs import load_training_failures
from wearline.plans.operations import DECISION_LOG, GATE
from wearline.session import run_concurrently, materialize
from wearline.sinks import audit
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table


def triage_with_saved_run(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    created_at: str | None = None,
) -> DataFrame:
    """Validate, score and triage new telemetry using a saved run's models and thresholds.

    Returns every engine; those ``blocked`` by the quality gate have null scores. Writes the blocked
    engines with their reasons, the work queue, and a decision log with the saved run's ID. Logging
    is idempotent if a retry passes the first attempt's ``created_at``.
    """
    readings = read_table(spark, data_dir, "fleet_readings")
    run, blocked = run_concurrently(
        spark,
        lambda: load_run(spark, model_dir or data_dir),
        lambda: materialize(
            quality.blocked_engines(quality.run_engine_checks(readings))
        ),
    )
    output = Folder.for_job(spark, output_dir, "triage")
    with (output / GATE).new_version() as staging:
        staging.write_csv("blocked_engines", blocked)

    valid_readings = lookup_join(readings, blocked.select(UNIT), [UNIT], "anti")
    tables = {"fleet_readings": readings}
    queue, triage_stamp = run_concurrently(
        spark,
        lambda: triage.work_queue(
            materialize(assess(run, valid_readings)), run.settings
        ),
        lambda: audit.stamp_run(tables, run.experiment, run.settings, created_at),
    )
    with (output / "queue").new_version() as staging:
        staging.write_csv("work_queue", queue.orderBy("queue_position"))
    log_stamp = triage_stamp._replace(run_id=run.run_id)
    audit.log_decisions(
        queue, output / DECISION_LOG, log_stamp, f"{run.run_id}-{triage_stamp.run_id}"
    )

    triaged_rows = queue.select(
        UNIT,
        lit(False).alias("blocked"),
        *("predicted_rul", "rul_lower_90", "raw_risk", "risk", "ood_score"),
        col("consecutive_alert_cycles").alias("alert_cycles"),
        "triage",
        triage.priority(run.settings).alias("priority_score"),
    )
    blocked_rows = blocked.select(UNIT, lit(True).alias("blocked"))
    return triaged_rows.unionByName(blocked_rows, allowMissingColumns=True)


def validate_saved_run(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a saved run's accuracy, interval coverage and calibration on the fleet by month.

    Scores readings at fixed RUL checkpoints, for engines that have ground truth.
    """
    run = load_run(spark, model_dir or data_dir)
    readings = read_table(spark, data_dir, "fleet_readings")
    last_cycles = labels.failures(readings).join(
        read_table(spark, data_dir, "fleet_truth"), UNIT
    )
    failures = last_cycles.select(
        UNIT, (col("failure_cycle") + col("rul")).alias("failure_cycle")
    )
    error = F.abs(col("predicted_rul") - col("rul_raw"))
    coverage = avg(to_indicator(error <= run.limits.radius))
    return (
        _score_checkpoints(run, readings, materialize(failures))
        .groupBy(utc_month("recorded_at").alias("month_start"))
        .agg(
            count("*").alias("points"),
            avg(error).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            coverage.alias("coverage"),
            (coverage >= run.settings.minimum_interval_coverage).alias("coverage_ok"),
            metrics.brier_score("raw_risk").alias("brier_raw"),
            metrics.brier_score("risk").alias("brier_calibrated"),
        )
    )


def deployed_reliability_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare a saved run's raw and calibrated risk with observed failure rates.

    The run-to-failure engines in ``data_dir`` must not overlap with the run's training engines.
    """
    run = load_run(spark, model_dir or data_dir)
    readings = read_table(spark, data_dir, "train_readings")
    scored = _score_checkpoints(
        run, readings, load_training_failures(spark, data_dir), trim=True
    )
    risk_columns = (
        F.round(name, RISK_DECIMALS).alias(name) for name in ("raw_risk", "risk")
    )
    return metrics.reliability_curves(
        materialize(scored.select("maintenance_due", *risk_columns))
    )


def _score_checkpoints(
    run: SavedRun, readings: DataFrame, failures: DataFrame, trim: bool = False
) -> DataFrame:
    """Score the readings at the RUL checkpoints.

    With ``trim``, rolling features are computed only over the checkpoints' lookback windows. This
    requires one failure per engine.
    """
    if trim:
        lookbacks = materialize(
            labels.compute_checkpoint_lookbacks(readings, failures, features.LOOKBACK)
        )
        window_readings = labels.filter_checkpoint_windows(
            labels.with_labels(readings, run.experiment, lookbacks)
        )
        labelled = features.with_model_features(window_readings, run.features)
    else:
        features_df = features.with_model_features(readings, run.features)
        labelled = labels.with_labels(features_df, run.experiment, failures)
    return run.predict(labels.filter_at_checkpoints(labelled))
