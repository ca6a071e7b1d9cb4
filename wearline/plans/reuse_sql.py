"""The saved-run queries in DuckDB SQL."""

from wearline.plans.inputs_sql import FAILURES, NULL_COUNT_EXPR, TRUTH
from wearline.plans.scoring_sql import leaves_cte, outlier_scores_cte
from wearline.plans.uncertainty_sql import calibrated, reliability_curve_sql

_FORESTS = "'rul_forest', 'risk_forest'"
_AT_CHECKPOINT = "life IN (0, 10, 20, 30, 45, 60, 90, 120)"


def _predictions_ctes(name: str) -> str:
    """Build ``predicted_calibrated``: readings with predicted RUL, raw ``risk`` and calibrated risk."""
    return f"""fit AS (SELECT raw_risk AS x, calibrated_risk AS y FROM calibration_knots),
        predicted AS (
            SELECT * FROM {name} JOIN (
                SELECT reading_id,
                    greatest(0, avg(node_value) FILTER (model_name = 'rul_forest'))
                        AS predicted_rul,
                    avg(node_value) FILTER (model_name = 'risk_forest') AS risk
                FROM {name}_leaves GROUP BY reading_id) USING (reading_id)),
        {calibrated("predicted")}"""


TRIAGE_WITH_SAVED_RUN = f"""
    WITH RECURSIVE {outlier_scores_cte("fleet", _FORESTS + ", 'outlier_forest'")}, {_predictions_ctes("fleet")},
    gate AS (
        SELECT unit_number, bool_or(faulty) AS blocked FROM (
            SELECT unit_number, {NULL_COUNT_EXPR} > 0 OR coalesce(time_in_cycles <= lag(time_in_cycles)
                OVER (PARTITION BY unit_number ORDER BY reading_id), false) AS faulty
            FROM fleet)
        GROUP BY unit_number),
    recent AS (
        SELECT *, row_number() OVER w AS age,
            bool_and(rounded_risk >= maintenance_threshold) OVER w AS unbroken
        FROM predicted_calibrated JOIN fleet_strangeness USING (reading_id)
            JOIN gate USING (unit_number), saved_run
        WHERE NOT blocked WINDOW w AS (PARTITION BY unit_number ORDER BY time_in_cycles DESC)
        QUALIFY age <= persistence_window),
    conditions AS (
        SELECT * EXCLUDE (blocked), greatest(0, predicted_rul - interval_radius) AS low,
            (sum(unbroken::INT) OVER (PARTITION BY unit_number))::INT AS alert_cycles
        FROM recent QUALIFY age = 1)
    SELECT unit_number, blocked, predicted_rul, low AS rul_lower_90, c.risk AS raw_risk,
        rounded_risk AS risk, ood_score, alert_cycles,
        CASE WHEN blocked THEN NULL
            WHEN ood_score < ood_threshold THEN 'MANUAL_REVIEW'
            WHEN low <= critical_rul_cycles OR rounded_risk >= critical_risk THEN 'CRITICAL'
            WHEN low <= expedited_rul_cycles OR rounded_risk >= expedited_risk THEN 'EXPEDITED'
            WHEN alert_cycles >= persistent_cycles THEN 'PLANNED'
            WHEN low <= planned_rul_cycles OR rounded_risk >= maintenance_threshold THEN 'MONITOR'
            ELSE 'ROUTINE' END AS triage,
        100 * rounded_risk + 2 * greatest(0, planned_rul_cycles - low) + 5 * alert_cycles
            + if(ood_score < ood_threshold, 50, 0) AS priority_score
    FROM gate LEFT JOIN conditions c USING (unit_number)"""

VALIDATE_SAVED_RUN = f"""
    WITH RECURSIVE {leaves_cte("fleet", _FORESTS)}, {_predictions_ctes("fleet")}, {TRUTH},
    lives AS (
        SELECT *, rul + max(time_in_cycles) OVER (PARTITION BY unit_number) - time_in_cycles AS life
        FROM predicted_calibrated JOIN truth USING (unit_number)),
    checkpoints AS (
        SELECT *, abs(predicted_rul - life) AS error, (life <= maintenance_horizon)::INT AS due
        FROM lives, saved_run WHERE {_AT_CHECKPOINT})
    SELECT date_trunc('month', make_timestamp(epoch_us(recorded_at)))::DATE AS month_start,
        count(*) AS points, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse,
        avg((error <= interval_radius)::INT) AS coverage,
        coverage >= min(minimum_interval_coverage) AS coverage_ok,
        avg((risk - due) ** 2) AS brier_raw, avg((calibrated_risk - due) ** 2) AS brier_calibrated
    FROM checkpoints GROUP BY month_start"""

DEPLOYED_RELIABILITY_CURVES = f"""
    WITH RECURSIVE {leaves_cte("train", _FORESTS)}, {_predictions_ctes("train")}, {FAILURES},
    checkpoints AS (
        SELECT round(risk, 12) AS raw_value, round(calibrated_risk, 12) AS calibrated_value,
            failure_cycle - time_in_cycles AS life, (life <= maintenance_horizon)::INT AS due
        FROM predicted_calibrated JOIN failures USING (unit_number), saved_run
        WHERE {_AT_CHECKPOINT})
    SELECT 'raw' AS curve, * FROM (WITH {reliability_curve_sql("checkpoints", "raw_value")})
    UNION ALL
    SELECT 'calibrated', * FROM (WITH {reliability_curve_sql("checkpoints", "calibrated_value")})"""
