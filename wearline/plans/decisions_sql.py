"""DuckDB SQL reference implementations of the alert, triage and queue queries."""

from wearline.plans.inputs_sql import BACKTEST, FAILURES, SCORES
from wearline.plans.monitoring_sql import OUTLIER_LIMIT
from wearline.plans.uncertainty_sql import RADIUS, RISK_POLICY, calibrated


def _queue_ctes(scores_table: str) -> str:
    """Build the ``triaged`` and ``queue`` CTEs from per-cycle scores and a one-row ``limits``."""
    return f"""recent AS (
            SELECT *,
                row_number() OVER (PARTITION BY unit_number ORDER BY time_in_cycles DESC) AS age,
                bool_and(risk >= threshold)
                    OVER (PARTITION BY unit_number ORDER BY time_in_cycles DESC) AS unbroken
            FROM {scores_table}, limits QUALIFY age <= 5),
        conditions AS (
            SELECT *, time_in_cycles AS cycle, greatest(0, rul_estimate - radius) AS rul_lower_90,
                ood_score < ood_threshold AS out_of_distribution,
                (sum(unbroken::INT) OVER (PARTITION BY unit_number))::INT
                    AS consecutive_alert_cycles,
                consecutive_alert_cycles >= 3 AS persistent_alert
            FROM recent QUALIFY age = 1),
        actions (triage, reason, target_action_within_cycles) AS (VALUES
            ('MANUAL_REVIEW', 'Out-of-distribution safety override', 0),
            ('CRITICAL', 'Conservative RUL or risk crossed critical limit', 0),
            ('EXPEDITED', 'Short conservative RUL or elevated calibrated risk', 3),
            ('PLANNED', 'Persistent maintenance threshold breach', 14),
            ('MONITOR', 'Single-cycle signal awaiting persistence', 30),
            ('ROUTINE', 'No operational trigger', NULL)),
        triaged AS (
            SELECT *, 100 * risk + 2 * greatest(0, 30 - rul_lower_90) + 5 * consecutive_alert_cycles
                    + if(out_of_distribution, 50, 0) AS priority,
                round(priority, 6) AS priority_score
            FROM conditions JOIN actions ON triage = CASE
                WHEN out_of_distribution THEN 'MANUAL_REVIEW'
                WHEN rul_lower_90 <= 7 OR risk >= 0.8 THEN 'CRITICAL'
                WHEN rul_lower_90 <= 15 OR risk >= 0.6 THEN 'EXPEDITED'
                WHEN persistent_alert THEN 'PLANNED'
                WHEN rul_lower_90 <= 30 OR risk >= threshold THEN 'MONITOR'
                ELSE 'ROUTINE' END),
        queue AS (
            SELECT *, row_number() OVER w AS queue_position,
                CASE WHEN triage = 'MANUAL_REVIEW' THEN 'Engineering review'
                    WHEN triage = 'CRITICAL' THEN 'Safety override'
                    WHEN triage NOT IN ('EXPEDITED', 'PLANNED') THEN 'Not requested'
                    WHEN count(*) FILTER (triage IN ('EXPEDITED', 'PLANNED')) OVER w <= 10
                        THEN 'Assigned'
                    ELSE 'Capacity backlog' END AS capacity_status
            FROM triaged WINDOW w AS (ORDER BY priority_score DESC, risk DESC, unit_number))"""


QUEUE = f"""{SCORES},
    limits AS (SELECT 0.14::DOUBLE AS threshold, 20 AS radius, -0.56::DOUBLE AS ood_threshold),
    {_queue_ctes("scores")}"""

PERSISTENT_ALERTS = f"""WITH {QUEUE}
    SELECT unit_number, cycle, consecutive_alert_cycles, persistent_alert FROM conditions"""

ALERT_LEAD_TIME_BACKTEST = f"""WITH {BACKTEST}, {FAILURES},
    replay AS (
        SELECT *, risk >= 0.14 AS breach, count(*) FILTER (risk >= 0.14) OVER (
            PARTITION BY unit_number ORDER BY time_in_cycles ROWS 2 PRECEDING) = 3 AS alert
        FROM backtest)
    SELECT unit_number, failure_cycle, min(time_in_cycles) FILTER (breach) AS first_breach_cycle,
        min(time_in_cycles) FILTER (alert) AS first_alert_cycle,
        failure_cycle - first_alert_cycle AS lead_cycles,
        count(*) FILTER (alert AND failure_cycle - time_in_cycles > 30) AS early_alerts
    FROM replay JOIN failures USING (unit_number) GROUP BY unit_number, failure_cycle"""

TRIAGE_ENGINES = f"""WITH {QUEUE}
    SELECT unit_number, triage, reason, target_action_within_cycles FROM triaged"""

WORK_QUEUE = f"""WITH {QUEUE}
    SELECT unit_number, queue_position, triage, priority_score, capacity_status FROM queue"""

QUEUE_HEAD = f"""WITH {QUEUE}
    SELECT queue_position, unit_number, cycle, rul_lower_90, predicted_rul, risk,
        consecutive_alert_cycles, out_of_distribution, triage, capacity_status, reason
    FROM queue WHERE queue_position <= 30"""

CAPACITY_BACKLOG = f"""WITH {QUEUE}
    SELECT unit_number, queue_position, triage, priority_score, target_action_within_cycles
    FROM queue WHERE capacity_status = 'Capacity backlog'"""

TRIAGE_CAPACITY_COUNTS = f"""WITH {QUEUE}
    SELECT 'triage' AS breakdown, triage AS label, count(*) AS engines FROM queue GROUP BY triage
    UNION ALL SELECT 'capacity', capacity_status, count(*) FROM queue GROUP BY capacity_status"""

BACKLOG_BY_POLICY = f"""WITH {QUEUE},
    waiting AS (
        SELECT priority, row_number() OVER (ORDER BY priority DESC, unit_number) AS place
        FROM triaged WHERE triage IN ('EXPEDITED', 'PLANNED'))
    SELECT policy_id, count(*) FILTER (place <= scheduled_shop_capacity) AS assigned,
        count(*) FILTER (place > scheduled_shop_capacity) AS backlog,
        min(priority) FILTER (place <= scheduled_shop_capacity) AS lowest_assigned_priority
    FROM policy_options LEFT JOIN waiting ON true GROUP BY policy_id"""

CALIBRATED_WORK_QUEUE = f"""
    WITH {RISK_POLICY}, {RADIUS}, {OUTLIER_LIMIT}, {SCORES}, {calibrated("scores")},
    learned AS (
        SELECT (SELECT threshold_pct / 100 FROM risk_policy) AS t,
            (SELECT radius FROM conformal) AS r, (SELECT ood_threshold FROM outlier_limit) AS o),
    limits AS (
        SELECT coalesce(t, 0.14) AS threshold, coalesce(r, 20) AS radius,
            coalesce(o, -0.56) AS ood_threshold, t IS NOT NULL AS calibrated,
            concat_ws(',', if(t IS NULL, 'threshold', NULL), if(r IS NULL, 'radius', NULL),
                if(o IS NULL, 'ood_threshold', NULL)) AS preset_limits
        FROM learned),
    rescored AS (
        SELECT * REPLACE (coalesce(rounded_risk, risk) AS risk), risk AS raw_risk
        FROM scores_calibrated),
    {_queue_ctes("rescored")}
    SELECT unit_number, cycle, raw_risk, ood_score, predicted_rul, risk, consecutive_alert_cycles,
        persistent_alert, rul_lower_90, predicted_rul + radius AS rul_upper_90, ood_threshold,
        out_of_distribution, triage, reason, target_action_within_cycles, priority_score,
        queue_position, capacity_status, calibrated, preset_limits
    FROM queue"""
