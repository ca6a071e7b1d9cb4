"""The interval and calibration queries in DuckDB SQL."""

from wearline.plans.inputs_sql import (
    CHECKPOINTS,
    LATEST_SCORES,
    PREDICTIONS,
    SCORES,
    THRESHOLDS,
    TRUTH,
    quantile_sql,
)

RADIUS = """residuals AS (
        SELECT count(*) AS n, list_sort(list(abs(life - predicted_rul))) AS sorted
        FROM checkpoints),
    conformal AS (
        SELECT n, least(n, (9 * (n + 1) + 9) // 10 + 1) AS place, sorted[place] AS radius
        FROM residuals)"""


def _isotonic_fit_cte(source: str) -> str:
    """Build the ``fit`` CTE using the closed-form max-min formula for isotonic regression."""
    return f"""tally AS (
            SELECT risk, count(*) AS points, sum(due)::BIGINT AS positives,
                (sum(count(*)) OVER (ORDER BY risk))::BIGINT AS points_upto,
                (sum(sum(due)) OVER (ORDER BY risk))::BIGINT AS positives_upto
            FROM {source} GROUP BY risk),
        least_means AS (
            SELECT b.risk,
                min((b.positives_upto - a.positives_upto + a.positives)
                    / (b.points_upto - a.points_upto + a.points))
                    OVER (PARTITION BY a.risk ORDER BY b.risk DESC) AS mean
            FROM tally a JOIN tally b ON a.risk <= b.risk),
        fit AS (SELECT risk AS x, max(mean) AS y FROM least_means GROUP BY risk)"""


def calibrated(source: str) -> str:
    """Build the ``<source>_calibrated`` CTE, which interpolates ``fit`` at each row's risk."""
    return f"""{source}_calibrated AS (
        SELECT s.*, CASE WHEN a.x < b.x THEN a.y + (b.y - a.y) * (s.risk - a.x) / (b.x - a.x)
                ELSE coalesce(a.y, b.y) END AS calibrated_risk,
            round(calibrated_risk, 9) AS rounded_risk
        FROM {source} s ASOF LEFT JOIN fit a ON s.risk >= a.x
            ASOF LEFT JOIN fit b ON s.risk <= b.x)"""


def reliability_curve_sql(source: str, risk_col: str) -> str:
    return f"""edges AS (
            SELECT {quantile_sql("xs", "range", 6)} AS edge
            FROM (SELECT list_sort(list({risk_col})) AS xs FROM {source}), range(1, 6)),
        binned AS (
            SELECT *, (SELECT count(*) FROM edges WHERE edge < {risk_col})::INT AS bin_no FROM {source})
        SELECT bin_no, count(*) AS points, avg({risk_col}) AS mean_risk, avg(due) AS observed_rate
        FROM binned GROUP BY bin_no"""


RISK_POLICY = f"""{CHECKPOINTS}, {THRESHOLDS},
    halves AS (
        SELECT unit_number, row_number() OVER (ORDER BY md5(unit_number || '-42-assurance'))
            <= count(*) OVER () // 2 AS calibrates
        FROM (SELECT DISTINCT unit_number FROM checkpoints)),
    assigned AS (SELECT * FROM checkpoints JOIN halves USING (unit_number)),
    {_isotonic_fit_cte("assigned WHERE calibrates")}, {calibrated("assigned")},
    choice AS (
        SELECT threshold_pct,
            sum(CASE WHEN rounded_risk >= threshold_pct / 100 THEN if(due = 1, 300000, -100000)
                ELSE if(due = 1, -200000, 0) END)::BIGINT AS policy_value
        FROM thresholds, assigned_calibrated WHERE NOT calibrates
        GROUP BY threshold_pct ORDER BY policy_value DESC, threshold_pct DESC LIMIT 1),
    evidence AS (
        SELECT count(DISTINCT unit_number) FILTER (calibrates) AS calibration_engines,
            count(DISTINCT unit_number) FILTER (NOT calibrates) AS policy_engines,
            avg((risk - due) ** 2) FILTER (calibrates) AS brier_raw,
            avg((rounded_risk - due) ** 2) FILTER (calibrates) AS brier_isotonic
        FROM assigned_calibrated),
    risk_policy AS (SELECT * FROM evidence, choice WHERE calibration_engines > 0)"""

CONFORMAL_RADIUS = f"""WITH {CHECKPOINTS}, {RADIUS}
    SELECT n AS calibration_points, place AS residual_rank, radius, 2 * radius AS interval_width
    FROM conformal"""

RUL_INTERVALS = f"""WITH {CHECKPOINTS}, {RADIUS}, {LATEST_SCORES}
    SELECT unit_number, cycle, predicted_rul,
        if(n > 0, greatest(0, predicted_rul - radius), NULL) AS rul_lower_90,
        predicted_rul + radius AS rul_upper_90, rul_lower_90 <= 30 AS within_horizon
    FROM latest, conformal"""

INTERVAL_COVERAGE_BY_POLICY = f"""WITH {CHECKPOINTS}, {RADIUS}, {PREDICTIONS},
    targets AS (
        SELECT policy_id, 1 - interval_alpha AS target_coverage, n AS calibration_points,
            sorted[least(n, ceil((1 - interval_alpha::DECIMAL(12, 9)) * (n + 1))::BIGINT + 1)]
                AS radius
        FROM policy_options, residuals)
    SELECT targets.*, count(unit_number) AS engines,
        avg((rul_actual BETWEEN rul_predicted - radius AND rul_predicted + radius)::INT) AS coverage
    FROM targets LEFT JOIN known ON true GROUP BY ALL"""

ISOTONIC_CALIBRATION = f"""WITH {CHECKPOINTS}, {_isotonic_fit_cte("checkpoints")}
    SELECT risk, points, positives, y AS calibrated_risk FROM tally JOIN fit ON x = risk"""

CALIBRATED_FLEET_RISK = f"""
    WITH {CHECKPOINTS}, {_isotonic_fit_cte("checkpoints")}, {SCORES}, {calibrated("scores")}
    SELECT unit_number, time_in_cycles, risk, calibrated_risk FROM scores_calibrated"""

RELIABILITY_CURVE = (
    f"WITH {CHECKPOINTS}, {reliability_curve_sql('checkpoints', 'risk')}"
)

CALIBRATED_RELIABILITY_CURVE = f"""WITH {RISK_POLICY},
    unseen AS (FROM assigned_calibrated WHERE NOT calibrates AND rounded_risk IS NOT NULL),
    {reliability_curve_sql("unseen", "rounded_risk")}"""

CALIBRATED_RISK_POLICY = f"WITH {RISK_POLICY} SELECT * FROM risk_policy"

CALIBRATION_SUMMARY = f"""WITH {RISK_POLICY}, {LATEST_SCORES}, {TRUTH}, {calibrated("latest")}
    SELECT *, (
        SELECT coalesce(sum(
            CASE WHEN rounded_risk >= threshold_pct / 100 THEN if(rul <= 30, 300000, -100000)
                ELSE if(rul <= 30, -200000, 0) END), 0)::BIGINT
        FROM latest_calibrated JOIN truth USING (unit_number) WHERE rul IS NOT NULL) AS fleet_value
    FROM risk_policy"""
