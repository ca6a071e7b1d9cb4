"""The monitoring queries in DuckDB SQL."""

from wearline.columns import MEASUREMENTS
from wearline.plans.evaluation_sql import REGRESSION_METRICS
from wearline.plans.inputs_sql import (
    BACKTEST,
    FLEET,
    LATEST_SCORES,
    NULL_COUNT_EXPR,
    PREDICTIONS,
    TRAIN,
    TRAINING_VALUES,
    unpivot_cte,
    quantile_sql,
    unpivot_features_cte,
)
from wearline.plans.scoring_sql import IMPORTANCE
from wearline.plans.telemetry_sql import ARRIVALS


def stability(periods_sql: str = "SELECT 0 AS period") -> str:
    """Build the ``drift`` CTE: the population stability index (PSI) per period and feature.

    Requires the ``training_values`` (sorted lists) and ``observed`` (period, feature, x) CTEs.
    """
    return f"""deciles AS (
            SELECT feature, list(DISTINCT {quantile_sql("xs", "range", 10)}) AS edges
            FROM training_values, range(1, 10) GROUP BY feature),
        expected_bins AS (
            SELECT feature, len([e FOR e IN edges IF e <= x]) AS bin_no, count(*) AS expected
            FROM (SELECT feature, unnest(xs) AS x FROM training_values) JOIN deciles USING (feature)
            GROUP BY ALL),
        observed_bins AS (
            SELECT period, feature, len([e FOR e IN edges IF e <= x]) AS bin_no, count(*) AS seen
            FROM observed JOIN deciles USING (feature) WHERE x IS NOT NULL GROUP BY ALL),
        grid AS (
            SELECT period, feature, unnest(range(len(edges) + 1)) AS bin_no
            FROM deciles, ({periods_sql})),
        shares AS (
            SELECT period, feature, coalesce(seen, 0) AS seen,
                greatest(coalesce(expected / sum(expected) OVER w, 0), 1e-6) AS r,
                greatest(coalesce(seen / sum(seen) OVER w, 0), 1e-6) AS c
            FROM grid LEFT JOIN expected_bins USING (feature, bin_no)
                LEFT JOIN observed_bins USING (period, feature, bin_no)
            WINDOW w AS (PARTITION BY period, feature)),
        drift AS (
            SELECT period, feature, sum(seen)::BIGINT AS value_count,
                sum((c - r) * ln(c / r)) AS psi,
                CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARN' ELSE 'PASS' END
                    AS status
            FROM shares GROUP BY period, feature)"""


_FLEET_OBSERVATIONS = f"{FLEET}, {unpivot_cte('fleet')}, observed AS (SELECT 0 AS period, * FROM fleet_cells)"

OUTLIER_LIMIT = f"""outlier_limit AS (
    SELECT {quantile_sql("xs", 1, 100)} AS ood_threshold
    FROM (SELECT list_sort(list(ood_score)) AS xs FROM backtest))"""

DRIFT_REPORT = f"""WITH {TRAINING_VALUES}, {_FLEET_OBSERVATIONS}, {stability()}
    SELECT feature, psi, status FROM drift"""

TOP_FEATURE_DRIFT = f"""WITH {IMPORTANCE}, {unpivot_features_cte("train")}, {unpivot_features_cte("fleet")},
    watched AS (SELECT feature FROM importances ORDER BY importance DESC, feature LIMIT 12),
    training_values AS (
        SELECT feature, list_sort(list(round(x, 6))) AS xs
        FROM train_rolled_cells JOIN watched USING (feature) WHERE x IS NOT NULL GROUP BY feature),
    observed AS (SELECT 0 AS period, feature, round(x, 6) AS x FROM fleet_rolled_cells),
    {stability()}
    SELECT feature, psi, status FROM drift"""

OUTLIER_FLAGS = f"""WITH {BACKTEST}, {OUTLIER_LIMIT}, {LATEST_SCORES}
    SELECT unit_number, ood_score, ood_threshold,
        coalesce(ood_score < ood_threshold, false) AS out_of_distribution,
        avg(out_of_distribution::INT) OVER () AS ood_rate
    FROM latest, outlier_limit"""

RELEASE_GATE = f"""WITH {TRAIN}, {unpivot_cte("train", MEASUREMENTS)},
    training_values AS (
        SELECT feature, list_sort(list(x)) AS xs FROM train_cells WHERE x IS NOT NULL
        GROUP BY feature),
    {_FLEET_OBSERVATIONS}, {stability()}, {ARRIVALS}, {PREDICTIONS},
    measures AS (
        SELECT (SELECT max(psi) FROM drift) AS max_psi,
            (SELECT avg((ood_score < -0.56)::INT) FROM latest) AS ood_rate,
            (SELECT avg((abs(rul_actual - rul_predicted) <= 20)::INT) FROM known) AS coverage,
            EXISTS (FROM arrivals WHERE cycle_step <= 0 OR {NULL_COUNT_EXPR} > 0) AS faulty),
    objections AS (
        SELECT *, [reason FOR reason IN [
            if(max_psi >= 0.25, 'Population drift alert', NULL),
            if(ood_rate > 0.05, 'OOD rate exceeds limit', NULL),
            if(coverage < 0.88, 'RUL interval coverage below release limit', NULL),
            if(faulty, 'Telemetry contract failure', NULL)] IF reason IS NOT NULL]
            AS release_reasons
        FROM measures)
    SELECT if(len(release_reasons) > 0, 'HOLD_AUTOMATED_RECOMMENDATIONS', 'HUMAN_REVIEW_ENABLED')
        AS release_status, release_reasons, max_psi, ood_rate, coverage
    FROM objections"""

MODEL_CARD_FACTS = f"""
    SELECT release_status, errors.*, coverage
    FROM ({RELEASE_GATE}), ({REGRESSION_METRICS}) errors"""
