"""The evaluation queries in DuckDB SQL."""

from wearline.plans.inputs_sql import CHECKPOINTS, PREDICTIONS, THRESHOLDS

# Expects the input columns ``actual`` (true RUL) and ``e`` (prediction error).
ERROR_AGGREGATES = """avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(actual) = max(actual) THEN (sum(e * e) = 0)::INT
        ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
    sum(if(e < 0, exp(-e / 13), exp(e / 10)) - 1) AS asymmetric_score"""


def _confusion_counts_sql(actual: str, predicted: str) -> str:
    return f"""count(*) FILTER (({actual}) AND ({predicted})) AS true_positives,
        count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS true_negatives,
        count(*) FILTER (NOT ({actual}) AND ({predicted})) AS false_positives,
        count(*) FILTER (({actual}) AND NOT ({predicted})) AS false_negatives"""


_MAINTENANCE_VALUE_EXPR = (
    "300000 * true_positives - 100000 * false_positives - 200000 * false_negatives"
)

ENDPOINT_PREDICTIONS = f"WITH {PREDICTIONS} SELECT * FROM predictions"

REGRESSION_METRICS = f"""WITH {PREDICTIONS}
    SELECT count(*) AS engines, {ERROR_AGGREGATES}
    FROM (SELECT rul_actual AS actual, rul_predicted - rul_actual AS e FROM known)"""

REGRESSOR_COMPARISON = f"""WITH {CHECKPOINTS},
    errors (model_name, actual, e) AS (
        SELECT 'random_forest', life, greatest(rul_estimate, 0) - life FROM checkpoints
        UNION ALL
        SELECT 'hist_gradient_boosting', life, greatest(rul_challenger, 0) - life FROM checkpoints),
    models AS (SELECT model_name, count(*) AS points, {ERROR_AGGREGATES} FROM errors GROUP BY model_name)
    SELECT *, row_number() OVER (ORDER BY asymmetric_score, model_name DESC) = 1 AS selected
    FROM models"""

MAINTENANCE_VALUE = f"""WITH {PREDICTIONS}
    SELECT 0.14::DOUBLE AS threshold, 30 AS horizon,
        {_confusion_counts_sql("rul_actual <= 30", "maintenance_probability >= 0.14")},
        {_MAINTENANCE_VALUE_EXPR} AS expected_value
    FROM known"""

POLICY_SUMMARY = f"""
    UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({MAINTENANCE_VALUE}))
    ON COLUMNS(*) INTO NAME figure VALUE amount"""

CONFUSION_MATRIX = f"""WITH {PREDICTIONS},
    grid (maintenance_actual, maintenance_predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
    SELECT maintenance_actual, maintenance_predicted, count(unit_number) AS engines
    FROM grid LEFT JOIN known USING (maintenance_actual, maintenance_predicted) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""WITH {CHECKPOINTS}, {THRESHOLDS},
    sweep AS (
        SELECT threshold_pct, {_confusion_counts_sql("life <= 30", "risk >= threshold_pct / 100")},
            {_MAINTENANCE_VALUE_EXPR} AS expected_value
        FROM thresholds LEFT JOIN checkpoints ON true GROUP BY threshold_pct)
    SELECT *, row_number() OVER (ORDER BY expected_value DESC, threshold_pct DESC) = 1 AS best
    FROM sweep"""

BEST_THRESHOLD_BY_POLICY = f"""WITH {CHECKPOINTS}, {THRESHOLDS},
    sweep AS (
        SELECT policy_id, threshold_pct,
            {_confusion_counts_sql("life <= maintenance_horizon", "risk >= threshold_pct / 100")},
            true_positives * true_positive_value - false_positives * false_positive_cost
                - false_negatives * false_negative_cost AS expected_value
        FROM policy_options JOIN thresholds ON true LEFT JOIN checkpoints ON true
        GROUP BY policy_id, threshold_pct, true_positive_value, false_positive_cost,
            false_negative_cost)
    SELECT * FROM sweep QUALIFY row_number() OVER (
        PARTITION BY policy_id ORDER BY expected_value DESC, threshold_pct DESC) = 1"""

MAINTENANCE_CASES = f"""WITH {PREDICTIONS}
    SELECT unit_number,
        row_number() OVER (ORDER BY maintenance_probability DESC, unit_number) AS case_position,
        * EXCLUDE (unit_number)
    FROM known WHERE maintenance_actual = 1 OR maintenance_predicted = 1"""

PREDICTION_RANKINGS = f"""WITH {PREDICTIONS}
    SELECT unit_number, rul_actual, rul_predicted, maintenance_probability AS risk,
        row_number() OVER (ORDER BY rul_actual DESC, unit_number) AS actual_position,
        row_number() OVER (ORDER BY maintenance_probability DESC, unit_number) AS risk_position,
        ceil(max(greatest(rul_actual, rul_predicted)) OVER () / 10) * 10 AS axis_maximum
    FROM known"""
