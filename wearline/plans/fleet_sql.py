"""The dashboard queries in DuckDB SQL."""

from wearline.plans.inputs_sql import LATEST_SCORES, PREDICTIONS, SCORES, THRESHOLDS

FLEET_SEARCH = f"""WITH {LATEST_SCORES},
    labelled AS (
        SELECT unit_number,
            'ENG-' || lpad(unit_number::VARCHAR, greatest(3, len(unit_number::VARCHAR))::INT, '0')
                AS engine_label,
            risk, CASE WHEN risk >= 0.65 THEN 'critical' WHEN risk >= 0.14 THEN 'watch'
                ELSE 'stable' END AS risk_state
        FROM latest),
    searches (search_no, phrase, state) AS (
        VALUES (1, '', NULL), (2, 'eNg-0', 'critical'), (3, '7', 'watch'))
    SELECT search_no, labelled.*,
        row_number() OVER (PARTITION BY search_no ORDER BY risk DESC, unit_number)
            AS result_position
    FROM searches JOIN labelled
        ON contains(lower(engine_label), lower(phrase)) AND coalesce(state = risk_state, true)"""

FLEET_SUMMARY_BY_THRESHOLD = f"""WITH {LATEST_SCORES}, {THRESHOLDS}
    SELECT threshold_pct, count(risk) AS engines,
        count(*) FILTER (risk >= threshold_pct / 100) AS due,
        count(*) FILTER (risk >= greatest(0.65, threshold_pct / 100)) AS critical,
        avg(predicted_rul) AS mean_predicted_rul
    FROM thresholds LEFT JOIN latest ON true GROUP BY threshold_pct"""

RISK_HISTOGRAM = f"""WITH {LATEST_SCORES},
    bands (bucket_no, low, high) AS (
        VALUES (0, 0.0, 0.2), (1, 0.2, 0.4), (2, 0.4, 0.6), (3, 0.6, 0.8), (4, 0.8, 1.01))
    SELECT bucket_no, low::DOUBLE AS risk_from, high::DOUBLE AS risk_to, count(risk) AS engines
    FROM bands LEFT JOIN latest ON risk >= low AND risk < high GROUP BY ALL"""

RISK_QUEUE = f"""WITH {LATEST_SCORES}
    SELECT unit_number, row_number() OVER (ORDER BY risk DESC, unit_number) AS queue_position,
        cycle, predicted_rul, risk, if(risk >= 0.65, 'critical', 'watch') AS risk_state,
        queue_position <= 15 AS review_first
    FROM latest WHERE risk >= 0.14"""

REVIEW_QUEUE = f"""WITH {PREDICTIONS}
    SELECT *, row_number() OVER (ORDER BY maintenance_probability DESC, unit_number)::INT
        AS review_position
    FROM predictions WHERE maintenance_predicted = 1 QUALIFY review_position <= 15"""

ENGINE_HISTORIES = f"""WITH {SCORES}
    SELECT unit_number, max(time_in_cycles) AS cycle, count(*) AS scored_cycles,
        list({{'cycle': time_in_cycles, 'predicted_rul': round(predicted_rul, 2),
            'risk': round(risk, 4)}} ORDER BY time_in_cycles)[-20:] AS history
    FROM scores GROUP BY unit_number"""

RISKIEST_ENGINE_TRAJECTORY = f"""WITH {LATEST_SCORES}
    SELECT unit_number, time_in_cycles, predicted_rul, risk, risk >= 0.14 AS above_threshold
    FROM scores
    WHERE unit_number = (SELECT unit_number FROM latest ORDER BY risk DESC, unit_number LIMIT 1)"""
