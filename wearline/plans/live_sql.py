"""DuckDB SQL for the expected result of each streaming job after it has processed all input."""

from wearline.columns import SIGNALS
from wearline.plans.decisions_sql import QUEUE
from wearline.plans.inputs_sql import (
    FLEET,
    MEASUREMENT_LIST,
    NULL_COUNT_EXPR,
    RANGES,
    SCORES,
    TRAINING_VALUES,
    unpivot_cte,
)
from wearline.plans.monitoring_sql import stability
from wearline.plans.scoring_sql import SCORED

_DATED_READINGS = f"""{FLEET},
    dated AS (SELECT *, make_timestamp(epoch_us(recorded_at))::DATE AS reading_date FROM fleet),
    {unpivot_cte("dated", SIGNALS, "reading_date,")}"""

STREAM_FILE_INTAKE = """WITH good AS (
        SELECT delivery_id, file_name, min(file_id) AS file_id
        FROM raw_files JOIN file_manifest USING (delivery_id, file_name)
        WHERE sha256(file_text) = expected_sha256 GROUP BY ALL),
    seen AS (SELECT delivery_id, count(*) AS copies_seen FROM raw_files GROUP BY delivery_id)
    SELECT delivery_id, copies_seen, count(expected_sha256) AS files_listed,
        count(file_id) AS files_verified,
        files_listed > 0 AND files_verified = files_listed AS released,
        if(released, max(file_id), NULL) AS completing_file_id
    FROM seen LEFT JOIN file_manifest USING (delivery_id)
        LEFT JOIN good USING (delivery_id, file_name)
    GROUP BY delivery_id, copies_seen"""

STREAM_TELEMETRY_UPSERT = f"""WITH {FLEET}
    SELECT unit_number, time_in_cycles, reading_id, count(*) OVER w AS copies, {MEASUREMENT_LIST}
    FROM fleet WINDOW w AS (PARTITION BY unit_number, time_in_cycles)
    QUALIFY reading_id = max(reading_id) OVER w"""

STREAM_DAILY_QUALITY = f"""WITH {RANGES}, {_DATED_READINGS},
    days AS (
        SELECT reading_date, count(*) AS row_count, sum({NULL_COUNT_EXPR})::BIGINT AS missing_values,
            count(*) - count(DISTINCT (unit_number, time_in_cycles)) AS duplicate_cycles
        FROM dated GROUP BY reading_date),
    rates AS (
        SELECT reading_date, count(*) FILTER (x < lower_bound OR x > upper_bound) / count(*) AS rate
        FROM dated_cells JOIN ranges USING (feature) GROUP BY reading_date)
    SELECT days.*, coalesce(rate, 0) AS outside_rate,
        CASE WHEN missing_values + duplicate_cycles > 0 THEN 'FAIL' WHEN rate > 0.01 THEN 'WARN'
            ELSE 'PASS' END AS status
    FROM days LEFT JOIN rates USING (reading_date)"""

STREAM_MONTHLY_DRIFT = f"""WITH {TRAINING_VALUES}, {_DATED_READINGS},
    observed AS (SELECT date_trunc('month', reading_date)::DATE AS period, * FROM dated_cells),
    {stability("SELECT DISTINCT period FROM observed")}
    SELECT period AS month_start, feature, value_count, psi, status FROM drift"""

STREAM_FLEET_SCORING = f"""WITH RECURSIVE {SCORED}
    SELECT unit_number, reading_id, time_in_cycles, predicted_rul, risk, risk >= 0.14 AS recommended
    FROM scored_endpoints"""

STREAM_ALERT_EPISODES = f"""WITH {SCORES},
    numbered AS (
        SELECT *, max(time_in_cycles) OVER (PARTITION BY unit_number) AS last_cycle,
            row_number() OVER (PARTITION BY unit_number ORDER BY time_in_cycles)
            - row_number() OVER (PARTITION BY unit_number, risk >= 0.14 ORDER BY time_in_cycles)
                AS island
        FROM scores)
    SELECT unit_number, min(time_in_cycles) AS start_cycle,
        list_sort(list(time_in_cycles))[3] AS alert_cycle, max(time_in_cycles) AS end_cycle,
        count(*) AS breaches, max(risk) AS peak_risk, end_cycle = last_cycle AS still_open
    FROM numbered WHERE risk >= 0.14
    GROUP BY unit_number, island, last_cycle HAVING count(*) >= 3"""

STREAM_TRIAGE_BOARD = f"""WITH {QUEUE}
    SELECT unit_number, cycle, consecutive_alert_cycles, triage, priority_score FROM triaged"""
