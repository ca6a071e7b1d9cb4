"""The telemetry queries in DuckDB SQL."""

from wearline.columns import MEASUREMENTS, SENSORS
from wearline.plans.inputs_sql import (
    FLEET,
    MEASUREMENT_LIST,
    NULL_COUNT_EXPR,
    RANGES,
    TRAIN,
    unpivot_cte,
)

ARRIVALS = """arrivals AS (
    SELECT *, lag(reading_id) OVER w AS previous_reading_id,
        lag(time_in_cycles) OVER w AS previous_cycle, time_in_cycles - previous_cycle AS cycle_step
    FROM fleet WINDOW w AS (PARTITION BY unit_number ORDER BY reading_id))"""


def _summary_sql(split_name: str) -> str:
    return f"""
        SELECT '{split_name}' AS split_name, count(*) AS row_count,
            count(DISTINCT unit_number) AS engines,
            min(time_in_cycles) AS minimum_cycle, max(time_in_cycles) AS maximum_cycle,
            coalesce(sum({NULL_COUNT_EXPR}), 0)::BIGINT AS missing_values,
            count(*) - count(DISTINCT (unit_number, time_in_cycles, {MEASUREMENT_LIST}))
                AS duplicate_rows
        FROM {split_name}"""


SPLIT_SUMMARY = (
    f"WITH {TRAIN}, {FLEET} {_summary_sql('train')} UNION ALL {_summary_sql('fleet')}"
)

CONSTANT_SENSORS = f"""WITH {TRAIN}, {unpivot_cte("train", SENSORS)}
    SELECT sensor, var_samp(x) AS sample_variance,
        coalesce(var_samp(x) <= 1e-12, true) AS is_constant
    FROM (SELECT unnest({list(SENSORS)}) AS sensor) LEFT JOIN train_cells ON feature = sensor
    GROUP BY sensor"""

TELEMETRY_QUALITY_REPORT = f"""WITH {RANGES}, {FLEET}, {unpivot_cte("fleet")}, {ARRIVALS},
    measured (check_name, check_value) AS (
        SELECT 'required_schema', 0::DOUBLE
        UNION ALL SELECT 'missing_values', coalesce(sum({NULL_COUNT_EXPR}), 0) FROM fleet
        UNION ALL SELECT 'duplicate_engine_cycles',
            count(*) - count(DISTINCT (unit_number, time_in_cycles)) FROM fleet
        UNION ALL SELECT 'cycle_monotonicity', count(DISTINCT unit_number)
            FROM arrivals WHERE cycle_step <= 0
        UNION ALL SELECT 'reference_range_rate',
            count(*) FILTER (x < lower_bound OR x > upper_bound) / greatest(count(*), 1)
            FROM fleet_cells JOIN ranges USING (feature)),
    graded AS (
        SELECT *, CASE WHEN check_name = 'reference_range_rate'
            THEN if(check_value > 0.01, 'WARN', 'PASS')
            ELSE if(check_value > 0, 'FAIL', 'PASS') END AS status
        FROM measured)
    SELECT *, bool_or(status = 'FAIL') OVER () AS inference_blocked FROM graded"""

ENGINE_QUALITY_GATE = f"""WITH {FLEET}, {ARRIVALS}
    SELECT unit_number, count(*) AS row_count, sum({NULL_COUNT_EXPR})::BIGINT AS missing_values,
        count(*) - count(DISTINCT time_in_cycles) AS duplicate_cycles,
        count(*) FILTER (cycle_step <= 0) AS order_breaks,
        missing_values + duplicate_cycles + order_breaks = 0 AS passed
    FROM arrivals GROUP BY unit_number"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{m}]) > 1, '{m}', NULL)" for m in MEASUREMENTS
)

DUPLICATE_CYCLES = f"""WITH {FLEET}
    SELECT unit_number, time_in_cycles, count(*) AS copies,
        count(DISTINCT ({MEASUREMENT_LIST})) AS versions,
        min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
        [name FOR name IN [{_CONFLICTING_COLUMNS}] IF name IS NOT NULL] AS differing_signals
    FROM fleet GROUP BY unit_number, time_in_cycles HAVING count(*) > 1"""

OUT_OF_ORDER_READINGS = f"""WITH {FLEET}, {ARRIVALS}
    SELECT reading_id, unit_number, time_in_cycles, previous_reading_id, previous_cycle, cycle_step
    FROM arrivals WHERE cycle_step <= 0"""

REFERENCE_RANGES = f"""WITH {RANGES}
    SELECT feature AS signal_name, value_count, lower_bound, upper_bound FROM ranges"""

OUT_OF_RANGE_BY_SIGNAL = f"""WITH {RANGES}, {FLEET}, {unpivot_cte("fleet")}
    SELECT unit_number, feature AS signal_name, count(*) AS row_count,
        count(*) FILTER (x < lower_bound) AS below, count(*) FILTER (x > upper_bound) AS above,
        (below + above) / count(*) AS outside_rate
    FROM fleet_cells JOIN ranges USING (feature)
    GROUP BY unit_number, feature HAVING below + above > 0"""

MELT_SIGNALS = f"""WITH {TRAIN}, {unpivot_cte("train", MEASUREMENTS, "time_in_cycles,")}
    SELECT reading_id, feature AS signal_name, unit_number, time_in_cycles, x AS signal_value
    FROM train_cells"""
