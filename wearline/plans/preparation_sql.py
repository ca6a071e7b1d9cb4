"""The label, feature and split queries in DuckDB SQL."""

from wearline.columns import SENSORS, SIGNALS
from wearline.plans.inputs_sql import (
    FAILURES,
    FLEET,
    MEASUREMENT_LIST,
    ROLLING_FEATURES,
    TRAIN,
    rolling_features_cte,
    unpivot_features_cte,
)

_KEYS = "reading_id, unit_number, time_in_cycles"
_CANDIDATE_FEATURES = [*SIGNALS, *ROLLING_FEATURES]

_LABELLED = f"""{TRAIN}, {FAILURES},
    labelled AS (
        SELECT *, failure_cycle - time_in_cycles AS rul_raw, least(rul_raw, 125) AS rul,
            (rul_raw <= 30)::INT AS maintenance_due
        FROM train JOIN failures USING (unit_number))"""

_HELD_OUT = """held_out AS (
    SELECT unit_number FROM failures
    QUALIFY row_number() OVER (ORDER BY md5(unit_number || '-42'))
        <= (count(*) OVER () + 4) // 5)"""

_FEATURE_SELECTION = f"""{unpivot_features_cte("train")},
    variances AS (
        SELECT feature, var_samp(x) AS variance, coalesce(var_samp(x) > 1e-12, false) AS kept
        FROM (SELECT unnest({_CANDIDATE_FEATURES}) AS feature) LEFT JOIN train_rolled_cells USING (feature)
        GROUP BY feature),
    selection AS (
        SELECT * FROM variances
        WHERE feature IN {SIGNALS} OR regexp_replace(feature, '_(mean|std)_5', '')
            IN (SELECT feature FROM variances WHERE kept))"""

RUL_LABELS = (
    f"WITH {_LABELLED} SELECT {_KEYS}, rul_raw, rul, maintenance_due FROM labelled"
)

CLASS_WEIGHTS = f"""WITH {_LABELLED}
    SELECT maintenance_due, count(*) AS row_count,
        sum(count(*)) OVER () / (2 * count(*)) AS class_weight
    FROM labelled GROUP BY maintenance_due"""

COHORT_TRAJECTORIES = f"""WITH {_LABELLED}
    SELECT {_KEYS}, sensor_2, sensor_7, sensor_11, sensor_15, rul_raw, rul
    FROM labelled WHERE unit_number IN (1, 25, 50, 75, 100)"""

SELECT_FEATURES = f"""WITH {_FEATURE_SELECTION}
    SELECT feature, if(variance <= 1e-12, 0, variance) AS sample_variance, kept,
        if(kept,
            row_number() OVER (PARTITION BY kept ORDER BY list_position({_CANDIDATE_FEATURES}, feature)),
            NULL)::INT AS feature_position
    FROM selection"""

RUN_COUNTS = f"""WITH {_FEATURE_SELECTION}
    SELECT (SELECT count(DISTINCT unit_number) FROM train_readings) AS train_engines,
        (SELECT count(DISTINCT unit_number) FROM fleet_readings) AS test_engines,
        (SELECT count(*) FROM selection WHERE kept) AS feature_count"""

_VARIANCE_CHECKS = ", ".join(
    f"var_samp({sensor}) > 1e-12 AS {sensor}" for sensor in SENSORS
)
_SELECTED_FEATURES = ", ".join(
    f"if(varies.{sensor}, {sensor}_{stat}_5, NULL) AS {sensor}_{stat}_5"
    for sensor in SENSORS
    for stat in ("mean", "std")
)

HEALTH_FEATURES = f"""WITH {TRAIN}, {rolling_features_cte("fleet")}, varies AS (SELECT {_VARIANCE_CHECKS} FROM train)
    SELECT {_KEYS}, {_SELECTED_FEATURES} FROM fleet_rolled, varies"""

FLEET_ENDPOINTS = f"""WITH {FLEET}
    SELECT unit_number, reading_id, time_in_cycles, {MEASUREMENT_LIST},
        first(reading_id) OVER arrival AS last_reading_id,
        first(time_in_cycles) OVER arrival AS last_arrived_cycle,
        reading_id = last_reading_id AS arrived_last
    FROM fleet WINDOW arrival AS (PARTITION BY unit_number ORDER BY reading_id DESC)
    QUALIFY row_number() OVER (
        PARTITION BY unit_number ORDER BY time_in_cycles DESC, reading_id) = 1"""

ENGINE_SPLIT = f"""WITH {FAILURES}, {_HELD_OUT},
    roles AS (
        SELECT unit_number,
            if(row_number() OVER (ORDER BY md5(unit_number || '-42-assurance'))
                <= greatest(1, count(*) OVER () // 2), 'calibration', 'policy') AS assurance_role
        FROM held_out)
    SELECT unit_number, if(assurance_role IS NULL, 'development', 'validation') AS split_name,
        assurance_role, row_count
    FROM failures LEFT JOIN roles USING (unit_number)"""

VALIDATION_CHECKPOINTS = f"""WITH {_LABELLED}, {_HELD_OUT}
    SELECT {_KEYS}, rul_raw, maintenance_due FROM labelled JOIN held_out USING (unit_number)
    WHERE rul_raw IN (0, 10, 20, 30, 45, 60, 90, 120)"""

OUTLIER_TRAINING_SAMPLE = f"""WITH {FAILURES}, {_HELD_OUT}
    SELECT {_KEYS},
        row_number() OVER (ORDER BY md5(reading_id || '-42'), reading_id) AS sample_position
    FROM train_readings ANTI JOIN held_out USING (unit_number) QUALIFY sample_position <= 10000"""
