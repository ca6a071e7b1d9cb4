"""The run-history queries in DuckDB SQL."""

from dataclasses import fields

from wearline.operators.metrics import ERROR_METRICS
from wearline.settings import ExperimentSettings, OperationsSettings

UNRECORDED_SETTINGS = ("forest_depth", "boosting_leaves")

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}

_DOCUMENTS = """documents AS (
    SELECT *, CASE WHEN json_valid(metrics_json) THEN
        CASE WHEN json_type(metrics_json) = 'OBJECT' THEN metrics_json::JSON END END AS document
    FROM run_history)"""


def _json_field_sql(path: str, sql_type: str, column: str = "document") -> str:
    type_matches = f"json_type({column}, '$.{path}') IN ({_JSON_TYPES[sql_type]})"
    return f"CASE WHEN {type_matches} THEN json_extract_string({column}, '$.{path}')::{sql_type} END"


def _settings_json(column: str, settings_cls: type) -> str:
    members = ", ".join(
        f"""'"{name}": ' || coalesce({column}.{name}::VARCHAR, 'null')"""
        for name in sorted(field.name for field in fields(settings_cls))
        if name not in UNRECORDED_SETTINGS
    )
    return f"""'"{column}": {{' || concat_ws(', ', {members}) || '}}'"""


_TEST_ERRORS = ", ".join(
    f"{_json_field_sql(f'test_regression.{m}', 'DOUBLE')} AS {m}" for m in ERROR_METRICS
)
_ENTRY_ERRORS = ", ".join(
    f"{_json_field_sql(m, 'DOUBLE', 'entry.value')} AS {m}" for m in ERROR_METRICS
)

READ_RUN_METRICS = f"""WITH {_DOCUMENTS},
    named AS (
        SELECT *, string_split(replace({_json_field_sql("selected_regressor", "VARCHAR")}, '_', ' '), ' ')
            AS words
        FROM documents)
    SELECT run_no,
        CASE WHEN metrics_json IS NULL THEN 'missing' WHEN document IS NULL THEN 'invalid'
            ELSE 'ok' END AS status,
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN words], ' ') AS model_label,
        {_json_field_sql("maintenance_threshold", "DOUBLE")} AS threshold,
        experiment.maintenance_horizon AS maintenance_horizon,
        {_json_field_sql("feature_count", "BIGINT")} AS feature_count, {_TEST_ERRORS},
        {_json_field_sql("test_maintenance_value.expected_value", "BIGINT")} AS expected_value
    FROM named"""

VALIDATION_COMPARISON_BY_RUN = f"""WITH {_DOCUMENTS},
    candidates AS (
        SELECT run_no, entry.key AS model_name, {_ENTRY_ERRORS}
        FROM documents, json_each(document, '$.validation_regression') AS entry
        WHERE json_type(document, '$.validation_regression') = 'OBJECT')
    SELECT *, row_number() OVER (PARTITION BY run_no
        ORDER BY asymmetric_score NULLS LAST, model_name <> 'random_forest', model_name)::INT
        AS score_rank
    FROM candidates"""

# Assumes ASCII names and timestamps; non-ASCII escaping is tested separately.
RUN_IDENTIFIERS = f"""WITH pinned AS (
        SELECT delivery_id, count(*) AS files,
            string_agg(to_json(file_name) || ': ' || to_json(expected_sha256), ', '
                ORDER BY file_name) AS members
        FROM file_manifest GROUP BY delivery_id)
    SELECT run_no,
        sha256('{{' || concat_ws(', ',
            '"data": {{' || coalesce(members, '') || '}}',
            {_settings_json("experiment", ExperimentSettings)},
            {_settings_json("operations", OperationsSettings)},
            '"timestamp": ' || to_json(created_at)) || '}}')[1:16] AS run_id,
        coalesce(files, 0) AS data_files
    FROM run_history LEFT JOIN pinned USING (delivery_id)"""
