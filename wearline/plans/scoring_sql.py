"""The saved-model queries in DuckDB SQL. Trees are traversed with a recursive CTE."""

from wearline.plans.inputs_sql import TRUTH, quantile_sql, unpivot_features_cte

IMPORTANCE = """life_nodes AS (
        SELECT *, sample_count * impurity AS mass FROM model_nodes WHERE model_name = 'rul_forest'),
    gains AS (
        SELECT n.tree_no, n.feature, n.mass - l.mass - r.mass AS gain,
            sum(gain) OVER (PARTITION BY n.tree_no) AS tree_gain
        FROM life_nodes n
        JOIN life_nodes l ON l.tree_no = n.tree_no AND l.node_no = n.left_no
        JOIN life_nodes r ON r.tree_no = n.tree_no AND r.node_no = n.right_no
        QUALIFY tree_gain > 0),
    importances AS (
        SELECT feature, sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM gains)
            AS importance
        FROM gains GROUP BY feature)"""


def leaves_cte(name: str, model_names: str) -> str:
    """Build ``<name>_leaves``: the leaf that each reading reaches in each tree, and its depth."""
    return f"""{unpivot_features_cte(name)},
        {name}_walk AS (
            SELECT reading_id, 0 AS depth, n.* FROM {name}, model_nodes n
            WHERE node_no = 0 AND model_name IN ({model_names})
            UNION ALL
            SELECT w.reading_id, w.depth + 1, n.*
            FROM {name}_walk w
            JOIN {name}_rolled_cells c ON c.reading_id = w.reading_id AND c.feature = w.feature
            JOIN model_nodes n ON n.model_name = w.model_name AND n.tree_no = w.tree_no
                AND n.node_no = if(c.x <= w.threshold, w.left_no, w.right_no)),
        {name}_leaves AS (SELECT * FROM {name}_walk WHERE left_no = -1)"""


def outlier_scores_cte(name: str, model_names: str = "'outlier_forest'") -> str:
    """Extend the models' ``leaves_cte`` with ``<name>_strangeness``: outlier scores per reading."""

    def average_path_length(n: str) -> str:
        return f"if({n} > 2, 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n}, {n} - 1)"

    return f"""{leaves_cte(name, model_names)},
        {name}_strangeness AS (
            SELECT reading_id,
                -pow(2, -avg(depth + {average_path_length("sample_count")}) / {average_path_length("256")})
                    AS ood_score
            FROM {name}_leaves WHERE model_name = 'outlier_forest' GROUP BY reading_id)"""


_IS_ENDPOINT = "row_number() OVER (PARTITION BY unit_number ORDER BY time_in_cycles DESC, reading_id) = 1"

SCORED = f"""{leaves_cte("fleet", "'rul_forest', 'risk_forest'")},
    scored AS (
        SELECT reading_id, unit_number, time_in_cycles,
            greatest(0, avg(node_value) FILTER (model_name = 'rul_forest')) AS predicted_rul,
            avg(node_value) FILTER (model_name = 'risk_forest') AS risk
        FROM fleet JOIN fleet_leaves USING (reading_id) GROUP BY ALL),
    scored_endpoints AS (SELECT * FROM scored QUALIFY {_IS_ENDPOINT})"""

SCORE_FLEET_READINGS = f"""WITH RECURSIVE {SCORED}
    SELECT *, (risk >= 0.14)::INT AS maintenance_predicted FROM scored"""

SCORE_ENDPOINT_OUTLIERS = f"""WITH RECURSIVE {outlier_scores_cte("train")}, {outlier_scores_cte("fleet")},
    cut AS (
        SELECT {quantile_sql("xs", 1, 100)} AS ood_threshold
        FROM (SELECT list_sort(list(ood_score)) AS xs FROM train_strangeness))
    SELECT unit_number, time_in_cycles, ood_score, ood_threshold,
        coalesce(ood_score < ood_threshold, false) AS out_of_distribution
    FROM fleet JOIN fleet_strangeness USING (reading_id), cut QUALIFY {_IS_ENDPOINT}"""

SAVED_FEATURE_IMPORTANCE = f"""WITH {IMPORTANCE}
    SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank,
        importance / max(importance) OVER () AS relative_importance
    FROM importances QUALIFY importance_rank <= 10"""

EXPORT_FLEET_DASHBOARD = f"""WITH RECURSIVE {SCORED}, {TRUTH},
    trends AS (
        SELECT unit_number,
            list({{'cycle': time_in_cycles, 'predicted_rul': round(predicted_rul, 2),
                'risk': round(risk, 4)}} ORDER BY time_in_cycles, reading_id)[-20:] AS history
        FROM scored GROUP BY unit_number)
    SELECT unit_number, time_in_cycles AS cycle, rul AS actual_rul, predicted_rul, risk,
        risk >= 0.14 AS recommended, rul <= 30 AS actual_maintenance, history
    FROM scored_endpoints JOIN trends USING (unit_number) LEFT JOIN truth USING (unit_number)"""
