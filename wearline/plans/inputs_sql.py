"""DuckDB common table expressions (CTEs) shared by several queries.

All SQL in this package is written to be easy to verify on small tables and is not meant to scale.
"""

from wearline.columns import MEASUREMENTS, SENSORS, SIGNALS

MEASUREMENT_LIST = ", ".join(MEASUREMENTS)
NULL_COUNT_EXPR = " + ".join(f"({name} IS NULL)::INT" for name in MEASUREMENTS)
ROLLING_FEATURES = [
    f"{sensor}_{stat}_5" for sensor in SENSORS for stat in ("mean", "std")
]


def number(column: str) -> str:
    """Build a SQL expression that replaces NaN with null in ``column``.

    NaN is detected by string comparison because DuckDB can optimize ``isnan`` away on Parquet columns.
    """
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"


def readings(dataset: str) -> str:
    """Build the ``train`` or ``fleet`` readings CTE, replacing NaN with null."""
    cleaned = ", ".join(f"{number(column)} AS {column}" for column in MEASUREMENTS)
    return f"{dataset} AS (SELECT * REPLACE ({cleaned}) FROM {dataset}_readings)"


def unpivot_cte(
    source: str,
    columns: list[str] | tuple[str, ...] = SIGNALS,
    extra_columns_sql: str = "",
) -> str:
    """Build the ``<source>_cells`` CTE, which unpivots ``columns`` into ``feature`` and ``x``."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""{source}_cells AS (
        SELECT reading_id, unit_number, {extra_columns_sql} unnest([{names}]) AS feature, unnest([{values}]) AS x
        FROM {source})"""


def rolling_features_cte(dataset: str) -> str:
    """Build the ``<dataset>_rolled`` CTE, which adds rolling features for every sensor."""
    features = ", ".join(
        f"avg({s}) OVER w AS {s}_mean_5, coalesce(stddev_pop({s}) OVER w, 0) AS {s}_std_5"
        for s in SENSORS
    )
    return f"""{readings(dataset)}, {dataset}_rolled AS (
        SELECT *, {features} FROM {dataset}
        WINDOW w AS (
            PARTITION BY unit_number ORDER BY time_in_cycles, reading_id ROWS 4 PRECEDING))"""


def unpivot_features_cte(dataset: str) -> str:
    """Build the ``<dataset>_rolled_cells`` CTE, which unpivots the raw and rolling features."""
    return f"{rolling_features_cte(dataset)}, {unpivot_cte(f'{dataset}_rolled', [*SIGNALS, *ROLLING_FEATURES])}"


def quantile_sql(values: str, numerator: int | str, denominator: int) -> str:
    """Build SQL for an interpolated quantile of a sorted list, using integer index arithmetic."""
    scaled_index = f"(({numerator}) * (len({values}) - 1))"
    low = f"{values}[{scaled_index} // {denominator} + 1]"
    high = f"{values}[({scaled_index} + {denominator - 1}) // {denominator} + 1]"
    return f"({low} + ({high} - {low}) * (({scaled_index} % {denominator}) / {denominator}))"


def deduplicated_scores_cte(table: str, cte_name: str, score_columns: list[str]) -> str:
    """Build a CTE that keeps the first row per engine and cycle with no null or NaN scores."""
    is_complete = " AND ".join(
        f"{number(column)} IS NOT NULL" for column in score_columns
    )
    return f"""{cte_name} AS (
        SELECT *, greatest(rul_estimate, 0) AS predicted_rul FROM {table} WHERE {is_complete}
        QUALIFY row_number() OVER (
            PARTITION BY unit_number, time_in_cycles ORDER BY score_id) = 1)"""


TRAIN = readings("train")
FLEET = readings("fleet")

TRAINING_VALUES = f"""{TRAIN}, {unpivot_cte("train")},
    training_values AS (
        SELECT feature, list(x ORDER BY x) AS xs FROM train_cells WHERE x IS NOT NULL
        GROUP BY feature HAVING var_samp(x) > 1e-12)"""

RANGES = f"""{TRAINING_VALUES},
    ranges AS (
        SELECT feature, len(xs) AS value_count,
            {quantile_sql("xs", 1, 1000)} AS lower_bound, {quantile_sql("xs", 999, 1000)} AS upper_bound
        FROM training_values)"""

FAILURES = """failures AS (
    SELECT unit_number, max(time_in_cycles) AS failure_cycle, count(*) AS row_count
    FROM train_readings GROUP BY unit_number)"""

TRUTH = f"truth AS (SELECT unit_number, {number('rul')} AS rul FROM fleet_truth)"

SCORES = deduplicated_scores_cte(
    "fleet_scores", "scores", ["rul_estimate", "risk", "ood_score"]
)
BACKTEST = deduplicated_scores_cte(
    "backtest_scores",
    "backtest",
    ["rul_estimate", "risk", "ood_score", "rul_challenger"],
)

LATEST_SCORES = f"""{SCORES},
    latest AS (
        SELECT *, time_in_cycles AS cycle FROM scores
        QUALIFY time_in_cycles = max(time_in_cycles) OVER (PARTITION BY unit_number))"""

PREDICTIONS = f"""{LATEST_SCORES}, {TRUTH},
    predictions AS (
        SELECT unit_number, rul AS rul_actual, predicted_rul AS rul_predicted,
            (rul <= 30)::INT AS maintenance_actual, risk AS maintenance_probability,
            (risk >= 0.14)::INT AS maintenance_predicted
        FROM latest LEFT JOIN truth USING (unit_number)),
    known AS (SELECT * FROM predictions WHERE rul_actual IS NOT NULL)"""

CHECKPOINTS = f"""{BACKTEST}, {FAILURES},
    checkpoints AS (
        SELECT *, failure_cycle - time_in_cycles AS life, (life <= 30)::INT AS due
        FROM backtest JOIN failures USING (unit_number)
        WHERE life IN (0, 10, 20, 30, 45, 60, 90, 120))"""

THRESHOLDS = "thresholds AS (SELECT range::INT AS threshold_pct FROM range(5, 96))"
