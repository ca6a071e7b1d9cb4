"""Clean a raw score log that may contain failed calls, duplicate rows and rescored cycles.

Incomplete rows are dropped. The rest are deduplicated to the first score per engine and cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, spark_partition_id

from wearline.columns import CYCLE, SCORE_ID, UNIT
from wearline.functions.numeric import to_indicator, floor_at_zero
from wearline.operators.labels import is_maintenance_due
from wearline.operators.ranking import endpoint_agg, get_latest_rows
from wearline.settings import EXPERIMENT, ExperimentSettings

_OUTPUT_COLUMNS = ("rul_estimate", "rul_challenger", "risk", "ood_score")


def filter_complete_scores(log: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any of the log's model output columns."""
    return log.dropna(subset=_get_output_columns(log))


def standing_scores(
    log: DataFrame, keep: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the first complete score per engine and cycle, with map-side aggregation.

    ``keep`` lists extra columns to take from the retained row. ``flags`` lists boolean columns
    to combine with OR across the cycle's complete rows.
    """
    output_columns = _get_output_columns(log)
    return (
        filter_complete_scores(log)
        .groupBy(UNIT, CYCLE)
        .agg(
            F.min(SCORE_ID).alias(SCORE_ID),
            *(min_by(name, SCORE_ID).alias(name) for name in (*output_columns, *keep)),
            *(bool_or(name).alias(name) for name in flags),
        )
    )


def prune_old_cycles(log: DataFrame, num_cycles: int) -> DataFrame:
    """Drop most rows that fall outside their engine's latest ``num_cycles`` cycles.

    Each task filters its own partition before the shuffle. Older cycles that remain may be missing
    rows, so only the latest ``num_cycles`` are safe to use.
    """
    complete_scores = log.dropna(subset=_get_output_columns(log)).withColumn(
        "_task", spark_partition_id()
    )
    return get_latest_rows(
        complete_scores, num_cycles, [CYCLE], (UNIT, "_task")
    ).select(*log.columns)


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return one row per engine: the first complete score for its latest ``cycle``."""
    output_columns = _get_output_columns(log)
    latest_agg = endpoint_agg([CYCLE, *output_columns], SCORE_ID).alias("latest")
    latest_scores = (
        log.dropna(subset=output_columns)
        .groupBy(UNIT)
        .agg(latest_agg)
        .select(UNIT, "latest.*")
    )
    return with_predicted_rul(latest_scores.withColumnRenamed(CYCLE, "cycle"))


def with_predicted_rul(scores: DataFrame) -> DataFrame:
    """Add ``predicted_rul``: the logged remaining useful life estimate, floored at zero."""
    return scores.withColumn("predicted_rul", floor_at_zero(col("rul_estimate")))


def build_predictions(
    latest_scores: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    settings: ExperimentSettings = EXPERIMENT,
) -> DataFrame:
    """Return each engine's predicted RUL and maintenance decision, with ground truth if known."""
    return latest_scores.join(ground_truth, UNIT, "left").select(
        UNIT,
        col("rul").alias("rul_actual"),
        col("predicted_rul").alias("rul_predicted"),
        is_maintenance_due(col("rul"), settings).alias("maintenance_actual"),
        col("risk").alias("maintenance_probability"),
        to_indicator(col("risk") >= threshold).alias("maintenance_predicted"),
    )


def _get_output_columns(log: DataFrame) -> list[str]:
    return [name for name in _OUTPUT_COLUMNS if name in log.columns]
