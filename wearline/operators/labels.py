"""Remaining useful life (RUL) labels for engines that ran to failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from wearline.columns import CYCLE, UNIT
from wearline.functions.numeric import to_indicator
from wearline.operators.joins import lookup_join
from wearline.session import materialize
from wearline.settings import EXPERIMENT, ExperimentSettings

# Cycles before failure at which held-out engines are scored, to simulate in-service predictions.
CHECKPOINT_RULS = (0, 10, 20, 30, 45, 60, 90, 120)

# Missing-cycle counts to try when sizing an engine's lookback. Results are exact for any values.
_MISSING_CYCLE_ALLOWANCES = (0, 1, 4, 16, 64)


def is_maintenance_due(
    rul: Column, settings: ExperimentSettings = EXPERIMENT
) -> Column:
    """Return 1 if ``rul`` is within the maintenance horizon, else 0."""
    return to_indicator(rul <= settings.maintenance_horizon)


def failures(readings_df: DataFrame) -> DataFrame:
    """Return the failure cycle and reading count for each engine."""
    return readings_df.groupBy(UNIT).agg(
        F.max(CYCLE).alias("failure_cycle"), count("*").alias("row_count")
    )


def with_labels(
    readings_df: DataFrame,
    settings: ExperimentSettings = EXPERIMENT,
    engines: DataFrame | None = None,
) -> DataFrame:
    """Add the ``rul_raw`` (uncapped), ``rul`` (capped) and ``maintenance_due`` labels.

    If given, ``engines`` supplies each engine's ``failure_cycle``; its other columns are added too.
    """
    if engines is None:
        engines = materialize(failures(readings_df).drop("row_count"))
    rul = col("failure_cycle") - col(CYCLE)
    labels = {
        "rul_raw": rul,
        "rul": rul if settings.rul_cap is None else least(rul, lit(settings.rul_cap)),
        "maintenance_due": is_maintenance_due(rul, settings),
    }
    return (
        lookup_join(readings_df, engines, [UNIT])
        .withColumns(labels)
        .drop("failure_cycle")
    )


def filter_at_checkpoints(labelled_df: DataFrame) -> DataFrame:
    """Filter to labelled rows whose ``rul_raw`` is in ``CHECKPOINT_RULS``."""
    return labelled_df.filter(col("rul_raw").isin(*CHECKPOINT_RULS))


def compute_checkpoint_lookbacks(
    readings_df: DataFrame, engines: DataFrame, lookback: int
) -> DataFrame:
    """Return each engine's ``failure_cycle`` from ``engines`` and its lookback span, ``reach``.

    The ``reach`` cycles before any checkpoint contain at least ``lookback`` readings, or else all
    earlier readings. Cycles can be missing, so readings are counted, using only their key columns.
    """
    spans = [lookback + allowance for allowance in _MISSING_CYCLE_ALLOWANCES]

    def build_lookback_sql(checkpoint: int) -> str:
        when_clauses = " ".join(
            f"WHEN count_if(life > {checkpoint} AND life <= {checkpoint + span}) >= {lookback} THEN {span}"
            for span in spans
        )
        return f"least(CASE {when_clauses} END, max(life) - {checkpoint})"

    return (
        lookup_join(readings_df.select(UNIT, CYCLE), engines, [UNIT])
        .withColumn("life", col("failure_cycle") - col(CYCLE))
        .groupBy(UNIT, "failure_cycle")
        .agg(
            expr(
                f"greatest({', '.join(map(build_lookback_sql, CHECKPOINT_RULS))}) AS reach"
            )
        )
    )


def filter_checkpoint_windows(labelled_df: DataFrame) -> DataFrame:
    """Filter to labelled rows at a checkpoint or up to ``reach`` cycles before one.

    Rows with a null cycle are also kept: they sort first, so they may fall in a lookback window.
    """
    checkpoints = sorted(CHECKPOINT_RULS, reverse=True)
    when_clauses = " ".join(f"WHEN rul_raw >= {rul} THEN {rul}" for rul in checkpoints)
    in_window = f"rul_raw IS NULL OR rul_raw - CASE {when_clauses} END <= reach"
    return labelled_df.filter(in_window).drop("reach")


def compute_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Compute balanced class weights, giving both ``maintenance_due`` classes the same total."""
    class_counts_df = labelled_df.groupBy("maintenance_due").agg(
        count("*").alias("row_count")
    )
    total_rows = class_counts_df.agg(F.sum("row_count")).scalar()
    return class_counts_df.withColumn(
        "class_weight", total_rows / (2 * col("row_count"))
    )
