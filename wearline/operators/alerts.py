"""Alert on persistent risk, ignoring single-cycle noise. Expects one score per engine and cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, min_by, when

from wearline.columns import CYCLE, UNIT
from wearline.operators.joins import lookup_join
from wearline.operators.ranking import RECENCY, get_latest_rows
from wearline.operators.segments import Segments, lag_column_name
from wearline.session import materialize
from wearline.settings import EXPERIMENT, OPERATIONS, OperationsSettings


def select_risk_series(scores: DataFrame) -> DataFrame:
    """Select the columns needed for alert replay and episodes, which both read them repeatedly."""
    return scores.select(UNIT, CYCLE, "risk")


def get_alert_state(
    scores: DataFrame, threshold: float, settings: OperationsSettings = OPERATIONS
) -> DataFrame:
    """Return each engine's latest score and its current count of consecutive threshold breaches."""
    recent_scores = get_latest_rows(scores, settings.persistence_window, [CYCLE])
    latest_non_breach_rank = F.min(when(col("risk") < threshold, col(RECENCY)))
    run_length = coalesce(latest_non_breach_rank - 1, F.max(RECENCY))
    return (
        recent_scores.groupBy(UNIT)
        .agg(
            *(
                min_by(name, RECENCY).alias(name)
                for name in scores.columns
                if name != UNIT
            ),
            run_length.alias("consecutive_alert_cycles"),
            (run_length >= settings.persistent_cycles).alias("persistent_alert"),
        )
        .withColumnRenamed(CYCLE, "cycle")
    )


def with_alert_flags(
    scores: DataFrame,
    threshold: float,
    segments: Segments,
    settings: OperationsSettings = OPERATIONS,
) -> DataFrame:
    """Add the flags ``breach`` (risk at or above the threshold) and ``alert`` (persistent breach).

    Also adds ``quiet``, which is true when both the current and previous scores are non-breaches.
    """
    n_lags = settings.persistent_cycles - 1
    flagged = scores.withColumn("breach", col("risk") >= threshold)
    alert_condition = " AND ".join(
        lag_column_name("breach", lag) for lag in range(n_lags + 1)
    )
    lagged = segments.with_lags(flagged, ["breach"], max(n_lags, 1))
    return lagged.selectExpr(
        *flagged.columns,
        f"coalesce({alert_condition}, false) AS alert",
        f"coalesce(NOT (breach OR {lag_column_name('breach', 1)}), false) AS quiet",
    )


def replay_alerts(
    scores: DataFrame,
    engines: DataFrame,
    threshold: float,
    horizon: int = EXPERIMENT.maintenance_horizon,
    settings: OperationsSettings = OPERATIONS,
) -> DataFrame:
    """Return the first alert and early alert count for each engine with a ``failure_cycle``."""
    flagged = with_alert_flags(
        scores, threshold, Segments.of(scores, [CYCLE]), settings
    )
    cycle = col(CYCLE)
    failure_cycle = col("failure_cycle")
    first_alert_cycle = F.min(when(col("alert"), cycle))
    return (
        lookup_join(flagged, engines.select(UNIT, "failure_cycle"), [UNIT])
        .groupBy(UNIT, "failure_cycle")
        .agg(
            F.min(when(col("breach"), cycle)).alias("first_breach_cycle"),
            first_alert_cycle.alias("first_alert_cycle"),
            (failure_cycle - first_alert_cycle).alias("lead_cycles"),
            count_if(col("alert") & (failure_cycle - cycle > horizon)).alias(
                "early_alerts"
            ),
        )
    )


def alert_episodes(
    scores: DataFrame, threshold: float, settings: OperationsSettings = OPERATIONS
) -> DataFrame:
    """Return one row per run of consecutive breaches long enough to trigger an alert.

    Uses gaps-and-islands grouping: rows in a run share the same count of preceding non-breach rows,
    as does the non-breach row that closes it. A run without a closing row is still open. ``quiet``
    rows neither belong to a run nor close one, so they are filtered out before numbering the runs.
    """
    segments = Segments.of(scores, [CYCLE])
    flagged = with_alert_flags(scores, threshold, segments, settings).filter(
        "NOT quiet"
    )
    if segments.cuts:
        # Counting across segments reads the rows twice; materialize to avoid a second lag shuffle.
        flagged = materialize(flagged)
    return (
        segments.with_count_before(flagged, "NOT breach", "run_no")
        .groupBy(UNIT, "run_no")
        .agg(
            F.min(CYCLE).alias("start_cycle"),
            F.min(when(col("alert"), col(CYCLE))).alias("alert_cycle"),
            F.max(when(col("breach"), col(CYCLE))).alias("end_cycle"),
            count_if("breach").alias("breaches"),
            F.max("risk").alias("peak_risk"),
            bool_and("breach").alias("still_open"),
        )
        .filter(col("alert_cycle").isNotNull())
        .drop("run_no")
    )
