"""Fleet dashboard views built from the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.columns import CYCLE, UNIT
from wearline.operators import dashboard
from wearline.operators.dashboard import SearchFilter
from wearline.operators.ranking import get_top_n
from wearline.plans.inputs import (
    load_latest_fleet_scores,
    load_fleet_predictions,
    scored_cycles,
)
from wearline.settings import LIMITS

# Preset search filters for the fleet table.
SAVED_SEARCHES = (
    SearchFilter(),
    SearchFilter("eNg-0", "critical"),
    SearchFilter("7", "watch"),
)


def fleet_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[SearchFilter] = SAVED_SEARCHES,
    threshold: float = LIMITS.threshold,
) -> DataFrame:
    """Return the engines matching each search's label and risk state, ranked by descending risk."""
    return dashboard.search_fleet(
        load_latest_fleet_scores(spark, data_dir), searches, threshold
    )


def fleet_summary_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute due and critical engine counts and mean RUL for each threshold slider value."""
    return dashboard.summary_by_threshold(load_latest_fleet_scores(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a five-bucket histogram of the fleet's latest risk scores."""
    return dashboard.risk_histogram(load_latest_fleet_scores(spark, data_dir))


def risk_queue(
    spark: SparkSession, data_dir: str, threshold: float = LIMITS.threshold
) -> DataFrame:
    """Return the engines at or above the risk threshold, ranked by descending risk."""
    return dashboard.risk_queue(load_latest_fleet_scores(spark, data_dir), threshold)


def review_queue(
    spark: SparkSession, data_dir: str, size: int = dashboard.REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the ``size`` highest-risk engines flagged for maintenance, with their ground truth."""
    recommended = load_fleet_predictions(spark, data_dir).filter(
        col("maintenance_predicted") == 1
    )
    order_by = dashboard.risk_desc_order("maintenance_probability")
    return get_top_n(recommended, order_by, size, "review_position")


def engine_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's most recent scored cycles for its trend chart."""
    return dashboard.build_score_histories(scored_cycles(spark, data_dir))


def riskiest_engine_trajectory(
    spark: SparkSession, data_dir: str, engine: int | None = None
) -> DataFrame:
    """Return an engine's full score history, defaulting to the one with the highest latest risk."""
    if engine is None:
        engine_ids = dashboard.get_riskiest_engine(
            load_latest_fleet_scores(spark, data_dir)
        )
    else:
        engine_ids = [engine]
    above_threshold = (col("risk") >= LIMITS.threshold).alias("above_threshold")
    trajectory = scored_cycles(spark, data_dir).filter(col(UNIT).isin(engine_ids))
    return trajectory.select(UNIT, CYCLE, "predicted_rul", "risk", above_threshold)
