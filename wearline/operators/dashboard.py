"""Build the tables for the fleet dashboard and evaluation charts.

``fleet`` has one row per engine with its current ``cycle``, ``predicted_rul`` and ``risk``. It can
come from either a score log or a dashboard export.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    ceil,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from wearline.columns import CYCLE, UNIT
from wearline.functions.literals import create_literal_df
from wearline.functions.numeric import floor_percent
from wearline.functions.text import engine_label
from wearline.operators.economics import each_threshold
from wearline.operators.features import IS_ENDPOINT
from wearline.operators.ranking import RECENCY, get_latest_rows, rank_all
from wearline.operators.segments import Segments
from wearline.session import materialize

# Minimum risk, in percent, at which an engine that breaches the threshold is shown as critical.
CRITICAL_PCT = 65
# Histogram bucket edges. The last edge exceeds 1 so that a risk of exactly 1.0 is included.
RISK_BAND_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.01)
# Display limits for the trend chart, priority review queue and feature importance chart.
HISTORY_LENGTH = 20
REVIEW_QUEUE_SIZE = 15
TOP_FEATURES = 10


class SearchFilter(NamedTuple):
    """A filter on engine label substring and risk state. A ``state`` of None matches any state."""

    text: str = ""
    state: str | None = None


def risk_state(threshold: float) -> Column:
    """Classify risk as ``stable`` below the threshold, else ``watch`` or, if high, ``critical``."""
    risk = F.col("risk")
    severity = when(risk >= CRITICAL_PCT / 100, "critical").otherwise("watch")
    return when(risk >= threshold, severity).otherwise("stable")


def risk_desc_order(risk_col: str = "risk") -> list[Column]:
    """Return the display sort order: risk descending, then engine ID ascending."""
    return [desc(risk_col), asc(UNIT)]


def search_fleet(
    fleet: DataFrame, searches: Sequence[SearchFilter], threshold: float
) -> DataFrame:
    """Return the engines matching each search, ranked by descending risk, in a single pass."""

    def build_predicate(search: SearchFilter) -> Column:
        label_match = lower("engine_label").contains(search.text.lower())
        return (
            label_match & (F.col("risk_state") == search.state)
            if search.state
            else label_match
        )

    search_ids = (
        when(build_predicate(search), i) for i, search in enumerate(searches, start=1)
    )
    labelled = fleet.select(
        UNIT,
        engine_label(F.col(UNIT)).alias("engine_label"),
        "risk",
        risk_state(threshold).alias("risk_state"),
    )
    matches = labelled.select(
        explode(array_compact(array(*search_ids))).alias("search_no"), "*"
    )
    matches = materialize(matches.withColumn("safety", -F.col("risk")))
    segments = Segments.of(matches, ["safety", UNIT], "search_no")
    return segments.with_position(matches, "result_position").drop("safety")


def summary_by_threshold(fleet: DataFrame) -> DataFrame:
    """Compute fleet summary metrics for each value of the threshold slider."""
    totals = fleet.groupBy(floor_percent(F.col("risk")).alias("reached")).agg(
        count("*").alias("count"), F.sum("predicted_rul").alias("life")
    )
    # Add a zero-count row so that every threshold appears in the result even for an empty fleet.
    totals = totals.unionByName(
        create_literal_df(fleet.sparkSession, [(0, 0, 0.0)], totals.schema)
    )
    is_due = F.col("reached") >= F.col("threshold_pct")
    is_critical = is_due & (F.col("reached") >= CRITICAL_PCT)
    return (
        totals.withColumn("threshold_pct", each_threshold())
        .groupBy("threshold_pct")
        .agg(
            F.sum("count").alias("engines"),
            F.sum(when(is_due, F.col("count")).otherwise(0)).alias("due"),
            F.sum(when(is_critical, F.col("count")).otherwise(0)).alias("critical"),
            try_divide(F.sum("life"), F.sum("count")).alias("mean_predicted_rul"),
        )
    )


def risk_histogram(fleet: DataFrame) -> DataFrame:
    """Count engines per risk bucket, including empty buckets."""
    buckets = (
        struct(
            lit(bucket_no).alias("bucket_no"),
            lit(start).alias("risk_from"),
            lit(end).alias("risk_to"),
            count_if((F.col("risk") >= start) & (F.col("risk") < end)).alias("engines"),
        )
        for bucket_no, (start, end) in enumerate(pairwise(RISK_BAND_EDGES))
    )
    return fleet.agg(array(*buckets).alias("bands")).select(inline("bands"))


def risk_queue(fleet: DataFrame, threshold: float) -> DataFrame:
    """Return the engines at or above the threshold, ranked by descending risk."""
    at_risk = fleet.filter(F.col("risk") >= threshold).select(
        UNIT, "cycle", "predicted_rul", "risk"
    )
    return rank_all(at_risk, risk_desc_order(), "queue_position").rows.select(
        UNIT,
        "queue_position",
        "cycle",
        "predicted_rul",
        "risk",
        risk_state(threshold).alias("risk_state"),
        (F.col("queue_position") <= REVIEW_QUEUE_SIZE).alias("review_first"),
    )


def get_riskiest_engine(fleet: DataFrame) -> list[int]:
    """Return a list with the highest-risk engine's ID, or an empty list if the fleet is empty."""
    return [row[UNIT] for row in fleet.orderBy(*risk_desc_order()).take(1)]


def build_score_histories(scores: DataFrame) -> DataFrame:
    """Return each engine's scored cycle count and its latest scores in chronological order."""
    histories = (
        get_latest_rows(scores, HISTORY_LENGTH, [CYCLE]).groupBy(UNIT).agg(_history())
    )
    # Current scores are never null, so this equals the row count. Referencing both columns gives
    # the two join inputs the same projection, so Spark scans and shuffles the log only once.
    scored_cycles = count(F.col("predicted_rul") + F.col("risk")).alias("scored_cycles")
    totals = scores.groupBy(UNIT).agg(F.max(CYCLE).alias("cycle"), scored_cycles)
    return totals.join(histories, UNIT)


def build_engine_records(
    recent_scores: DataFrame, ground_truth: DataFrame, threshold: float, horizon: int
) -> DataFrame:
    """Build one dashboard record per engine from scored ``compute_recent_features`` output."""
    source_cols = {"cycle": CYCLE, "predicted_rul": "predicted_rul", "risk": "risk"}
    engines = recent_scores.groupBy(UNIT).agg(
        *(max_by(col, IS_ENDPOINT).alias(name) for name, col in source_cols.items()),
        _history()
    )
    return engines.join(ground_truth, UNIT, "left").select(
        UNIT,
        "cycle",
        F.col("rul").alias("actual_rul"),
        "predicted_rul",
        "risk",
        (F.col("risk") >= threshold).alias("recommended"),
        (F.col("rul") <= horizon).alias("actual_maintenance"),
        "history",
    )


def maintenance_cases(predictions: DataFrame) -> DataFrame:
    """Rank labelled true positives, false positives and false negatives by descending risk."""
    cases = predictions.filter(
        F.col("maintenance_actual") + F.col("maintenance_predicted") > 0
    )
    ranked = rank_all(
        cases, risk_desc_order("maintenance_probability"), "case_position"
    ).rows
    return ranked.select(UNIT, "case_position", *cases.drop(UNIT).columns)


def prediction_rankings(predictions: DataFrame) -> DataFrame:
    """Rank engines by actual RUL and by risk, and add the parity plot's shared axis maximum."""
    labelled = predictions.filter(F.col("rul_actual").isNotNull()).select(
        UNIT,
        "rul_actual",
        "rul_predicted",
        F.col("maintenance_probability").alias("risk"),
    )
    ranked_by_rul = rank_all(
        labelled, [desc("rul_actual"), asc(UNIT)], "actual_position"
    ).rows
    rankings = rank_all(ranked_by_rul, risk_desc_order(), "risk_position").rows
    max_rul = ranked_by_rul.agg(F.max(greatest("rul_actual", "rul_predicted"))).scalar()
    return rankings.withColumn("axis_maximum", ceil(max_rul / 10) * 10.0)


def _history() -> Column:
    point = struct(
        F.col(CYCLE).alias("cycle"),
        F.round("predicted_rul", 2).alias("predicted_rul"),
        F.round("risk", 4).alias("risk"),
    )
    recent_point = when(
        F.col(RECENCY) <= HISTORY_LENGTH, struct(RECENCY, point.alias("point"))
    )
    return sort_array(collect_list(recent_point), asc=False)["point"].alias("history")
