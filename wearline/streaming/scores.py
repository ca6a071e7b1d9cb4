"""Streaming jobs that process scores from the monitoring service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wearline.columns import CYCLE, SCORE_ID, UNIT
from wearline.operators import alerts, triage
from wearline.operators.joins import FIRST_CYCLE, cycles_between
from wearline.operators.ranking import RECENCY, get_latest_rows
from wearline.operators.scores import (
    filter_complete_scores,
    standing_scores,
    with_predicted_rul,
)
from wearline.session import run_concurrently, materialize
from wearline.settings import LIMITS, OPERATIONS, DecisionLimits, OperationsSettings
from wearline.sinks.keyed_table import KeyedTable, Transform
from wearline.sources.folders import Folder
from wearline.streaming.job import StreamJob, build_batch_key_filter

_RISK_SCHEMA = f"{UNIT} bigint, {CYCLE} bigint, {SCORE_ID} bigint, risk double"


class TriageBoard(StreamJob):
    """Maintains each engine's action and priority, retaining only its latest deduplicated scores."""

    def __init__(
        self,
        folder: Folder,
        limits: DecisionLimits = LIMITS,
        settings: OperationsSettings = OPERATIONS,
    ) -> None:
        super().__init__(folder)
        self.limits, self.settings = limits, settings
        self.recent = KeyedTable(
            folder / "recent",
            f"{_RISK_SCHEMA}, rul_estimate double, ood_score double",
            [UNIT],
        )
        self.board = KeyedTable(
            folder / "board",
            f"{UNIT} bigint, cycle bigint, consecutive_alert_cycles int, "
            "triage string, priority_score double",
            [UNIT],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.recent.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.recent.read(
            build_batch_key_filter(batch_df, [UNIT]), before=batch_id
        )
        deduped_df = standing_scores(batch_df.unionByName(stored_df))
        recent_df = get_latest_rows(
            deduped_df, self.settings.persistence_window, [CYCLE]
        ).drop(RECENCY)
        recent_df = materialize(recent_df)
        triaged_df = triage.triage_scores(
            with_predicted_rul(recent_df), self.limits, self.settings
        )
        self.recent.upsert(recent_df, batch_id)
        self.board.upsert(triaged_df, batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


class AlertEpisodes(StreamJob):
    """Maintains persistent alert episodes, which late scores can create, extend, merge or split.

    Each engine is reprocessed from just after its last below-threshold score preceding the batch's
    earliest cycle, as nothing up to that point can change. Episodes that reprocessing no longer
    finds are soft-deleted (marked ``withdrawn``). The start of each engine's current run of breaches
    is stored, so a below-threshold engine whose scores arrive in order needs no history lookup.
    """

    def __init__(
        self,
        folder: Folder,
        threshold: float = LIMITS.threshold,
        settings: OperationsSettings = OPERATIONS,
    ) -> None:
        super().__init__(folder)
        self.threshold = threshold
        self.settings = settings
        self.risks = KeyedTable(
            folder / "risks", _RISK_SCHEMA, [UNIT, CYCLE], merge=standing_scores
        )
        self.episodes = KeyedTable(
            folder / "episodes",
            f"{UNIT} bigint, start_cycle bigint, alert_cycle bigint, end_cycle bigint, "
            "breaches bigint, peak_risk double, still_open boolean, withdrawn boolean",
            [UNIT, "start_cycle"],
        )
        self.runs = KeyedTable(
            folder / "runs",
            f"{UNIT} bigint, run_start bigint, last_cycle bigint",
            [UNIT],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            filter_complete_scores(batch_df)
            .dropna(subset=SCORE_ID)
            .select(*self.risks.columns)
        )
        ranges = self.replay_ranges(incoming_df, batch_id)
        stored_df = self.history(ranges, batch_id).withColumn("in_batch", lit(False))
        combined_df = incoming_df.withColumn("in_batch", lit(True)).union(stored_df)
        deduped_df = materialize(standing_scores(combined_df, flags=["in_batch"]))
        risk_series_df = alerts.select_risk_series(deduped_df)

        episodes_df = alerts.alert_episodes(
            risk_series_df, self.threshold, self.settings
        )
        existing_df = self._standing(
            lambda df: cycles_between(df, ranges, "start_cycle"), batch_id
        )
        changes_df = episodes_df.join(
            existing_df.select(*self.episodes.keys), self.episodes.keys, "full"
        )
        changes_df = changes_df.withColumn("withdrawn", isnull("alert_cycle"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.risks.upsert(deduped_df.filter("in_batch"), batch_id),
            lambda: self.runs.upsert(
                self._current_runs(risk_series_df, ranges), batch_id
            ),
            lambda: self.episodes.upsert(changes_df, batch_id),
        )

    def replay_ranges(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the cycle range to reprocess for each engine in the batch.

        ``since`` is the first cycle to reprocess and ``until`` is the engine's last stored cycle.
        """
        engines_df = materialize(
            batch_df.groupBy(UNIT)
            .agg(F.min(CYCLE).alias("earliest"))
            .join(
                self.runs.read(
                    build_batch_key_filter(batch_df, [UNIT]), before=batch_id
                ),
                UNIT,
                "left",
            )
        )
        is_late = col("earliest") < col("run_start")
        first_cycle = lit(FIRST_CYCLE)
        history_bounds = first_cycle.alias("since"), (col("earliest") - 1).alias(
            "until"
        )
        history_df = self.history(
            engines_df.filter(is_late).select(UNIT, *history_bounds), batch_id
        )
        run_starts_df = history_df.groupBy(UNIT).agg(
            self._after_last_calm().alias("after_calm")
        )
        since = when(is_late, col("after_calm")).otherwise(col("run_start"))
        bounds = coalesce(since, first_cycle).alias("since"), col("last_cycle").alias(
            "until"
        )
        return materialize(
            engines_df.join(run_starts_df, UNIT, "left").select(UNIT, *bounds)
        )

    def history(self, ranges: DataFrame, batch_id: int) -> DataFrame:
        """Return the scores in the given cycle ranges that were stored before ``batch_id``."""
        non_empty_ranges = ranges.filter("since <= until")
        return self.risks.read(
            lambda df: cycles_between(df, non_empty_ranges), before=batch_id
        )

    def result(self) -> DataFrame:
        return self._standing()

    def _standing(
        self, key_filter: Transform | None = None, before: int | None = None
    ) -> DataFrame:
        return (
            self.episodes.read(key_filter, before)
            .filter("NOT withdrawn")
            .drop("withdrawn")
        )

    def _after_last_calm(self) -> Column:
        return F.max(when(col("risk") < self.threshold, col(CYCLE))) + 1

    def _current_runs(self, risk_series_df: DataFrame, ranges: DataFrame) -> DataFrame:
        run_bounds_df = risk_series_df.groupBy(UNIT).agg(
            self._after_last_calm().alias("run_start"), F.max(CYCLE).alias("last_cycle")
        )
        return run_bounds_df.join(ranges, UNIT).withColumn(
            "run_start", coalesce("run_start", "since")
        )
