"""Streaming jobs that process telemetry readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, struct, when

from wearline.columns import CYCLE, MEASUREMENTS, READING_ID, UNIT
from wearline.functions.dates import utc_date, utc_month
from wearline.functions.numeric import count_nulls
from wearline.learning.saved_models import Scorer
from wearline.operators import drift, features, quality
from wearline.session import materialize
from wearline.sinks.keyed_table import KeyedTable
from wearline.sources.folders import Folder
from wearline.sources.tables import SCHEMAS
from wearline.streaming.job import StreamJob, build_batch_key_filter

_DAILY_COUNT_COLUMNS = (
    "row_count",
    "missing_values",
    "outside_cells",
    "distinct_cycles",
)
_DAILY_CYCLE_KEY = ("reading_date", UNIT, CYCLE)


class TelemetryUpsert(StreamJob):
    """Upserts the latest reading per engine and cycle, with a count of all copies received."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        measurement_fields = ", ".join(f"{name} double" for name in MEASUREMENTS)
        schema = f"{UNIT} bigint, {CYCLE} bigint, {READING_ID} bigint, copies bigint, {measurement_fields}"
        self.table = KeyedTable(
            folder / "telemetry", schema, [UNIT, CYCLE], merge=_deduplicate_readings
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            _deduplicate_readings(batch_df.withColumn("copies", lit(1))), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyQuality(StreamJob):
    """Maintains a report of missing values, duplicate cycles and out-of-range values per UTC date."""

    def __init__(self, folder: Folder, training_df: DataFrame) -> None:
        super().__init__(folder)
        ranges = self.pinned(
            "ranges", lambda: quality.compute_normal_ranges(training_df)
        )
        self.ranges = {
            signal: quality.NormalRange(*limits) for signal, limits in ranges.items()
        }
        self.cycles = KeyedTable(
            folder / "cycles",
            f"reading_date date, {UNIT} bigint, {CYCLE} bigint",
            _DAILY_CYCLE_KEY,
        )
        count_fields = ", ".join(f"{name} bigint" for name in _DAILY_COUNT_COLUMNS)
        self.days = KeyedTable(
            folder / "days",
            f"reading_date date, {count_fields}",
            ["reading_date"],
            merge=_sum_by_day,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            utc_date("recorded_at").alias("reading_date"),
            UNIT,
            CYCLE,
            count_nulls(MEASUREMENTS).alias("missing"),
            quality.count_out_of_range(self.ranges).alias("outside"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cycles_df = materialize(
            batch_df.groupBy(*_DAILY_CYCLE_KEY).agg(
                count("*").alias("row_count"),
                F.sum("missing").alias("missing_values"),
                F.sum("outside").alias("outside_cells"),
            )
        )
        stored_df = self.cycles.read(
            build_batch_key_filter(cycles_df, _DAILY_CYCLE_KEY), before=batch_id
        )
        counts_df = cycles_df.join(
            stored_df.withColumn("distinct_cycles", lit(0)),
            list(_DAILY_CYCLE_KEY),
            "left",
        ).fillna(1, ["distinct_cycles"])
        self.days.upsert(_sum_by_day(counts_df), batch_id)
        self.cycles.upsert(cycles_df, batch_id)

    def result(self) -> DataFrame:
        signal_value_count = greatest(col("row_count") * len(self.ranges), lit(1))
        report_df = self.days.read().select(
            "reading_date",
            "row_count",
            "missing_values",
            (col("row_count") - col("distinct_cycles")).alias("duplicate_cycles"),
            (col("outside_cells") / signal_value_count).alias("outside_rate"),
        )
        status = (
            when(greatest("missing_values", "duplicate_cycles") > 0, quality.FAIL)
            .when(col("outside_rate") > quality.MAX_OUT_OF_RANGE_RATE, quality.WARN)
            .otherwise(quality.PASS)
        )
        return report_df.withColumn("status", status)


class MonthlyDrift(StreamJob):
    """Tracks each signal's drift per UTC month. State is ten bin counts per month and signal."""

    output_mode = "update"

    def __init__(self, folder: Folder, training_df: DataFrame) -> None:
        super().__init__(folder)
        baseline = self.pinned("baseline", lambda: drift.signal_baseline(training_df))
        self.baseline = {
            name: drift.Distribution(*params) for name, params in baseline.items()
        }
        self.table = KeyedTable(
            folder / "drift",
            "month_start date, feature string, value_count bigint, psi double, status string",
            ["month_start", "feature"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_month_df = stream_df.withColumn("month_start", utc_month("recorded_at"))
        return drift.bin_counts(with_month_df, self.baseline, ["month_start"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even on replay: the state store only advances when the batch is evaluated.
        counts_df = materialize(batch_df)
        psi_df = drift.stability(counts_df, self.baseline, ["month_start"])
        self.table.upsert(
            psi_df.withColumnRenamed("fleet_values", "value_count"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class FleetScoring(StreamJob):
    """Maintains each engine's predicted RUL and risk, retaining at most ten readings per engine."""

    def __init__(self, folder: Folder, models: Scorer) -> None:
        super().__init__(folder)
        self.models = models
        self.tails = KeyedTable(folder / "tails", SCHEMAS["train_readings"], [UNIT])
        self.scores = KeyedTable(
            folder / "scores",
            f"{UNIT} bigint, {READING_ID} bigint, {CYCLE} bigint, "
            "predicted_rul double, risk double, recommended boolean",
            [UNIT],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.tails.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.tails.read(
            build_batch_key_filter(batch_df, [UNIT]), before=batch_id
        )
        tails_df = materialize(
            features.get_engine_tails(batch_df.unionByName(stored_df))
        )
        features_df = features.compute_tail_features(
            tails_df, features.get_rolling_feature_sensors(self.models.features)
        )
        is_recommended = col("risk") >= self.models.threshold
        scored_df = self.models.score(features_df).withColumn(
            "recommended", is_recommended
        )
        self.tails.upsert(tails_df, batch_id)
        self.scores.upsert(scored_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    # Use a single max_by over a struct: one per column would shuffle a copy of the ID for each.
    deduped_df = readings.groupBy(UNIT, CYCLE).agg(
        max_by(struct(*MEASUREMENTS), READING_ID).alias("last"),
        F.max(READING_ID).alias(READING_ID),
        F.sum("copies").alias("copies"),
    )
    return deduped_df.select(UNIT, CYCLE, READING_ID, "copies", "last.*")


def _sum_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("reading_date").agg(
        *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
    )
