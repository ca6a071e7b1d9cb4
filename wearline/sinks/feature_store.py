"""A persisted table of rolling features, updated incrementally as new readings arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearline.columns import CYCLE, READING_ID, READING_ORDER, SENSORS, UNIT
from wearline.operators.features import (
    LOOKBACK,
    compute_rolling_features,
    rolling_feature_names,
)
from wearline.operators.joins import (
    FIRST_CYCLE,
    LAST_CYCLE,
    cycles_between,
    lookup_join,
)
from wearline.operators.ranking import get_latest_rows
from wearline.operators.segments import Segments, lag_column_name
from wearline.session import materialize
from wearline.sinks.keyed_table import KeyedTable
from wearline.sources.folders import Folder

# The reading ID determines the engine and cycle. Both are keys so that reads can filter on them.
_KEYS = (READING_ID, UNIT, CYCLE)
_FEATURES = rolling_feature_names(SENSORS)
# Number of cycles to search first for the rows preceding a batch; allows for some gaps.
_NEAR_CYCLES = 4 * LOOKBACK


class FeatureStore:
    """A table of sensor values and features per reading, always equivalent to a full rebuild.

    Each engine's last four readings (its tail) are also stored separately. In-order readings need
    only the tail, so even a fleet-wide batch avoids scanning the main table.
    """

    def __init__(self, folder: Folder) -> None:
        self._table = KeyedTable(
            folder, _build_schema(*SENSORS, *_FEATURES), [UNIT, *READING_ORDER]
        )
        self._tails = KeyedTable(folder / "_tails", _build_schema(*SENSORS), [UNIT])

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self._table.read()

    def merge(self, readings: DataFrame) -> DataFrame:
        """Insert new readings and update the stored rows whose rolling windows include them.

        Returns the changed rows with their ``change_type``. Changes are published atomically, so
        repeating a merge or retrying an interrupted one does not create duplicates.
        """
        batch = readings.select(*_KEYS, *SENSORS)
        if self._table.next_version() == 0:
            self._publish(
                _compute_changed_features(batch.withColumn("is_new", lit(True))), batch
            )
            changes = self.read().withColumn("change_type", lit("insert"))
        else:
            stored_df = materialize(self.surroundings(batch))
            new_df = batch.join(stored_df, READING_ID, "anti").withColumn(
                "is_new", lit(True)
            )
            combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(new_df)
            changes = materialize(_compute_changed_features(combined_df))
            if not changes.isEmpty():
                self._publish(changes, combined_df)
        return changes.select(*_KEYS, "change_type", *_FEATURES)

    def surroundings(self, batch: DataFrame) -> DataFrame:
        """Return the stored readings needed to compute features for the batch.

        For each engine, they start at least four readings before its earliest one in the batch.
        """
        engines = materialize(batch.groupBy(UNIT).agg(F.min(CYCLE).alias("earliest")))
        if not self._tails_are_current():
            return self._history(engines)
        tails = self._tails.read(lambda df: lookup_join(df, engines, [UNIT], "semi"))
        overlapping_tails = tails.join(engines, UNIT).filter(
            col(CYCLE) >= col("earliest")
        )
        late_engines = materialize(
            overlapping_tails.select(UNIT, "earliest").distinct()
        )
        if late_engines.isEmpty():
            return tails
        return self._history(late_engines).unionByName(
            tails.join(late_engines, UNIT, "anti")
        )

    def _publish(self, changes: DataFrame, recent_df: DataFrame) -> None:
        """Upsert the changes, then update the affected engines' tails from ``recent_df``.

        If an earlier merge failed between the two writes, rebuild all tails from the main table.
        """
        version = self._table.next_version()
        tails_were_current = self._tails_are_current()
        self._table.upsert(changes, version)
        source_df = recent_df if tails_were_current else self.read()
        self._tails.upsert(get_latest_rows(source_df, LOOKBACK, READING_ORDER), version)

    def _tails_are_current(self) -> bool:
        return self._tails.next_version() == self._table.next_version()

    def _history(self, engines: DataFrame) -> DataFrame:
        """Read the main table from each engine's ``earliest`` cycle onward, plus lookback rows.

        Older history is searched only for engines with too few readings just before that cycle.
        """
        start_cycle = col("earliest") - _NEAR_CYCLES
        recent_ranges = engines.withColumns(
            {"since": start_cycle, "until": lit(LAST_CYCLE)}
        )
        recent_df = self._table.read(partial(cycles_between, ranges=recent_ranges))
        lookback_df = lookup_join(recent_df, recent_ranges, [UNIT]).filter(
            col(CYCLE) < col("earliest")
        )
        covered_engines = (
            lookback_df.groupBy(UNIT).count().filter(col("count") >= LOOKBACK)
        )
        older_bounds = lit(FIRST_CYCLE).alias("since"), (col("since") - 1).alias(
            "until"
        )
        older_ranges = materialize(
            recent_ranges.join(covered_engines, UNIT, "anti").select(
                UNIT, *older_bounds
            )
        )
        older_df = self._table.read(
            lambda df: get_latest_rows(
                cycles_between(df, older_ranges), LOOKBACK, READING_ORDER
            )
        )
        return recent_df.union(older_df).select(*_KEYS, *SENSORS)


def _build_schema(*value_cols: str) -> str:
    return ", ".join(
        [
            *(f"{key} bigint" for key in _KEYS),
            *(f"{name} double" for name in value_cols),
        ]
    )


def _compute_changed_features(readings: DataFrame) -> DataFrame:
    """Compute features for readings that are new or have a new reading in their window."""
    segments = Segments.of(readings, READING_ORDER)
    lagged_df = segments.with_lags(readings, [*SENSORS, "is_new"], LOOKBACK)
    is_affected = " OR ".join(
        lag_column_name("is_new", lag) for lag in range(LOOKBACK + 1)
    )
    change_type = "if(is_new, 'insert', 'update') AS change_type"
    return compute_rolling_features(
        lagged_df.filter(is_affected), SENSORS, [*_KEYS, *SENSORS, change_type]
    )
