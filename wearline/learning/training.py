"""The training table shared by all models, with labels, features and split assignments."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from wearline.columns import CYCLE, READING_ID, READING_ORDER, SIGNALS, UNIT
from wearline.operators import features, labels, splits
from wearline.operators.segments import Segments
from wearline.operators.statistics import profile_columns, drop_constant_profiles
from wearline.session import MIN_BINNED_ROWS, run_concurrently, get_size_limit
from wearline.settings import EXPERIMENT, ExperimentSettings
from wearline.sources.folders import Folder

# Each partition holds statistics for every tree node, so use only as many partitions as are needed
# to occupy the cluster's cores and fit each partition in memory.
_MIN_FILE_ROWS, _MAX_FILE_ROWS = 50_000, 2_000_000
# Approximate limit on the readings sorted per task for large tables, to avoid spilling to disk.
_MAX_SORTED_ROWS = 400_000


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered feature names and the fill values used to impute them."""

    names: tuple[str, ...]
    fill_values: tuple[float, ...]

    @classmethod
    def of(
        cls, df: DataFrame, development_df: DataFrame, signals: list[str]
    ) -> "FeatureSpace":
        """Build a feature space from the signals and their non-constant rolling features in ``df``.

        Fill values are means over the development split, so data from held-out engines does not
        leak into their own predictions.
        """
        rolling_cols = features.rolling_feature_names(
            features.get_sensor_columns(signals)
        )
        overall_profiles, development_profiles = run_concurrently(
            df.sparkSession,
            lambda: profile_columns(df, rolling_cols),
            lambda: profile_columns(development_df, signals + rolling_cols),
        )
        names = (*signals, *drop_constant_profiles(overall_profiles))
        return cls(
            names, tuple(development_profiles[name].mean or 0.0 for name in names)
        )

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        mean_cols = [
            features.rolling_mean_name(sensor)
            for sensor in features.get_sensor_columns(self.names)
        ]
        return list(dict.fromkeys([*self.names, *mean_cols]))

    def filled(self, df: DataFrame) -> DataFrame:
        """Impute null features with the sensor's rolling mean if available, else the fill value."""
        passthrough_cols = [
            column
            for column in df.columns
            if column not in self.names or column == CYCLE
        ]
        fill_exprs = [
            f"{sql} AS {name}" for name, sql in self._fills().items() if name != CYCLE
        ]
        return df.selectExpr(*passthrough_cols, *fill_exprs)

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the imputed features as the vector column ``features``."""
        values = expr(f"array({', '.join(self._fills().values())})")
        return df.withColumn("features", array_to_vector(values))

    def _fills(self) -> dict[str, str]:
        fill_exprs = {}
        for name, value in zip(self.names, self.fill_values, strict=True):
            mean_cols = [
                features.rolling_mean_name(sensor)
                for sensor in features.get_sensor_columns([name])
            ]
            fill_exprs[name] = f"coalesce({', '.join([name, *mean_cols])}, {value!r}D)"
        return fill_exprs


@dataclass(frozen=True)
class TrainingSet:
    """Readings with labels, features and engine split assignments, computed once for all fits.

    ``development`` is the subset of ``rows`` that models are trained on during evaluation.
    A single engine is used only for training, so nothing is held out and ``can_validate`` is false.
    """

    rows: DataFrame
    space: FeatureSpace
    row_count: int
    engine_count: int
    settings: ExperimentSettings

    @classmethod
    @contextmanager
    def prepare(
        cls, readings: DataFrame, settings: ExperimentSettings = EXPERIMENT
    ) -> Iterator["TrainingSet"]:
        """Build a training set from run-to-failure readings, scoped to a ``with`` block.

        The backing table in the shared folder is deleted on exit, so anything derived from the
        rows must be materialized inside the block.
        """
        spark = readings.sparkSession
        (signals, row_count), engines = run_concurrently(
            spark,
            lambda: find_varying_signals(readings),
            lambda: assign_engine_splits(readings, settings),
        )
        if row_count >= get_size_limit(
            spark, MIN_BINNED_ROWS
        ) and features.get_sensor_columns(signals):
            # Avoid shuffling the features, which are several times larger than the readings.
            features_df = with_signal_features(
                readings, signals, _build_balanced_segments(readings, row_count)
            )
            labelled_df = labels.with_labels(features_df, settings, engines)
        else:
            labelled_df = labels.with_labels(
                with_signal_features(readings, signals), settings, engines
            )
            labelled_df = _repartition_evenly(
                labelled_df, row_count, settings.random_state
            )
        with Folder.scratch(spark, "training") as folder:
            folder.write_table("rows", labelled_df)
            df = folder.read_table("rows")
            feature_space = FeatureSpace.of(
                df, df.filter(in_development_split()), signals
            )
            yield cls(df, feature_space, row_count, engines.count(), settings)

    @property
    def can_validate(self) -> bool:
        """Whether any engine is held out."""
        return self.engine_count > 1

    @property
    def is_large(self) -> bool:
        """Whether the row count meets the threshold for training on a binned copy."""
        return self.row_count >= get_size_limit(self.rows.sparkSession, MIN_BINNED_ROWS)

    @property
    def leaves_cores_idle(self) -> bool:
        """Whether there are too few rows for one fit to keep half of the cluster busy."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return 2 * self.row_count <= num_cores * _MIN_FILE_ROWS

    @property
    def development(self) -> DataFrame:
        """The rows of the engines that are not held out."""
        return self.rows.filter(in_development_split())

    @property
    def validation(self) -> DataFrame:
        """The rows of the held-out engines."""
        return self.rows.filter(col("split_name") == splits.VALIDATION)

    @property
    def checkpoints(self) -> DataFrame:
        """The validation rows at fixed numbers of cycles before failure."""
        return labels.filter_at_checkpoints(self.validation)

    def run_fits(self, *fit_tasks: Callable[[], Any]) -> list[Any]:
        """Run independent fits and return their results in order.

        Fits that each saturate the cluster run sequentially, so only one holds a copy of the data.
        """
        is_sequential = self.is_large and not self.leaves_cores_idle
        return run_concurrently(
            self.rows.sparkSession, *fit_tasks, at_once=1 if is_sequential else None
        )


def in_development_split() -> Column:
    """Return a predicate matching rows or engines in the development split."""
    return col("split_name") == splits.DEVELOPMENT


def find_varying_signals(readings: DataFrame) -> tuple[list[str], int]:
    """Return the non-constant signal columns and the number of readings."""
    profiles = profile_columns(readings, SIGNALS)
    if not drop_constant_profiles(profiles):
        raise ValueError("There is nothing to learn from: no signal varies in training")
    return list(drop_constant_profiles(profiles)), profiles[CYCLE].count


def assign_engine_splits(
    readings: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Return each engine's ``failure_cycle``, ``split_name`` and ``assurance_role``."""
    engines = splits.assign_roles(labels.failures(readings).drop("row_count"), settings)
    if not engines.filter(in_development_split()).isEmpty():
        return engines
    if engines.count() > 1:
        raise ValueError("validation_size leaves no engine to learn from")
    null_role = lit(None).cast("string")
    return engines.withColumns(
        {"split_name": lit(splits.DEVELOPMENT), "assurance_role": null_role}
    )


def with_signal_features(
    readings: DataFrame, signals: list[str], segments: Segments | None = None
) -> DataFrame:
    """Select the key columns and given signals, and add rolling features for the sensor signals."""
    selected_df = readings.select(*dict.fromkeys([READING_ID, UNIT, CYCLE, *signals]))
    return features.with_health_features(
        selected_df, features.get_sensor_columns(signals), segments
    )


def _build_balanced_segments(readings: DataFrame, row_count: int) -> Segments:
    """Build segments partitioned by key alone, with an equal number of partitions per core."""
    num_cores = readings.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(row_count / (num_cores * _MAX_SORTED_ROWS))
    num_partitions = min(
        num_cores * partitions_per_core, math.ceil(row_count / _MIN_FILE_ROWS)
    )
    return replace(Segments.of(readings, READING_ORDER), partitions=num_partitions)


def _repartition_evenly(df: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Repartition into evenly sized partitions, regardless of skew in rows per engine.

    Bootstrap sampling depends on row order, so each partition is sorted. Sorting by remaining life
    also routes adjacent rows to the same tree nodes, which improves CPU cache locality.
    """
    rows_per_core = math.ceil(
        row_count / df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = math.ceil(
        row_count / min(_MAX_FILE_ROWS, max(_MIN_FILE_ROWS, rows_per_core))
    )
    partition_id = pmod(
        xxhash64(UNIT, READING_ID, lit(seed)), lit(num_partitions)
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "rul_raw", UNIT, READING_ID
    )
