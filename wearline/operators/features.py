"""Causal health features: sensor means and standard deviations over a trailing five-row window."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from wearline.columns import (
    CYCLE,
    MEASUREMENTS,
    READING_ID,
    READING_ORDER,
    SENSORS,
    UNIT,
)
from wearline.functions.literals import create_literal_df
from wearline.operators.joins import lookup_join
from wearline.operators.ranking import RECENCY, endpoint_agg, get_latest_rows
from wearline.operators.segments import Segments, lag_column_name
from wearline.operators.statistics import ColumnProfile
from wearline.session import materialize

WINDOW_ROWS = 5
LOOKBACK = WINDOW_ROWS - 1
IS_ENDPOINT = "is_endpoint"

_PARTITION_COUNT_UPPER_BOUND = 2**24


def rolling_mean_name(sensor: str) -> str:
    """Return the column name for a sensor's rolling mean."""
    return f"{sensor}_mean_{WINDOW_ROWS}"


def rolling_std_name(sensor: str) -> str:
    """Return the column name for a sensor's rolling standard deviation."""
    return f"{sensor}_std_{WINDOW_ROWS}"


def rolling_feature_names(sensors: Iterable[str]) -> list[str]:
    """Return the sensors' rolling feature names in model input order."""
    return [
        name
        for sensor in sensors
        for name in (rolling_mean_name(sensor), rolling_std_name(sensor))
    ]


def get_sensor_columns(columns: Iterable[str]) -> list[str]:
    """Return the sensor columns in ``columns``."""
    return [column for column in columns if column in SENSORS]


def get_rolling_feature_sensors(features: Iterable[str]) -> list[str]:
    """Return the sensors whose rolling mean or standard deviation is in ``features``."""
    feature_set = set(features)
    return [
        sensor
        for sensor in SENSORS
        if not feature_set.isdisjoint(rolling_feature_names([sensor]))
    ]


def with_health_features(
    readings_df: DataFrame, sensors: Sequence[str], segments: Segments | None = None
) -> DataFrame:
    """Add the given sensors' per-engine rolling features to every reading."""
    segments = segments or Segments.of(readings_df, READING_ORDER)
    return compute_rolling_features(
        segments.with_lags(readings_df, sensors, LOOKBACK), sensors, readings_df.columns
    )


def with_model_features(readings_df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add the rolling features required by a model to every reading."""
    return with_health_features(readings_df, get_rolling_feature_sensors(features))


def compute_rolling_features(
    lagged_df: DataFrame, sensors: Sequence[str], keep_exprs: Sequence[str]
) -> DataFrame:
    """Select ``keep_exprs`` followed by rolling features computed from the sensors' lag columns."""
    features_df = lagged_df.selectExpr(*keep_exprs, *_rolling_expressions(sensors))
    # This coalesce merges no partitions; it only acts as a whole-stage codegen barrier. Fusing the
    # next step into this one would generate code too large to compile and halve the speed of both.
    return features_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return each engine's current reading, plus the ID and cycle of its last reading to arrive."""
    current_reading = endpoint_agg([READING_ID, CYCLE, *MEASUREMENTS], READING_ID)
    return (
        readings_df.groupBy(UNIT)
        .agg(
            current_reading.alias("current"),
            F.max(READING_ID).alias("last_reading_id"),
            max_by(CYCLE, READING_ID).alias("last_arrived_cycle"),
        )
        .select(UNIT, "current.*", "last_reading_id", "last_arrived_cycle")
        .withColumn("arrived_last", col(READING_ID) == col("last_reading_id"))
    )


def get_engine_tails(readings_df: DataFrame, num_rows: int = 1) -> DataFrame:
    """Return the readings needed to featurize each engine's endpoint and last ``num_rows`` rows.

    The endpoint is flagged by ``is_endpoint``. Any number of resent duplicates can follow it, so
    rows up to it and rows after it are trimmed separately. The tails of two sets of readings
    contain the tail of their union, so streaming state can hold tails instead of full histories.
    """
    bounds_df = materialize(_tail_bounds(readings_df, num_rows + LOOKBACK))
    recent_df = lookup_join(readings_df, bounds_df, [UNIT]).filter(
        col(CYCLE) >= col("_start_cycle")
    )
    is_endpoint = col(READING_ID) == col("_end_id")
    flagged_df = recent_df.withColumns(
        {
            IS_ENDPOINT: is_endpoint,
            "_resent": (col(CYCLE) == col("_end_cycle")) & ~is_endpoint,
        }
    )
    tails_df = get_latest_rows(
        flagged_df, num_rows + LOOKBACK, READING_ORDER, (UNIT, "_resent")
    )
    return tails_df.select(*readings_df.columns, IS_ENDPOINT)


def compute_tail_features(
    tails_df: DataFrame, sensors: Sequence[str], num_rows: int = 0
) -> DataFrame:
    """Return each engine's endpoint and last ``num_rows`` rows with features and ``recency``.

    ``tails_df`` is the output of ``get_engine_tails``.
    """
    recency_window = Window.partitionBy(UNIT).orderBy(
        *(desc(key) for key in READING_ORDER)
    )
    ranked_df = tails_df.withColumn(RECENCY, row_number().over(recency_window))
    features_df = with_health_features(ranked_df, sensors, Segments(READING_ORDER))
    return features_df.filter(col(IS_ENDPOINT) | (col(RECENCY) <= num_rows))


def compute_recent_features(
    readings_df: DataFrame, features: Iterable[str], num_rows: int = 0
) -> DataFrame:
    """Compute only the required features for each engine's endpoint and last ``num_rows`` rows."""
    tails_df = get_engine_tails(readings_df, max(num_rows, 1))
    return compute_tail_features(
        tails_df, get_rolling_feature_sensors(features), num_rows
    )


def build_feature_selection(
    spark: SparkSession, profiles: Mapping[str, ColumnProfile]
) -> DataFrame:
    """Report which candidate features pass the variance filter and their model input positions."""
    selected_features = [name for name, profile in profiles.items() if profile.varies]
    rows = (
        (
            (name, profile.variance, True, selected_features.index(name) + 1)
            if profile.varies
            else (name, None if profile.variance is None else 0.0, False, None)
        )
        for name, profile in profiles.items()
    )
    schema = (
        "feature string, sample_variance double, kept boolean, feature_position int"
    )
    return create_literal_df(spark, rows, schema)


def melt(readings_df: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and measurement in a single scan, keeping nulls."""
    id_cols = [READING_ID, UNIT, CYCLE]
    long_df = readings_df.unpivot(
        id_cols, list(MEASUREMENTS), "signal_name", "signal_value"
    )
    return long_df.select(READING_ID, "signal_name", UNIT, CYCLE, "signal_value")


def _rolling_expressions(sensors: Iterable[str]) -> list[str]:
    """Build SQL expressions for the rolling features from each sensor's lag columns.

    Nulls count towards the window size but are excluded from the statistics. The standard deviation
    uses pairwise differences, so it is exactly 0 for equal values and stays numerically stable when
    the mean is large. This is about three times faster than aggregating over a sliding frame.
    """
    expressions = []
    for sensor in sensors:
        lag_cols = [
            lag_column_name(sensor, offset) for offset in reversed(range(WINDOW_ROWS))
        ]
        count_sql = " + ".join(f"if({column} IS NULL, 0D, 1D)" for column in lag_cols)
        sum_sql = " + ".join(f"coalesce({column}, 0D)" for column in lag_cols)
        squared_diffs_sql = " + ".join(
            f"coalesce(({a} - {b}) * ({a} - {b}), 0D)"
            for a, b in combinations(lag_cols, 2)
        )
        expressions.append(
            f"try_divide({sum_sql}, {count_sql}) AS {rolling_mean_name(sensor)}"
        )
        expressions.append(
            f"sqrt({squared_diffs_sql}) / greatest({count_sql}, 1D) AS {rolling_std_name(sensor)}"
        )
    return expressions


def _tail_bounds(readings_df: DataFrame, min_rows: int) -> DataFrame:
    """Return each engine's endpoint and a start cycle at least ``min_rows`` readings before it.

    Keys are counted in blocks of cycles to avoid sorting or shuffling most readings.
    """
    blocks_df = readings_df.groupBy(
        UNIT, floor(col(CYCLE) / min_rows).alias("block")
    ).agg(
        count("*").alias("size"),
        F.min(CYCLE).alias("start"),
        endpoint_agg(READING_ORDER, READING_ID).alias("end"),
    )
    newer_blocks_window = (
        Window.partitionBy(UNIT)
        .orderBy(RECENCY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Exclude the latest block from the count, as it may contain only duplicates of the endpoint.
    running_count = F.sum(when(col(RECENCY) > 1, col("size"))).over(newer_blocks_window)
    endpoint = min_by("end", RECENCY)
    return (
        get_latest_rows(blocks_df, min_rows + 1, ["block"])
        .withColumn("collected", coalesce(running_count, lit(0)))
        .filter(col("collected") < min_rows)
        .groupBy(UNIT)
        .agg(
            F.min("start").alias("_start_cycle"),
            endpoint[CYCLE].alias("_end_cycle"),
            endpoint[READING_ID].alias("_end_id"),
        )
    )
