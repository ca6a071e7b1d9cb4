"""Data preparation for model training: labels, features and splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from wearline.columns import CYCLE, READING_ID, SENSORS, SIGNALS, UNIT
from wearline.operators import features, labels, splits
from wearline.operators.joins import lookup_join
from wearline.operators.outliers import REFERENCE_ROWS
from wearline.operators.statistics import profile_columns, drop_constant_profiles
from wearline.settings import EXPERIMENT
from wearline.sinks.feature_store import FeatureStore
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table

# Default engines and sensors for inspecting degradation curves.
DEFAULT_COHORT = (1, 25, 50, 75, 100)
DEFAULT_CURVES = ("sensor_2", "sensor_7", "sensor_11", "sensor_15")

_KEYS = (READING_ID, UNIT, CYCLE)


def rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each training reading with its raw RUL, capped RUL and maintenance-due flag."""
    labelled = labels.with_labels(_read_training_keys(spark, data_dir))
    return labelled.select(*_KEYS, "rul_raw", "rul", "maintenance_due")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that balance the minority maintenance-due class against healthy readings."""
    return labels.compute_class_weights(
        labels.with_labels(_read_training_keys(spark, data_dir))
    )


def cohort_trajectories(
    spark: SparkSession,
    data_dir: str,
    engines: Sequence[int] = DEFAULT_COHORT,
    sensors: Sequence[str] = DEFAULT_CURVES,
) -> DataFrame:
    """Return degradation curves for the given training engines, using predicate pushdown."""
    cohort = read_table(spark, data_dir, "train_readings").filter(
        col(UNIT).isin(list(engines))
    )
    return labels.with_labels(cohort).select(*_KEYS, *sensors, "rul_raw", "rul")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance of each raw signal and rolling feature, and whether it is selected."""
    training = read_table(spark, data_dir, "train_readings")
    raw_profiles = profile_columns(training, SIGNALS)
    sensors = features.get_sensor_columns(drop_constant_profiles(raw_profiles))
    features_df = features.with_health_features(training, sensors)
    return features.build_feature_selection(
        spark,
        raw_profiles
        | profile_columns(features_df, features.rolling_feature_names(sensors)),
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training engines, test engines and selected features."""
    train_engines, test_engines = (
        read_table(spark, data_dir, table).agg(count_distinct(UNIT)).scalar()
        for table in ("train_readings", "fleet_readings")
    )
    count_df = select_features(spark, data_dir).agg(
        count_if("kept").alias("feature_count")
    )
    return count_df.select(
        train_engines.alias("train_engines"),
        test_engines.alias("test_engines"),
        "feature_count",
    )


def health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features per fleet reading, with nulls for sensors constant in training."""
    sensors = list(
        drop_constant_profiles(
            profile_columns(read_table(spark, data_dir, "train_readings"), SENSORS)
        )
    )
    features_df = features.with_health_features(
        read_table(spark, data_dir, "fleet_readings"), sensors
    )
    computed_columns = features.rolling_feature_names(sensors)
    feature_exprs = (
        name if name in computed_columns else f"CAST(NULL AS double) AS {name}"
        for name in features.rolling_feature_names(SENSORS)
    )
    return features_df.selectExpr(*_KEYS, *feature_exprs)


def refresh_features(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Merge fleet readings into the feature store and return the changes.

    ``data_dir`` may contain just the latest batch. Readings that are already stored are skipped.
    """
    store = FeatureStore(Folder(spark, store_dir))
    return store.merge(read_table(spark, data_dir, "fleet_readings"))


def fleet_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet engine's latest reading by cycle, and whether it also arrived last."""
    return features.get_latest_readings(read_table(spark, data_dir, "fleet_readings"))


def engine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training engine to a split. Splitting by engine prevents data leakage."""
    assignments = splits.assign_roles(
        labels.failures(_read_training_keys(spark, data_dir))
    )
    return assignments.select(UNIT, "split_name", "assurance_role", "row_count")


def validation_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation engines' readings at fixed RUL checkpoints."""
    readings = _read_training_keys(spark, data_dir)
    validation = labels.with_labels(
        readings, engines=_get_split_engines(readings, splits.VALIDATION)
    )
    return labels.filter_at_checkpoints(validation).select(
        *_KEYS, "rul_raw", "maintenance_due"
    )


def outlier_training_sample(
    spark: SparkSession, data_dir: str, size: int = REFERENCE_ROWS
) -> DataFrame:
    """Return a reproducible sample of development readings for training the outlier model."""
    readings = _read_training_keys(spark, data_dir)
    engines = _get_split_engines(readings, splits.DEVELOPMENT).select(UNIT)
    development = lookup_join(readings, engines, [UNIT], "semi")
    sample = splits.sample_readings(development, size, EXPERIMENT.random_state)
    return sample.select(*_KEYS, "sample_position")


def _read_training_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_readings").select(*_KEYS)


def _get_split_engines(readings: DataFrame, split_name: str) -> DataFrame:
    return splits.assign_holdout_split(labels.failures(readings)).filter(
        col("split_name") == split_name
    )
