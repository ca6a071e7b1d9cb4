"""Telemetry profiling and data quality checks that run before inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wearline.columns import SENSORS, UNIT
from wearline.functions.literals import create_literal_df
from wearline.operators import features, quality, statistics
from wearline.operators.joins import lookup_join
from wearline.session import materialize
from wearline.sources.folders import Folder
from wearline.sources.tables import read_with_inferred_schema, read_table


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and fleet telemetry by size, cycle range, nulls and duplicate rows."""
    splits = {
        name: read_table(spark, data_dir, f"{name}_readings")
        for name in ("train", "fleet")
    }
    return quality.compare_splits(splits)


def constant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors by ascending training variance and flag the constant ones."""
    profiles = statistics.profile_columns(
        read_table(spark, data_dir, "train_readings"), SENSORS
    )
    rows = (
        (name, profile.variance, not profile.varies)
        for name, profile in profiles.items()
    )
    variances = create_literal_df(
        spark, rows, "sensor string, sample_variance double, is_constant boolean"
    )
    return variances.orderBy("sample_variance", "sensor")


def telemetry_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the five quality checks on the fleet readings and report whether they block inference.

    Also writes the report as CSV, with a detail column listing any missing columns. With
    ``strict``, a failed check raises an error after the write, which stops downstream jobs.
    """
    ranges = quality.compute_normal_ranges(
        read_table(spark, data_dir, "train_readings")
    )
    report = quality.quality_report(
        read_with_inferred_schema(spark, data_dir, "fleet_readings"), ranges
    )
    with Folder.for_job(spark, output_dir, "quality").new_version() as staging:
        staging.write_csv("quality_report", report)
    if strict:
        quality.raise_on_failed_checks(report)
    return report.drop("detail")


def engine_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the blocking checks per engine, so that one engine's bad data does not block the fleet.

    Writes every reading once, to the ``readings/gate=passed`` partition or, with its engine's
    failed checks, to ``readings/gate=quarantined``.
    """
    readings = read_table(spark, data_dir, "fleet_readings")
    checks = materialize(quality.run_engine_checks(readings))
    status = when(col("failed_checks").isNull(), "passed").otherwise("quarantined")
    with_checks = lookup_join(readings, quality.blocked_engines(checks), [UNIT], "left")
    with Folder.for_job(spark, output_dir, "gate").new_version() as staging:
        staging.write_table(
            "readings", with_checks.withColumn("gate", status), partition_by="gate"
        )
    return checks


def duplicate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate engine cycles, distinguishing exact duplicates from conflicting readings."""
    return quality.duplicate_cycles(read_table(spark, data_dir, "fleet_readings"))


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose cycle is not greater than that of the engine's previous reading."""
    return quality.order_breaks(read_table(spark, data_dir, "fleet_readings"))


def reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-constant signal's normal range: exact 0.1% and 99.9% training quantiles."""
    return _build_range_table(spark, data_dir, rank_error=0.0)


def approx_reference_ranges(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate normal ranges in fewer passes, each bound within ``rank_error`` of its true rank."""
    return _build_range_table(spark, data_dir, rank_error)


def out_of_range_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-range values by engine and signal, to help diagnose a range warning."""
    ranges = quality.compute_normal_ranges(
        read_table(spark, data_dir, "train_readings")
    )
    return quality.summarize_out_of_range(
        read_table(spark, data_dir, "fleet_readings"), ranges
    )


def melt_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the training telemetry to long format, one row per reading and signal."""
    return features.melt(read_table(spark, data_dir, "train_readings"))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct engine and cycle counts, by month and overall."""
    return quality.estimate_activity(read_table(spark, data_dir, "fleet_readings"))


def _build_range_table(
    spark: SparkSession, data_dir: str, rank_error: float
) -> DataFrame:
    ranges = quality.compute_normal_ranges(
        read_table(spark, data_dir, "train_readings"), rank_error
    )
    return create_literal_df(
        spark,
        ((signal, *signal_range) for signal, signal_range in ranges.items()),
        "signal_name string, value_count bigint, lower_bound double, upper_bound double",
    )
