"""Entry points for running streaming jobs on the tables in a data directory.

Each job processes the available files in its source table and returns the result. Rerunning with
the same ``work_dir`` processes only new files. If a trigger ``interval`` such as "1 minute" is
set, the job runs continuously instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.learning.saved_models import load_models
from wearline.sources.folders import Folder
from wearline.sources.tables import read_feed, read_manifest, read_table
from wearline.streaming.intake import FileIngestion
from wearline.streaming.scores import AlertEpisodes, TriageBoard
from wearline.streaming.telemetry import (
    DailyQuality,
    FleetScoring,
    MonthlyDrift,
    TelemetryUpsert,
)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Verify incoming file checksums and release each delivery once all its files pass."""
    manifest = read_manifest(spark, data_dir)
    job = FileIngestion(Folder.for_job(spark, work_dir, "file-intake"), manifest)
    return job.follow(read_feed(spark, data_dir, "raw_files"), interval)


def stream_telemetry_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert readings by engine and cycle, so that corrections replace earlier readings."""
    job = TelemetryUpsert(Folder.for_job(spark, work_dir, "telemetry"))
    return job.follow(read_feed(spark, data_dir, "fleet_readings"), interval)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report missing values, duplicate cycles and out-of-range values per day."""
    train_readings = read_table(spark, data_dir, "train_readings")
    job = DailyQuality(Folder.for_job(spark, work_dir, "daily-quality"), train_readings)
    return job.follow(read_feed(spark, data_dir, "fleet_readings"), interval)


def stream_monthly_drift(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each signal's monthly drift from the training distribution."""
    train_readings = read_table(spark, data_dir, "train_readings")
    job = MonthlyDrift(Folder.for_job(spark, work_dir, "monthly-drift"), train_readings)
    return job.follow(read_feed(spark, data_dir, "fleet_readings"), interval)


def stream_fleet_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update each engine's predicted RUL and risk using the saved models."""
    models, _ = load_models(spark, model_dir or data_dir)
    job = FleetScoring(Folder.for_job(spark, work_dir, "fleet-scoring"), models)
    return job.follow(read_feed(spark, data_dir, "fleet_readings"), interval)


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track every persistent alert from its first threshold breach until it clears."""
    job = AlertEpisodes(Folder.for_job(spark, work_dir, "alert-episodes"))
    return job.follow(read_feed(spark, data_dir, "fleet_scores"), interval)


def stream_triage_board(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each engine's triage action and priority as new scores arrive."""
    job = TriageBoard(Folder.for_job(spark, work_dir, "triage-board"))
    return job.follow(read_feed(spark, data_dir, "fleet_scores"), interval)
