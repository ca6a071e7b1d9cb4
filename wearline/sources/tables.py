"""Input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory.

NaN is converted to null on read, so operators only need to handle one kind of missing value.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from wearline.columns import CYCLE, MEASUREMENTS, READING_ID, SCORE_ID, UNIT
from wearline.session import tune_for_wide_rows
from wearline.sources.folders import Folder

_READING_SCHEMA = f"{READING_ID} bigint, {UNIT} bigint, {CYCLE} bigint, " + ", ".join(
    f"{name} double" for name in MEASUREMENTS
)
_SCORE_SCHEMA = (
    f"{SCORE_ID} bigint, {UNIT} bigint, {CYCLE} bigint, "
    "rul_estimate double, risk double, ood_score double"
)

SCHEMAS = {
    "train_readings": _READING_SCHEMA,
    "fleet_readings": f"{_READING_SCHEMA}, recorded_at timestamp",
    "fleet_truth": f"{UNIT} bigint, rul double",
    "fleet_scores": f"{_SCORE_SCHEMA}, recorded_at timestamp",
    "backtest_scores": f"{_SCORE_SCHEMA}, rul_challenger double",
    "raw_files": (
        "file_id bigint, delivery_id bigint, file_name string, origin string, "
        "fetched_at timestamp, file_text string"
    ),
    "file_manifest": "delivery_id bigint, file_name string, expected_sha256 string",
    "policy_options": (
        "policy_id bigint, maintenance_horizon bigint, true_positive_value bigint, "
        "false_positive_cost bigint, false_negative_cost bigint, interval_alpha double, "
        "scheduled_shop_capacity bigint"
    ),
    "model_nodes": (
        "model_name string, tree_no bigint, node_no bigint, feature string, threshold double, "
        "left_no bigint, right_no bigint, sample_count bigint, impurity double, node_value double"
    ),
    "calibration_knots": "knot_id bigint, raw_risk double, calibrated_risk double",
    "saved_run": (
        "bundle_id bigint, run_id string, created_at string, interval_radius double, "
        "maintenance_threshold double, ood_threshold double, maintenance_horizon bigint, "
        "persistent_cycles bigint, persistence_window bigint, critical_rul_cycles bigint, "
        "expedited_rul_cycles bigint, planned_rul_cycles bigint, scheduled_shop_capacity bigint, "
        "minimum_interval_coverage double, critical_risk double, expedited_risk double, "
        "metrics_json string"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a table exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, table)).exists()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    reader = tune_for_wide_rows(spark).read.schema(SCHEMAS[table])
    return nan_to_null(reader.parquet(table_path(data_dir, table)))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with an inferred schema, for callers that depend on its actual columns."""
    return nan_to_null(
        tune_for_wide_rows(spark).read.parquet(table_path(data_dir, table))
    )


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pinned digests. For a few files, a ``file_manifest.csv`` with a header will do too."""
    csv_manifest = Folder(spark, data_dir) / "file_manifest.csv"
    if csv_manifest.exists():
        return spark.read.csv(
            csv_manifest.path, SCHEMAS["file_manifest"], header=True, mode="FAILFAST"
        )
    return read_table(spark, data_dir, "file_manifest")


def read_feed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, processing each file once as it arrives."""
    reader = tune_for_wide_rows(spark).readStream.schema(SCHEMAS[table])
    # The streaming file source accepts a single file only if its path is a glob pattern.
    pattern = re.sub(r"parquet$", "{parquet}", table_path(data_dir, table))
    return nan_to_null(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )
