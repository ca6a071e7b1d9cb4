"""Run history and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.literals import create_literal_df
from wearline.operators import runs
from wearline.plans.inputs import load_live_run_tables
from wearline.sinks.audit import fingerprint_tables
from wearline.sources.tables import read_with_inferred_schema, read_manifest


def read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary metrics, flagging missing or invalid metrics files."""
    return runs.run_headlines(read_with_inferred_schema(spark, data_dir, "run_history"))


def validation_comparison_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's candidate models by their asymmetric score on held-out engines."""
    return runs.ranked_candidates(
        read_with_inferred_schema(spark, data_dir, "run_history")
    )


def run_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's deterministic audit ID from its timestamp, settings and data checksums."""
    manifest = read_manifest(spark, data_dir)
    return runs.identify_runs(
        read_with_inferred_schema(spark, data_dir, "run_history"), manifest
    )


def input_data_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input table fingerprints used in an operational run's ID and report."""
    fingerprints = fingerprint_tables(load_live_run_tables(spark, data_dir))
    rows = ((name, *fingerprint) for name, fingerprint in fingerprints.items())
    return create_literal_df(
        spark, rows, "table_name string, row_count bigint, fingerprint string"
    )
