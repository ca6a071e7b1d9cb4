"""Input table loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import labels, scores
from wearline.session import materialize
from wearline.settings import LIMITS
from wearline.sources.tables import read_table


def load_live_run_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load an operational run's input tables, which are also used to compute its run ID."""
    table_names = ("train_readings", "fleet_readings", "fleet_truth")
    return {name: read_table(spark, data_dir, name) for name in table_names}


def scored_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fleet scores, deduplicated by engine and cycle."""
    score_log = read_table(spark, data_dir, "fleet_scores")
    return scores.with_predicted_rul(scores.standing_scores(score_log))


def load_recent_scores(
    spark: SparkSession, data_dir: str, num_cycles: int
) -> DataFrame:
    """Load each engine's latest ``num_cycles`` deduplicated scores; a few older ones may remain."""
    score_log = scores.prune_old_cycles(
        read_table(spark, data_dir, "fleet_scores"), num_cycles
    )
    return scores.with_predicted_rul(scores.standing_scores(score_log))


def load_latest_fleet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest deduplicated score for each fleet engine."""
    return scores.get_latest_scores(read_table(spark, data_dir, "fleet_scores"))


def load_fleet_predictions(
    spark: SparkSession, data_dir: str, threshold: float = LIMITS.threshold
) -> DataFrame:
    """Load each fleet engine's latest prediction and maintenance decision with its ground truth."""
    ground_truth = read_table(spark, data_dir, "fleet_truth")
    return scores.build_predictions(
        load_latest_fleet_scores(spark, data_dir), ground_truth, threshold
    )


def load_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backtest scores for the training engines, deduplicated by engine and cycle."""
    score_log = read_table(spark, data_dir, "backtest_scores")
    return scores.with_predicted_rul(scores.standing_scores(score_log))


def load_training_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize the failure cycle of each training engine."""
    failures = labels.failures(read_table(spark, data_dir, "train_readings"))
    return materialize(failures.drop("row_count"))


def load_backtest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load backtest scores at fixed cycle offsets before failure, labelled with the actual RUL."""
    score_log = read_table(spark, data_dir, "backtest_scores")
    labelled = labels.with_labels(
        score_log, engines=load_training_failures(spark, data_dir)
    )
    # Filter before deduplicating so that only checkpoint cycles are shuffled.
    deduplicated = scores.standing_scores(
        labels.filter_at_checkpoints(labelled), ["rul_raw", "maintenance_due"]
    )
    return scores.with_predicted_rul(deduplicated)
