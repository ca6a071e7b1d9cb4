"""Deterministic, exact-size splits and samples that depend only on IDs, not on partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wearline.columns import READING_ID, UNIT
from wearline.functions.numeric import to_exact_fraction
from wearline.functions.text import random_sort_key
from wearline.operators.ranking import rank_all
from wearline.session import materialize
from wearline.settings import EXPERIMENT, ExperimentSettings

DEVELOPMENT = "development"
VALIDATION = "validation"
CALIBRATION, POLICY = "calibration", "policy"


def assign_holdout_split(
    engines: DataFrame, settings: ExperimentSettings = EXPERIMENT
) -> DataFrame:
    """Add ``split_name`` to a table with one row per engine, rounding the validation size up."""
    ranked, engine_count = rank_all(
        engines, [random_sort_key(UNIT, settings.random_state), UNIT], "_place"
    )
    is_validation = col("_place") <= math.ceil(
        engine_count * to_exact_fraction(settings.validation_size)
    )
    split_name = when(is_validation, VALIDATION).otherwise(DEVELOPMENT)
    return ranked.withColumn("split_name", split_name).drop("_place")


def assign_assurance_roles(
    engines: DataFrame, settings: ExperimentSettings = EXPERIMENT
) -> DataFrame:
    """Add ``assurance_role``: half the engines for risk calibration, half for threshold tuning."""
    order_by = [random_sort_key(UNIT, settings.random_state, "assurance"), UNIT]
    ranked, engine_count = rank_all(engines, order_by, "_place")
    role = when(col("_place") <= max(1, engine_count // 2), CALIBRATION).otherwise(
        POLICY
    )
    return ranked.withColumn("assurance_role", role).drop("_place")


def assign_roles(
    engines: DataFrame, settings: ExperimentSettings = EXPERIMENT
) -> DataFrame:
    """Add ``split_name`` and, for validation engines, ``assurance_role``."""
    split_df = assign_holdout_split(engines, settings)
    is_validation = col("split_name") == VALIDATION
    validation_df = assign_assurance_roles(split_df.filter(is_validation), settings)
    return validation_df.unionByName(
        split_df.filter(~is_validation), allowMissingColumns=True
    )


def sample_readings(readings: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` readings (all if fewer) without replacement; add ``sample_position``.

    Takes the first readings ordered by a hash of their IDs. Hashes are uniform, so only those below
    a threshold need sorting. If that yields too few rows, it retries with a higher threshold.
    """
    id_hash = random_sort_key(READING_ID, seed)
    fraction = (sample_size + 8 * math.sqrt(sample_size) + 1) / max(1, readings.count())
    while True:
        is_candidate = (
            lit(True) if fraction >= 1 else id_hash < f"{int(fraction * 16**32):032x}"
        )
        candidates = materialize(readings.filter(is_candidate))
        ranked, candidate_count = rank_all(candidates, [id_hash, READING_ID], "_place")
        if candidate_count >= sample_size or fraction >= 1:
            sampled = ranked.filter(col("_place") <= sample_size)
            return sampled.withColumnRenamed("_place", "sample_position")
        fraction *= 4
