"""Split-conformal prediction intervals, calibrated on residuals from held-out engines."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
)

from wearline.columns import CYCLE, UNIT
from wearline.functions.literals import typed_literal, struct_array_literal
from wearline.functions.numeric import to_exact_fraction, to_indicator, floor_at_zero
from wearline.operators.joins import collect_settings
from wearline.operators.ranking import rank_all

# Accuracy (inverse relative rank error) of the residual sketch, and the number of quantile steps.
_SKETCH_ACCURACY = 10_000
_SKETCH_STEPS = 1_000


class Radius(NamedTuple):
    """An interval radius (None without residuals), its rank and the calibration set size."""

    calibration_points: int
    residual_rank: int
    radius: float | None


def residual_rank(n_points: int, alpha: float) -> int:
    """Return the 1-based rank of the residual used as the radius at miscoverage rate ``alpha``.

    As a safety margin, this is one above the minimum rank that guarantees coverage.
    """
    return min(n_points, math.ceil((1 - to_exact_fraction(alpha)) * (n_points + 1)) + 1)


def compute_conformal_radii(
    calibration_df: DataFrame, alphas: Sequence[float]
) -> list[Radius]:
    """Compute the exact radius for each miscoverage rate with one distributed sort of residuals."""
    residuals = calibration_df.select(
        _absolute_residual().alias("residual"), UNIT, CYCLE
    )
    # Including engine and cycle in the sort key spreads tied residuals across partitions.
    ranked, n_points = rank_all(residuals, residuals.columns, "rank")
    ranks = [residual_rank(n_points, alpha) for alpha in alphas]
    radii = dict(
        ranked.filter(col("rank").isin(ranks)).select("rank", "residual").collect()
    )
    return [Radius(n_points, rank, radii.get(rank)) for rank in ranks]


def compute_conformal_radius(calibration_df: DataFrame, alpha: float) -> Radius:
    """Compute the exact radius for a single miscoverage rate."""
    return compute_conformal_radii(calibration_df, [alpha])[0]


def sketched_radius(calibration_df: DataFrame, alpha: float) -> Radius:
    """Approximate the radius with a quantile sketch, in one pass and without sorting.

    The result is never below the exact radius and has a rank error of at most 0.2%. The target rank
    depends on the row count, which is only known after the pass, so the sketch is queried on a fine
    grid. The first quantile that exceeds the target rank by more than the sketch error is used.
    """
    levels = typed_literal(
        [step / _SKETCH_STEPS for step in range(_SKETCH_STEPS + 1)], "array<double>"
    )
    sketch = percentile_approx(_absolute_residual(), levels, _SKETCH_ACCURACY)
    n_points, quantiles = calibration_df.agg(count("*"), sketch).first()
    if n_points == 0:
        return Radius(0, 0, None)
    rank = residual_rank(n_points, alpha)
    step = math.ceil((rank / n_points + 2 / _SKETCH_ACCURACY) * _SKETCH_STEPS)
    return Radius(n_points, rank, quantiles[min(step, _SKETCH_STEPS)])


def with_prediction_interval(predictions: DataFrame, radius: float | None) -> DataFrame:
    """Add interval bounds around ``predicted_rul``. The bounds are null if ``radius`` is None."""
    predicted = col("predicted_rul")
    margin = lit(radius).cast("double")
    return predictions.withColumns(
        {
            "rul_lower_90": floor_at_zero(predicted - margin),
            "rul_upper_90": predicted + margin,
        }
    )


def coverage(actual: str, predicted: str, radius: float | None) -> Column:
    """Aggregate to the fraction of non-null actual values within ``radius`` of the prediction."""
    margin = lit(radius).cast("double")
    return avg(
        to_indicator(
            col(actual).between(col(predicted) - margin, col(predicted) + margin)
        )
    )


def coverage_by_policy(
    predictions: DataFrame, calibration_df: DataFrame, policies: DataFrame
) -> DataFrame:
    """Compute each policy's radius and empirical coverage in one pass over the predictions."""
    policy_alphas = collect_settings(policies.select("policy_id", "interval_alpha"))
    radii = compute_conformal_radii(
        calibration_df, [alpha for _, alpha in policy_alphas]
    )
    targets = struct_array_literal(
        (
            (policy_id, 1 - alpha, r.calibration_points, r.radius)
            for (policy_id, alpha), r in zip(policy_alphas, radii, strict=True)
        ),
        "policy_id bigint, target_coverage double, calibration_points bigint, radius double",
    )
    coverages = array(
        *(coverage("rul_actual", "rul_predicted", r.radius) for r in radii)
    )
    metrics = predictions.agg(
        count("rul_actual").alias("engines"),
        coverages.cast("array<double>").alias("shares"),
    )
    return metrics.select("*", posexplode(targets).alias("place", "target")).select(
        "target.*", "engines", col("shares")[col("place")].alias("coverage")
    )


def _absolute_residual() -> Column:
    return F.abs(col("rul_raw") - col("predicted_rul"))
