"""Evaluation metrics for remaining useful life (RUL) and failure risk predictions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lit,
    row_number,
    sqrt,
    var_pop,
    when,
)

from wearline.functions.numeric import asymmetric_penalty, to_indicator, sum_columns
from wearline.operators.statistics import column_quantiles

FOREST = "random_forest"
BOOSTING = "hist_gradient_boosting"
ERROR_METRICS = ("mae", "rmse", "r2", "asymmetric_score")
RELIABILITY_BINS = 6


def regression_metrics(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute error metrics and the number of labelled predictions (``points``) in one pass.

    If the label is constant, ``r2`` is 1 for perfect predictions and 0 otherwise.
    """
    error = col(prediction_col) - col(label_col)
    mse = avg(error * error)
    variance = var_pop(label_col)
    r2 = when(variance > 0, 1 - mse / variance).otherwise(to_indicator(mse == 0))
    return predictions_df.groupBy(*group_cols).agg(
        count(error).alias("points"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        F.sum(asymmetric_penalty(error)).alias("asymmetric_score"),
    )


def model_ranking_order() -> list[Column]:
    """Return sort keys that rank models best to worst. Ties go to the forest, the simpler model."""
    model_name = col("model_name")
    return [asc_nulls_last("asymmetric_score"), model_name != FOREST, model_name]


def compare_models(predictions_df: DataFrame) -> DataFrame:
    """Evaluate ``predicted_rul`` per ``model_name`` and flag the best model as ``selected``."""
    metrics_df = regression_metrics(
        predictions_df, "rul_raw", "predicted_rul", ["model_name"]
    )
    rank = row_number().over(Window.orderBy(*model_ranking_order()))
    return metrics_df.withColumn("selected", rank == 1)


def brier_score(risk_col: str) -> Column:
    """Return an aggregate of the mean squared error of ``risk_col`` against ``maintenance_due``."""
    return avg(F.pow(col(risk_col) - col("maintenance_due"), 2))


def reliability_curve(
    predictions_df: DataFrame, risk_col: str, num_bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute mean risk and observed failure rate per quantile bin. Tied risks share a bin."""
    bin_edges = column_quantiles(
        predictions_df, risk_col, [Fraction(i, num_bins) for i in range(1, num_bins)]
    )
    bin_no = sum_columns(to_indicator(col(risk_col) > edge) for edge in bin_edges)
    return predictions_df.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("points"),
        avg(risk_col).alias("mean_risk"),
        avg("maintenance_due").alias("observed_rate"),
    )


def reliability_curves(predictions_df: DataFrame) -> DataFrame:
    """Compute the ``raw`` curve from ``raw_risk`` and the ``calibrated`` curve from ``risk``."""
    raw_df, calibrated_df = (
        reliability_curve(predictions_df, risk_col).select(
            lit(curve_name).alias("curve"), "*"
        )
        for curve_name, risk_col in (("raw", "raw_risk"), ("calibrated", "risk"))
    )
    return raw_df.unionByName(calibrated_df)
