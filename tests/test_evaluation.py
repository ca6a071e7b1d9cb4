"""Tests for error metrics, decision value, interval radii and calibration using worked examples."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import read_csv
from wearline.functions.literals import create_literal_df
from wearline.functions.numeric import floor_percent
from wearline.operators import metrics
from wearline.operators.conformal import residual_rank
from wearline.plans import evaluation


def compute_regression_metrics(spark, *pairs):
    predictions = create_literal_df(spark, pairs, "actual double, predicted double")
    return metrics.regression_metrics(predictions, "actual", "predicted").first()


def risks(spark, *pairs):
    return create_literal_df(spark, pairs, "risk double, maintenance_due int")


def test_perfect_predictions_have_no_error(spark):
    assert compute_regression_metrics(spark, (5, 5), (10, 10), (20, 20), (None, 3)) == (
        3,
        0,
        0,
        1,
        0,
    )


def test_overestimating_rul_is_penalized_more_than_underestimating(spark):
    late, early = (
        compute_regression_metrics(spark, (50, predicted)).asymmetric_score
        for predicted in (60, 40)
    )
    assert late == pytest.approx(math.e - 1) and early == pytest.approx(
        math.exp(10 / 13) - 1
    )
    assert late > early


def test_r2_with_constant_target(spark):
    assert compute_regression_metrics(spark, (0.1, 0.1), (0.1, 0.1), (0.1, 0.1)).r2 == 1
    assert compute_regression_metrics(spark, (0.1, 0.1), (0.1, 0.1), (0.1, 4)).r2 == 0


def test_model_selection_prefers_random_forest_on_tie(spark):
    tied_rows = [(name, 10, 12) for name in (metrics.BOOSTING, metrics.FOREST)]
    predictions = create_literal_df(
        spark, tied_rows, "model_name string, rul_raw int, predicted_rul double"
    )
    assert (
        metrics.compare_models(predictions).filter("selected").first().model_name
        == metrics.FOREST
    )


def test_floor_percent_is_exact_at_floating_point_boundaries(spark):
    cases = [(pct / 100, pct) for pct in range(101)]
    cases += [(math.nextafter(pct / 100, 0), pct - 1) for pct in range(1, 101)]
    df = create_literal_df(spark, cases, "risk double, expected int")
    assert df.filter(floor_percent(col("risk")) != col("expected")).collect() == []


@settings(database=None)
@given(points=st.integers(1, 10**12), percent=st.integers(1, 99))
def test_residual_rank_has_no_rounding_error(points, percent):
    min_rank = -(-(100 - percent) * (points + 1) // 100)
    assert residual_rank(points, percent / 100) == min(points, min_rank + 1)


def test_predictions_are_written_with_a_header(spark, awkward_dir, tmp_path):
    predictions = evaluation.endpoint_predictions(spark, awkward_dir, str(tmp_path))
    records = read_csv(tmp_path / "current" / "predictions")
    assert (
        len(records) == predictions.count() and list(records[0]) == predictions.columns
    )
