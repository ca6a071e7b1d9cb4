"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

import math
from datetime import date

import pytest

from tests.builders import make_reading, run, saved_run, score, make_stump, write_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_csv,
    read_json_lines,
    count_scanned_rows,
)
from wearline.plans import (
    decisions,
    evaluation,
    fleet,
    history,
    monitoring,
    reuse,
    scoring,
    uncertainty,
)
from wearline.sources.tables import read_table

# RUL is 100 through cycle 10, then 20. Raw risk is 0.1, or 0.5 if sensor 1's rolling mean is high.
# Isolation path length is 1 if sensor 2 is low, otherwise 2 (one split plus a leaf adjustment).
MODELS = [
    *make_stump("rul_forest", "time_in_cycles", 10, 100.0, 20.0),
    *make_stump("risk_forest", "sensor_1_mean_5", 2, 0.1, 0.5),
    *make_stump("outlier_forest", "sensor_2", 0, 0.0, 0.0),
]
AVERAGE_PATH_LENGTH = 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256
STRANGE = -(2 ** (-1 / AVERAGE_PATH_LENGTH))
USUAL = -(2 ** (-2 / AVERAGE_PATH_LENGTH))
POLICY = {
    "policy_id": 1,
    "maintenance_horizon": 10,
    "true_positive_value": 5,
    "false_positive_cost": 1,
    "false_negative_cost": 2,
    "interval_alpha": 0.6,
    "scheduled_shop_capacity": 1,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    fleet_readings = [
        make_reading(1, 1, 10),
        make_reading(2, 1, 11, sensor_1=5.0),
        make_reading(3, 1, 20, sensor_1=5.0),
        make_reading(4, 2, 5, sensor_2=-1.0),
        make_reading(5, 3, 5, sensor_1=None),
    ]
    # Engine 1 fails at cycle 40, so the true RULs are 30, 20, 10 and 0, with errors of 1 to 4.
    backtest = [
        score(n, 1, 10 * n, n / 5, rul_estimate=40.0 - 9 * n) for n in (1, 2, 3, 4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        train_readings=[
            make_reading(n, 1, 10 * n, sensor_1=n**2 / 2) for n in (1, 2, 3, 4)
        ],
        fleet_readings=fleet_readings,
        fleet_truth=[{"unit_number": 1, "rul": 50.0}, {"unit_number": 2, "rul": 98.0}],
        fleet_scores=[score(1, 1, 1, 0.7), score(2, 2, 1, 0.6), score(3, 3, 1, 0.9)],
        backtest_scores=backtest,
        policy_options=[POLICY],
        model_nodes=MODELS,
        **saved_run([(0.2, 0.0), (0.6, 0.6)], interval_radius=2.0, ood_threshold=-0.9),
    )


EXPECTED = {
    scoring.score_fleet_readings: [
        (1, 1, 10, 100.0, 0.1, 0),
        (2, 1, 11, 20.0, 0.5, 1),
        (3, 1, 20, 20.0, 0.5, 1),
        (4, 2, 5, 100.0, 0.1, 0),
        (5, 3, 5, 100.0, 0.5, 1),
    ],
    scoring.score_endpoint_outliers: [
        (1, 20, USUAL, USUAL, False),
        (2, 5, STRANGE, USUAL, True),
        (3, 5, USUAL, USUAL, False),
    ],
    reuse.triage_with_saved_run: [
        (1, False, 20.0, 18.0, 0.5, 0.45, USUAL, 2, "PLANNED", 45 + 2 * 12 + 5 * 2.0),
        (2, False, 100.0, 98.0, 0.1, 0.0, STRANGE, 0, "MANUAL_REVIEW", 50.0),
        (3, True, *[None] * 8),
    ],
    # The only evaluation checkpoint is engine 1 at cycle 10, with a true RUL of 60.
    reuse.validate_saved_run: [
        (date(2025, 1, 1), 1, 40.0, 40.0, 0.0, False, 0.01, 0.0)
    ],
    reuse.deployed_reliability_curves: [
        ("raw", 0, 2, 0.1, 1.0),
        ("raw", 3, 2, 0.5, 1.0),
        ("calibrated", 0, 2, 0.0, 1.0),
        ("calibrated", 3, 2, 0.45, 1.0),
    ],
    uncertainty.reliability_curve: [
        (0, 1, 0.2, 1.0),
        (1, 1, 0.4, 1.0),
        (3, 1, 0.6, 1.0),
        (5, 1, 0.8, 1.0),
    ],
    uncertainty.interval_coverage_by_policy: [(1, 0.4, 4, 3.0, 2, 0.5)],
    decisions.alert_lead_time_backtest: [(1, 40, 10, 30, 10, 0)],
    decisions.backlog_by_policy: [(1, 1, 1, 70.0 + 5)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir).collect(), EXPECTED[job])


def test_best_threshold_is_highest_with_full_recall(spark, data_dir):
    (best,) = evaluation.best_threshold_by_policy(spark, data_dir).collect()
    assert (best.threshold_pct, best.expected_value) == (60, 10)


def test_drift_reports_psi_for_only_used_feature(spark, data_dir):
    # Training data has 25% in each of four bins; fleet data has 80% and 20% in two of them.
    proportions = [0.8, 0.2, 1e-6, 1e-6]
    psi = sum((p - 0.25) * math.log(p / 0.25) for p in proportions)
    actual = monitoring.top_feature_drift(spark, data_dir).collect()
    assert_same_rows(actual, [("time_in_cycles", psi, "ALERT")])


def test_feature_importance_is_averaged_across_trees(spark, tmp_path):
    splits = enumerate(["sensor_2", "sensor_1", "sensor_2"])
    nodes = [
        node
        for tree, name in splits
        for node in make_stump("rul_forest", name, 0, 0.0, 1.0, tree)
    ]
    actual_df = scoring.saved_feature_importance(
        spark, write_tables(tmp_path, model_nodes=nodes)
    )
    assert_same_rows(
        actual_df.collect(), [("sensor_2", 2 / 3, 1, 1.0), ("sensor_1", 1 / 3, 2, 0.5)]
    )


def test_metrics_json_allows_duplicate_keys(spark, tmp_path):
    metrics_json = """{"note": 1, "note": 2, "maintenance_threshold": 0.1, "maintenance_threshold": 0.2,
        "selected_regressor": "random_FOREST",
        "validation_regression": {"a": {}, "a": {"mae": 3}}}"""
    data_dir = write_tables(tmp_path, run_history=[run(1, metrics_json)])
    (run_metrics,) = history.read_run_metrics(spark, data_dir).collect()
    assert run_metrics == (1, "ok", "Random Forest", 0.2, 30, *[None] * 6)
    (candidate,) = history.validation_comparison_by_run(spark, data_dir).collect()
    assert (candidate.model_name, candidate.mae) == ("a", 3)


def test_each_triage_is_logged_once_with_saved_run_id(spark, data_dir, tmp_path):
    timestamps = ["2026-01-01T00:00:00+00:00", "2026-01-02T00:00:00+00:00"]
    for created_at in (*timestamps, timestamps[1]):
        reuse.triage_with_saved_run(spark, data_dir, None, str(tmp_path), created_at)
    logs = [read_json_lines(path) for path in tmp_path.glob("decision_log/*/decisions")]
    assert sorted(log[0]["created_at"] for log in logs) == timestamps
    assert {record["run_id"] for log in logs for record in log} == {"0123456789abcdef"}
    queue = read_csv(tmp_path / "queue" / "current" / "work_queue")
    assert [row["capacity_status"] for row in queue] == [
        "Assigned",
        "Engineering review",
    ]
    blocked = read_csv(tmp_path / "gate" / "current" / "blocked_engines")
    assert blocked == [{"unit_number": "3", "failed_checks": "missing_values"}]


def test_triage_error_lists_missing_saved_run_tables(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks calibration_knots, saved_run"):
        reuse.triage_with_saved_run(
            spark, data_dir, write_tables(tmp_path, model_nodes=MODELS)
        )


def test_histories_and_model_comparison_scan_input_once(spark, sample_dir):
    scores_df = read_table(spark, sample_dir, "fleet_scores")
    assert (
        count_scanned_rows(fleet.engine_histories(spark, sample_dir))
        == scores_df.count()
    )
    assert "Subquery" not in get_physical_plan(
        evaluation.regressor_comparison(spark, sample_dir)
    )


def test_queue_head_limits_scores_before_shuffle_and_ranks_only_top_k(
    spark, sample_dir
):
    plan_tree = get_physical_plan(decisions.queue_head(spark, sample_dir)).partition(
        "\n\n"
    )[0]
    assert "TakeOrderedAndProject" in plan_tree
    assert (
        plan_tree.rindex("Exchange")
        < plan_tree.rindex("WindowGroupLimit")
        < plan_tree.rindex("Scan")
    )
