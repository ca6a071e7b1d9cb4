"""Tests for triage rules, the work queue, the decision log and dashboard search."""

import pytest

from tests.builders import score, write_tables
from tests.support import get_physical_plan, read_csv, read_json_lines
from wearline.functions.literals import create_literal_df
from wearline.operators import dashboard, scores
from wearline.operators.dashboard import SearchFilter
from wearline.plans import decisions, fleet
from wearline.settings import OperationsSettings

# One case per engine: (risk history from oldest to newest, score overrides, expected action).
CASES = [
    ([1.0], {"ood_score": -0.57}, "MANUAL_REVIEW"),
    ([0.0], {"ood_score": -0.56}, "ROUTINE"),
    ([0.8], {}, "CRITICAL"),
    ([0.0], {"rul_estimate": 27.0}, "CRITICAL"),
    ([0.6], {}, "EXPEDITED"),
    ([0.0], {"rul_estimate": 35.0}, "EXPEDITED"),
    ([0.14, 0.14, 0.14], {}, "PLANNED"),
    ([0.5, 0.5, 0.1, 0.5, 0.5], {}, "MONITOR"),
    ([0.0], {"rul_estimate": 50.0}, "MONITOR"),
    ([0.9, 0.9, 0.9, 0.139], {"rul_estimate": 50.1}, "ROUTINE"),
]
SCORE_LOG = [
    score(100 * unit + cycle, unit, 10 * cycle, risk, **overrides)
    for unit, (history, overrides, _) in enumerate(CASES)
    for cycle, risk in enumerate(history)
]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="persistent_cycles"):
        OperationsSettings(persistent_cycles=6)


def test_writes_work_queue_and_short_list_in_order(strained, awkward_dir, tmp_path):
    queue_size = decisions.work_queue(strained, awkward_dir, str(tmp_path)).count()
    for name, length in (("work_queue", queue_size), ("short_list", 30)):
        records = read_csv(tmp_path / "current" / name)
        assert [int(row["queue_position"]) for row in records] == list(
            range(1, length + 1)
        )


def test_empty_backtest_falls_back_to_configured_thresholds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fleet_scores=SCORE_LOG, backtest_scores=[], train_readings=[]
    )
    queue = (
        decisions.calibrated_work_queue(spark, data_dir)
        .orderBy("unit_number")
        .collect()
    )
    assert [row.triage for row in queue] == [action for _, _, action in CASES]


def test_decision_log_is_idempotent_and_append_only(spark, awkward_dir, tmp_path):
    def read_part_files():
        return {path: path.read_bytes() for path in tmp_path.rglob("part-*")}

    first_run = decisions.decision_log(spark, awkward_dir, str(tmp_path)).collect()
    ((run_id, created_at),) = {(row.run_id, row.created_at) for row in first_run}
    queue = decisions.work_queue(spark, awkward_dir).collect()
    assert sorted(row[:4] for row in first_run) == sorted(row[:4] for row in queue)
    records = read_json_lines(tmp_path / run_id / "decisions")
    assert [record["queue_position"] for record in records] == list(
        range(1, len(queue) + 1)
    )
    routine = next(record for record in records if record["triage"] == "ROUTINE")
    assert routine["target_action_within_cycles"] is None
    assert {"risk", "reason", "capacity_status"} <= set(routine)

    snapshot = read_part_files()
    rerun = decisions.decision_log(
        spark, awkward_dir, str(tmp_path), created_at
    ).collect()
    assert sorted(rerun) == sorted(first_run) and read_part_files() == snapshot

    next_run = decisions.decision_log(spark, awkward_dir, str(tmp_path)).collect()
    assert len(next_run) == len(first_run) and next_run[0].run_id != run_id
    assert snapshot.items() < read_part_files().items()


def test_search_matches_text_literally_and_respects_threshold(spark):
    engines = create_literal_df(
        spark, [(7, 0.7), (12345, 0.9)], "unit_number bigint, risk double"
    )
    searches = [
        SearchFilter("%"),
        SearchFilter("g-007", "stable"),
        SearchFilter("2345", "critical"),
    ]
    matches = dashboard.search_fleet(engines, searches, threshold=0.8)
    assert sorted(matches.select("search_no", "engine_label").collect()) == [
        (2, "ENG-007"),
        (3, "ENG-12345"),
    ]


def test_trajectory_query_pushes_down_engine_filter(spark, sample_dir):
    plan = get_physical_plan(
        fleet.riskiest_engine_trajectory(spark, sample_dir, engine=7)
    )
    assert "EqualTo(unit_number,7)" in plan and "recorded_at" not in plan
