"""Streaming jobs must produce correct results regardless of micro-batch boundaries or restarts."""

import math
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.builders import make_edge_case_tables, make_dataframe, make_reading, score
from tests.support import assert_same_rows, count_scanned_rows, collect_shuffle_metrics
from wearline.operators.alerts import alert_episodes
from wearline.plans import live_sql
from wearline.session import materialize
from wearline.settings import OperationsSettings
from wearline.sources.folders import Folder
from wearline.sources.tables import read_table
from wearline.streaming.intake import FileIngestion
from wearline.streaming.scores import AlertEpisodes, TriageBoard
from wearline.streaming.telemetry import (
    DailyQuality,
    FleetScoring,
    MonthlyDrift,
    TelemetryUpsert,
)

# Maps each job to its streaming source, required static table and SQL for the expected result.
JOBS = {
    FileIngestion: ("raw_files", "file_manifest", live_sql.STREAM_FILE_INTAKE),
    TelemetryUpsert: ("fleet_readings", None, live_sql.STREAM_TELEMETRY_UPSERT),
    DailyQuality: ("fleet_readings", "train_readings", live_sql.STREAM_DAILY_QUALITY),
    MonthlyDrift: ("fleet_readings", "train_readings", live_sql.STREAM_MONTHLY_DRIFT),
    FleetScoring: ("fleet_readings", "model_nodes", live_sql.STREAM_FLEET_SCORING),
    AlertEpisodes: ("fleet_scores", None, live_sql.STREAM_ALERT_EPISODES),
    TriageBoard: ("fleet_scores", None, live_sql.STREAM_TRIAGE_BOARD),
}


def test_merging_readings_has_low_shuffle_overhead_per_row(spark, tmp_path):
    job = TelemetryUpsert(Folder(spark, tmp_path))
    for batch_id in (0, 1):
        rows = [make_reading(100 * batch_id + cycle, 1, cycle) for cycle in range(100)]
        job.apply(make_dataframe(spark, "fleet_readings", rows), batch_id)
    (shuffle,) = collect_shuffle_metrics(job.result())
    assert shuffle.size / shuffle.rows < 1.25 * 8 * len(job.table.columns)


def test_cycles_are_deduplicated_before_shuffle(spark, tmp_path):
    job = TelemetryUpsert(Folder(spark, tmp_path))
    shuffle_metrics = []
    job.table.upsert = lambda df, _: shuffle_metrics.extend(collect_shuffle_metrics(df))
    duplicates = [make_reading(reading_id, 1, 1) for reading_id in range(1_000)]
    job.apply(make_dataframe(spark, "fleet_readings", duplicates).coalesce(2), 0)
    assert 1 <= sum(shuffle.rows for shuffle in shuffle_metrics) <= 2


def test_upsert_keeps_one_intact_reading_per_key_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    # Synthetic malformed readings.
    rows = [
        make_reading(2, 1, 1, sensor_1=None, sensor_2=math.nan),
        make_reading(1, 1, 1),
        make_reading(3, 1, 2, sensor_1=9.0),
        make_reading(3, 1, 2, sensor_2=5.0),
        make_reading(None, 1, 3),
        make_reading(4, 1, 4, sensor_1=4.0),
        make_reading(None, 1, 4),
        make_reading(5, None, 1),
        make_reading(6, None, 1, sensor_1=6.0),
        make_reading(7, 1, 0) | {"time_in_cycles": None},
    ]
    job = TelemetryUpsert(Folder(spark, tmp_path))
    job.apply(make_dataframe(spark, "fleet_readings", []), 0)
    assert job.result().isEmpty()
    job.apply(make_dataframe(spark, "fleet_readings", rows).coalesce(1), 1)
    assert_same_rows(
        job.result().select(*job.table.columns[:4], "sensor_1", "sensor_2").collect(),
        [
            (1, 1, 2, 2, None, None),
            (1, 2, 3, 2, 1.0, 5.0),
            (1, 3, None, 1, None, None),
            (1, 4, 4, 2, 4.0, 1.0),
            (None, 1, 6, 2, 6.0, 1.0),
            (1, None, 7, 1, 1.0, 1.0),
        ],
    )


def test_late_scores_create_split_and_merge_episodes(spark, tmp_path):
    job = AlertEpisodes(Folder(spark, tmp_path))

    def apply_and_collect(batch_id, *rows):
        job.apply(make_dataframe(spark, "fleet_scores", list(rows)), batch_id)
        return sorted(
            job.result().select("start_cycle", "end_cycle", "still_open").collect()
        )

    breaches = [score(100 + cycle, 1, cycle, 0.5) for cycle in (2, 3, 5, 6, 7)]
    assert apply_and_collect(0, *breaches) == [(2, 7, True)]
    assert apply_and_collect(1, score(50, 1, 4, 0.0)) == [(5, 7, True)]
    assert apply_and_collect(2, score(51, 1, 1, 0.5)) == [(1, 3, False), (5, 7, True)]
    assert apply_and_collect(3, score(52, 1, 8, 0.0)) == [(1, 3, False), (5, 7, False)]
    assert apply_and_collect(4, score(49, 1, 4, 0.5)) == [(1, 7, False)]


def test_batch_replays_only_affected_history(spark, tmp_path):
    job = AlertEpisodes(Folder(spark, tmp_path))
    healthy = [score(cycle, 1, cycle, 0.0) for cycle in range(10_000)]
    alerting = [
        score(-cycle, 2, cycle, 0.5 if cycle > 9_995 else 0.0)
        for cycle in range(10_000)
    ]
    job.apply(make_dataframe(spark, "fleet_scores", healthy + alerting), 0)

    def get_replay_history(unit, cycle):
        batch_df = make_dataframe(
            spark, "fleet_scores", [score(20_000, unit, cycle, 0.5)]
        )
        return job.history(job.replay_ranges(batch_df, 1), 1)

    assert count_scanned_rows(get_replay_history(1, 10_000)) == 0
    assert get_replay_history(1, 9_997).count() == 3
    open_run_df = get_replay_history(2, 10_000)
    assert open_run_df.count() == 4 <= count_scanned_rows(open_run_df) <= 2_000


def count_episode_shuffle_rows(job, rows, batch_id):
    """Count a batch's shuffled rows across all DataFrames the job materializes or upserts."""
    captured_dfs = []

    def capture_and_materialize(df, *_):
        captured_dfs.append(df.select("*"))
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wearline.streaming.scores.materialize", capture_and_materialize)
        for table in (job.risks, job.runs, job.episodes):
            patch.setattr(table, "upsert", capture_and_materialize)
        job.apply(make_dataframe(job.folder.spark, "fleet_scores", rows), batch_id)
    return sum(
        shuffle.rows for df in captured_dfs for shuffle in collect_shuffle_metrics(df)
    )


def test_batch_is_shuffled_once_for_merge_and_once_for_sort(spark, tmp_path):
    job = AlertEpisodes(Folder(spark, tmp_path))
    job.apply(
        make_dataframe(
            spark, "fleet_scores", [score(cycle, 1, cycle, 0.5) for cycle in range(9)]
        ),
        0,
    )
    overlapping = [score(100 + cycle, 1, cycle, 0.0) for cycle in range(5, 2_005)]
    assert count_episode_shuffle_rows(job, overlapping, 1) < 2.1 * len(overlapping)


def test_replayed_scores_are_not_stored_again(spark, tmp_path):
    job = AlertEpisodes(Folder(spark, tmp_path))
    breaches = [score(cycle, 1, cycle, 0.5) for cycle in range(20)]
    job.apply(make_dataframe(spark, "fleet_scores", breaches[:-1]), 0)
    job.apply(make_dataframe(spark, "fleet_scores", breaches[-1:] * 3), 1)
    assert job.result().first().breaches == 20
    assert spark.read.parquet(f"{job.risks.folder.path}/*/rows").count() == 20


def test_episodes_handle_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    # Synthetic malformed scores.
    first_batch = [score(10 + cycle, 1, cycle, 0.5) for cycle in (1, 2, 5)] * 2
    first_batch += [
        score(None, 1, 3, 0.0),
        score(1, 1, 4, 0.0, ood_score=None),
        score(2, 1, 2, math.nan),
    ]
    first_batch += [score(20 + cycle, None, cycle, 0.6) for cycle in (1, 2, 3)]
    first_batch += [
        score(30 + i, 2, cycle, 0.7) for i, cycle in enumerate((None, 1, 2))
    ]
    second_batch = [score(15, 1, 5, 0.5), score(40, 1, 5, 0.0), score(41, 1, 6, 0.9)]
    second_batch += [score(None, 1, 7, 0.0), score(42, 2, 3, None)]
    job = AlertEpisodes(Folder(spark, tmp_path))
    for batch_id, rows in enumerate([[], first_batch, [], second_batch]):
        job.apply(make_dataframe(spark, "fleet_scores", rows), batch_id)
    assert_same_rows(
        job.result().collect(),
        [
            (1, 1, 5, 6, 4, 0.9, True),
            (None, 1, 3, 3, 3, 0.6, True),
            (2, 1, 2, 2, 3, 0.7, True),
        ],
    )


def test_below_threshold_runs_are_filtered_before_episode_shuffle(strained):
    rows = [
        score(cycle, 1, cycle, 0.5 if cycle % 500 < 5 else 0.0)
        for cycle in range(2_000)
    ]
    episodes_df = alert_episodes(make_dataframe(strained, "fleet_scores", rows), 0.14)
    assert episodes_df.count() == 4
    assert max(shuffle.rows for shuffle in collect_shuffle_metrics(episodes_df)) < 100


@pytest.mark.parametrize("persistent_cycles", [1, 3])
def test_episodes_span_segment_boundaries(strained, persistent_cycles):
    rng = random.Random(0)
    series = [(3 * i, rng.choice([0.0, 0.1, 0.14, 0.9])) for i in range(600)]
    runs = (
        list(run)
        for breach, run in groupby(series, lambda point: point[1] >= 0.14)
        if breach
    )
    expected = [
        (1, run[0][0], run[persistent_cycles - 1][0], run[-1][0], len(run))
        + (max(risk for _, risk in run), run[-1] == series[-1])
        for run in runs
        if len(run) >= persistent_cycles
    ]
    scores_df = make_dataframe(
        strained,
        "fleet_scores",
        [score(cycle, 1, cycle, risk) for cycle, risk in series],
    )
    settings = OperationsSettings(persistent_cycles=persistent_cycles)
    assert_same_rows(alert_episodes(scores_df, 0.14, settings).collect(), expected)
