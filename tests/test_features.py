"""Tests for labels, rolling features and the feature store."""

import random
import statistics
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import concat, lit, md5

from tests.builders import (
    make_edge_case_tables,
    make_dataframe,
    make_reading,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, count_scanned_rows
from wearline.columns import SENSORS
from wearline.operators import features, labels, splits
from wearline.plans import preparation
from wearline.settings import ExperimentSettings
from wearline.sinks.feature_store import FeatureStore
from wearline.sources.folders import Folder


def collect_rolling_stats(spark, values):
    rows = [
        make_reading(n, 1, 10 * n, sensor_1=value) for n, value in enumerate(values)
    ]
    result = features.with_health_features(
        make_dataframe(spark, "train_readings", rows), ["sensor_1"]
    )
    return (
        result.orderBy("reading_id")
        .select("sensor_1_mean_5", "sensor_1_std_5")
        .collect()
    )


def test_rul_labels_count_down_to_failure_and_respect_cap(spark):
    keys = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    readings = make_dataframe(
        spark, "train_readings", [make_reading(n, *key) for n, key in enumerate(keys)]
    )

    def collect_labels(**settings):
        df = labels.with_labels(readings, ExperimentSettings(**settings)).orderBy(
            "reading_id"
        )
        return df.select("rul", "maintenance_due").collect()

    assert collect_labels(rul_cap=2, maintenance_horizon=1) == [
        (2, 0),
        (1, 1),
        (0, 1),
        (1, 1),
        (0, 1),
    ]
    assert [row.rul for row in collect_labels(rul_cap=1)] == [1, 1, 0, 1, 0]
    assert [row.rul for row in collect_labels(rul_cap=None)] == [2, 1, 0, 1, 0]
    latest = features.get_latest_readings(readings).select(
        "unit_number", "time_in_cycles"
    )
    assert sorted(latest.collect()) == [(1, 3), (2, 2)]


def test_nulls_count_toward_window_size_but_are_excluded_from_stats(spark):
    stats = collect_rolling_stats(spark, [2.0, 4.0, None, None, None, None, None])
    assert stats == [(2, 0), (3, 1), (3, 1), (3, 1), (3, 1), (4, 0), (None, 0)]


def test_rolling_std_is_zero_for_constant_values_and_stable_for_large_mean(spark):
    assert {std for _, std in collect_rolling_stats(spark, [0.1] * 7)} == {0.0}
    values = [1e9 + step * 1e-3 for step in (0, 3, 1, 4, 1)]
    assert collect_rolling_stats(spark, values)[-1][1] == pytest.approx(
        statistics.pstdev(values), rel=1e-12
    )


def test_features_do_not_leak_future_readings(spark):
    assert (
        collect_rolling_stats(spark, [1.0, 5.0, 2.0, 3.0])[:3]
        == collect_rolling_stats(spark, [1.0, 5.0, 2.0, 99.0])[:3]
    )


@pytest.mark.parametrize("depth", [0, 20])
def test_recent_features_match_full_history_features(strained, depth):
    readings = make_dataframe(
        strained, "fleet_readings", make_edge_case_tables()["fleet_readings"]
    ).checkpoint()
    columns = ["reading_id", *features.rolling_feature_names(["sensor_1", "sensor_2"])]
    full_history = features.with_health_features(
        readings, ["sensor_1", "sensor_2"]
    ).select(*columns)
    recent = features.compute_recent_features(readings, columns, depth).collect()
    latest_ids = {
        row.reading_id for row in features.get_latest_readings(readings).collect()
    }
    assert {tuple(row[name] for name in columns) for row in recent} <= set(
        full_history.collect()
    )
    assert {row.reading_id for row in recent if row.is_endpoint} == latest_ids
    assert sum(row.unit_number == 7 for row in recent) == depth + 1


def test_split_sizes_are_exact_regardless_of_partitioning(spark):
    # 100 * 0.07 is slightly more than 7 in double precision.
    settings = ExperimentSettings(validation_size=0.07)
    engines = spark.range(100).toDF("unit_number")
    roles = splits.assign_roles(engines, settings).collect()
    sizes = [
        sum(row.assurance_role == role for row in roles)
        for role in ("calibration", "policy")
    ]
    assert sizes == [3, 4] and len(roles) == 100
    assert_same_rows(
        splits.assign_roles(engines.repartition(3), settings).collect(), roles
    )


def test_sample_takes_first_rows_in_hash_order_even_with_skewed_hashes(spark):
    digest = md5(concat("reading_id", lit("-42")))
    all_readings = spark.range(20_000).toDF("reading_id")
    for readings in (all_readings, all_readings.filter(digest > "8")):
        sampled = (
            splits.sample_readings(readings, 50, seed=42)
            .orderBy("sample_position")
            .collect()
        )
        expected = readings.orderBy(digest).take(50)
        assert sampled == [
            (row.reading_id, position) for position, row in enumerate(expected, start=1)
        ]


def test_cohort_query_pushes_down_filter_and_prunes_sensor_columns(spark, sample_dir):
    plan = get_physical_plan(
        preparation.cohort_trajectories(spark, sample_dir, [3, 4], ["sensor_2"])
    )
    assert "In(unit_number, [3,4])" in plan and "sensor_3" not in plan


def test_out_of_order_merges_match_full_rebuild(strained, tmp_path):
    rows = make_edge_case_tables()["fleet_readings"]
    random.Random(0).shuffle(rows)
    store = FeatureStore(Folder(strained, tmp_path))
    for batch in (rows[:900], rows[850:-3], rows[-3:]):
        store.merge(make_dataframe(strained, "fleet_readings", batch).checkpoint())
    all_readings = make_dataframe(strained, "fleet_readings", rows).checkpoint()
    rebuilt = features.with_health_features(all_readings, SENSORS).select(
        *store.read().columns
    )
    assert_same_rows(store.read().collect(), rebuilt.collect())

    published = sorted(tmp_path.iterdir())
    assert store.merge(make_dataframe(strained, "fleet_readings", rows[-3:])).isEmpty()
    assert sorted(tmp_path.iterdir()) == published


def test_late_reading_updates_next_four_rows(spark, tmp_path):
    def refresh(name, rows):
        data_dir = write_tables(tmp_path / name, fleet_readings=rows)
        changes = preparation.refresh_features(spark, data_dir, str(tmp_path / "store"))
        return dict(changes.select("time_in_cycles", "change_type").collect())

    on_time_rows = [
        make_reading(cycle, 1, cycle) for cycle in range(1, 15) if cycle != 7
    ]
    assert set(refresh("first", on_time_rows).values()) == {"insert"}
    late_changes = refresh("second", [make_reading(99, 1, 7)])
    assert late_changes == {7: "insert"} | dict.fromkeys([8, 9, 10, 11], "update")


def test_refresh_avoids_full_scan_and_handles_cycle_gaps(spark, tmp_path):
    store = FeatureStore(Folder(spark, tmp_path))
    store.merge(
        make_dataframe(
            spark, "fleet_readings", [make_reading(n, 1, n) for n in range(10_000)]
        )
    )
    context = store.surroundings(
        make_dataframe(spark, "fleet_readings", [make_reading(-1, 1, 10_000)])
    )
    assert 4 <= context.count() <= 20 and 4 <= count_scanned_rows(context) <= 2_000
    after_gap = make_dataframe(
        spark, "fleet_readings", [make_reading(-1, 1, 50_000, sensor_1=6.0)]
    )
    assert [row.sensor_1_mean_5 for row in store.merge(after_gap).collect()] == [2.0]


def make_fleet_readings(spark, cycles, engines=range(40)):
    """Build fleet readings, offsetting the cycles per engine so that engine ages vary widely."""
    rows = [
        make_reading(
            1000 * unit + cycle,
            unit,
            100 * unit + cycle,
            sensor_1=float(cycle * cycle + unit),
        )
        for unit in engines
        for cycle in cycles
    ]
    return make_dataframe(spark, "fleet_readings", rows)


def test_fleet_wide_batch_scans_four_rows_per_engine(spark, tmp_path):
    store = FeatureStore(Folder(spark, tmp_path))
    store.merge(make_fleet_readings(spark, range(50)))
    assert (
        count_scanned_rows(store.surroundings(make_fleet_readings(spark, [50])))
        == 4 * 40
    )


def test_late_reading_avoids_full_scan(spark, tmp_path):
    store = FeatureStore(Folder(spark, tmp_path))
    store.merge(make_fleet_readings(spark, range(10_000), [0]))
    context = store.surroundings(make_fleet_readings(spark, [9_990], [0]))
    assert 14 <= context.count() <= 30 and count_scanned_rows(context) <= 2_000


def test_later_merges_recover_from_failed_tail_upsert(spark, tmp_path):
    store, failing_store = (FeatureStore(Folder(spark, tmp_path)) for _ in range(2))
    store.merge(make_fleet_readings(spark, range(6), [1, 2]))
    failing_store._tails.upsert = Mock(side_effect=OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        failing_store.merge(make_fleet_readings(spark, [6, 8], [1, 2]))
    store.merge(make_fleet_readings(spark, [9], [1]))
    store.merge(
        make_fleet_readings(spark, [7], [1]).union(
            make_fleet_readings(spark, [9], [2, 3])
        )
    )
    store.merge(make_fleet_readings(spark, [10], [1, 2, 3]))

    stored = store.read()
    rolling_columns = features.rolling_feature_names(["sensor_1"])
    rebuilt = features.with_health_features(
        stored.select(stored.columns[:4]), ["sensor_1"]
    )
    assert stored.count() == 23
    assert_same_rows(
        *(
            df.select("reading_id", *rolling_columns).collect()
            for df in (stored, rebuilt)
        )
    )
