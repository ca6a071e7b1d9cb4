"""Skew-handling operators must return exactly the same results as their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, concat, count_if, desc, lag, lit, row_number

from tests.support import assert_same_rows, get_physical_plan
from wearline.operators.joins import collect_settings, lookup_join
from wearline.operators.ranking import get_latest_rows, rank_all
from wearline.operators.segments import SAMPLES_PER_SEGMENT, Segments, lag_column_name

ORDER = ("time_in_cycles", "reading_id")


def unsegmented_window():
    return Window.partitionBy("unit_number").orderBy(*ORDER)


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame where engine 7 and one cycle of engine 8 each hold a third of the rows."""
    rng = random.Random(0)
    keys = [(7, rng.randrange(10**12)) for _ in range(600)] + [(8, 5)] * 600
    keys += [(rng.randrange(5, 60), rng.randrange(9)) for _ in range(600)]
    rng.shuffle(keys)
    rows = [
        (*key, reading_id, rng.choice([None, 1, 2, 3]))
        for reading_id, key in enumerate(keys)
    ]
    schema = "unit_number bigint, time_in_cycles bigint, reading_id bigint, x int"
    return strained.createDataFrame(rows, schema).checkpoint()


def test_only_hot_keys_are_segmented_even_within_one_cycle(skewed):
    segments = Segments.of(skewed, ORDER)
    boundaries = segments.sample.iloc[list(segments.cuts)].to_numpy()
    assert {unit for unit, _, _ in boundaries} == {7, 8}
    assert sum((unit, cycle) == (8, 5) for unit, cycle, _ in boundaries) >= 2


def test_small_table_is_not_segmented(spark):
    df = spark.range(500).selectExpr("7 AS unit_number", "id AS reading_id")
    assert Segments.of(df, ["reading_id"]).cuts == ()


def test_lags_span_segment_boundaries(skewed):
    naive_lags = {
        lag_column_name("x", offset): lag("x", offset).over(unsegmented_window())
        for offset in (1, 2, 3)
    }
    segmented_df = Segments.of(skewed, ORDER).with_lags(skewed, ["x"], 3)
    assert_same_rows(segmented_df.collect(), skewed.withColumns(naive_lags).collect())


def test_rejects_lags_exceeding_max_lookback(skewed):
    with pytest.raises(ValueError, match="look back"):
        Segments(ORDER).with_lags(skewed, ["x"], SAMPLES_PER_SEGMENT + 1)


def test_running_counts_span_segment_boundaries(skewed):
    preceding_window = unsegmented_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumn("n", count_if(col("x") > 1).over(preceding_window))
    actual_df = Segments.of(skewed, ORDER).with_count_before(skewed, "x > 1", "n")
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_segments_support_string_partition_keys(skewed):
    df = skewed.withColumn("unit_number", concat(lit('é/"'), "unit_number"))
    segments = Segments.of(df, ORDER)
    expected_df = df.withColumn("n", row_number().over(unsegmented_window()))
    assert segments.cuts
    assert_same_rows(segments.with_position(df, "n").collect(), expected_df.collect())


def test_rank_all_numbers_rows_without_a_window(skewed):
    ranked_df, row_count = rank_all(
        skewed, [desc("time_in_cycles"), "reading_id"], "place"
    )
    rows = sorted(
        ranked_df.collect(), key=lambda row: (-row.time_in_cycles, row.reading_id)
    )
    assert [row.place for row in rows] == list(range(1, row_count + 1))
    assert row_count == 1800 and ranked_df.rdd.getNumPartitions() > 1
    assert "Window" not in get_physical_plan(ranked_df)


def test_latest_rows_are_limited_before_shuffle(skewed):
    latest_df = get_latest_rows(skewed, 2, ORDER)
    assert "Partial" in get_physical_plan(latest_df)
    resent_ids = sorted(row.reading_id for row in skewed.collect() if row[:2] == (8, 5))
    latest_rows = get_latest_rows(
        skewed.filter("time_in_cycles = 5 AND unit_number = 8"), 2, ORDER
    ).collect()
    assert {(row.reading_id, row.recency) for row in latest_rows} == {
        (resent_ids[-1], 1),
        (resent_ids[-2], 2),
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_broadcasts_only_hot_keys(strained, skewed, how):
    lookup_df = strained.range(1, 40, 2).selectExpr(
        "id AS unit_number", "concat('e', id) AS label"
    )
    joined_df = lookup_join(skewed, lookup_df, ["unit_number"], how)
    plan = get_physical_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup_df, "unit_number", how).collect()
    )


def test_small_lookup_join_avoids_shuffle(spark):
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(spark.range(99), spark.range(9), ["id"])
    )


def test_collect_settings_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_settings(spark.range(20_000))
