"""Data quality checks that run on telemetry before it reaches a model."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    map_from_arrays,
    spark_partition_id,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wearline.columns import CYCLE, MEASUREMENTS, READING_ID, SIGNALS, TELEMETRY, UNIT
from wearline.functions.dates import utc_month
from wearline.functions.literals import create_literal_df
from wearline.functions.numeric import count_nulls, count_true
from wearline.operators.joins import lookup_join
from wearline.operators.segments import Segments, lag_column_name
from wearline.operators.statistics import (
    profile_columns,
    compute_quantiles,
    drop_constant_profiles,
)
from wearline.session import run_concurrently, materialize

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Training quantiles that bound a signal's normal range, and the fraction allowed outside it.
RANGE_QUANTILES = (Fraction("0.001"), Fraction("0.999"))
MAX_OUT_OF_RANGE_RATE = 0.01

# The counts from ``run_engine_checks`` that must all be zero for an engine to pass.
HARD_CHECKS = ("missing_values", "duplicate_cycles", "order_breaks")

# A distinct-count sketch keeps 2^14 hashes, for a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 1_000


class NormalRange(NamedTuple):
    """The range that contains nearly all of a signal's training values."""

    value_count: int
    lower_bound: float
    upper_bound: float


class CheckResult(NamedTuple):
    """One row of the quality report."""

    name: str
    value: float | None
    status: str
    detail: str


class TelemetryValidationError(RuntimeError):
    """Raised when telemetry fails a hard check and must be corrected before use."""


def compute_normal_ranges(
    training_df: DataFrame, rank_error: float = 0.0
) -> dict[str, NormalRange]:
    """Compute the normal range of each non-constant signal; exact when ``rank_error`` is 0."""
    profiles = drop_constant_profiles(profile_columns(training_df, SIGNALS))
    bounds = compute_quantiles(training_df, profiles, RANGE_QUANTILES, rank_error)
    return {
        signal: NormalRange(profiles[signal].count, lower.value, upper.value)
        for signal, (lower, upper) in bounds.items()
    }


def count_out_of_range(ranges: Mapping[str, NormalRange]) -> Column:
    """Count the signals in each reading that are strictly outside their normal ranges."""
    return count_true(
        " OR ".join(_out_of_range_predicates(signal, bounds))
        for signal, bounds in ranges.items()
    )


def summarize_out_of_range(
    readings: DataFrame, ranges: Mapping[str, NormalRange]
) -> DataFrame:
    """Count values below and above the range per engine and signal, omitting pairs with none."""
    count_exprs = [
        expr(
            "struct(count_if({}) AS below, count_if({}) AS above)".format(
                *_out_of_range_predicates(*signal_range)
            )
        )
        for signal_range in ranges.items()
    ]
    counts_by_signal = map_from_arrays(lit(list(ranges)), array(*count_exprs))
    per_engine = readings.groupBy(UNIT).agg(
        F.count("*").alias("row_count"),
        counts_by_signal.cast(
            "map<string, struct<below: bigint, above: bigint>>"
        ).alias("signals"),
    )
    out_of_range_count = col("below") + col("above")
    return (
        per_engine.select(
            UNIT, "row_count", explode("signals").alias("signal_name", "counts")
        )
        .select(UNIT, "signal_name", "row_count", "counts.*")
        .filter(out_of_range_count > 0)
        .withColumn("outside_rate", out_of_range_count / col("row_count"))
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose (engine, cycle) key occurs more than once.

    Duplicates are detected on the key columns alone to avoid shuffling other rows' measurements.
    """
    duplicate_keys = (
        readings.groupBy(UNIT, CYCLE).count().filter(col("count") > 1).drop("count")
    )
    return lookup_join(readings, materialize(duplicate_keys), [UNIT, CYCLE], "semi")


def duplicate_cycles(readings: DataFrame) -> DataFrame:
    """Return one row per duplicated engine cycle, listing the signals with conflicting values."""
    versions = (
        find_duplicate_readings(readings)
        .groupBy(*TELEMETRY)
        .agg(
            F.count("*").alias("copies"),
            F.min(READING_ID).alias("first_id"),
            F.max(READING_ID).alias("last_id"),
        )
    )
    conflict_exprs = (
        expr(f"if(min({m}) < max({m}) OR count({m}) NOT IN (0, count(*)), '{m}', NULL)")
        for m in MEASUREMENTS
    )
    return versions.groupBy(UNIT, CYCLE).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_id").alias("first_reading_id"),
        F.max("last_id").alias("last_reading_id"),
        array_compact(array(*conflict_exprs)).alias("differing_signals"),
    )


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, cycle range, nulls and exact duplicate rows."""
    duplicate_counts = find_duplicate_readings(readings).groupBy(*TELEMETRY).count()
    duplicate_row_count = duplicate_counts.agg(_sum_or_zero(col("count") - 1)).scalar()
    return readings.agg(
        F.count("*").alias("row_count"),
        count_distinct(UNIT).alias("engines"),
        F.min(CYCLE).alias("minimum_cycle"),
        F.max(CYCLE).alias("maximum_cycle"),
        _sum_or_zero(count_nulls(TELEMETRY)).alias("missing_values"),
    ).withColumn("duplicate_rows", duplicate_row_count)


def compare_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per named telemetry split."""
    combined, *remaining = (
        summarize_readings(readings).select(lit(name).alias("split_name"), "*")
        for name, readings in splits.items()
    )
    for summary in remaining:
        combined = combined.unionByName(summary)
    return combined


def order_breaks(readings: DataFrame) -> DataFrame:
    """Return the readings whose cycle does not increase within the engine's arrival order."""
    keys = readings.select(READING_ID, UNIT, CYCLE)
    lagged = Segments.of(keys, [READING_ID]).with_lags(keys, [READING_ID, CYCLE], 1)
    renames = {
        lag_column_name(READING_ID, 1): "previous_reading_id",
        lag_column_name(CYCLE, 1): "previous_cycle",
    }
    return (
        lagged.withColumnsRenamed(renames)
        .withColumn("cycle_step", col(CYCLE) - col("previous_cycle"))
        .filter(col("cycle_step") <= 0)
    )


def run_engine_checks(readings: DataFrame) -> DataFrame:
    """Count hard check violations per engine and set ``passed`` when there are none."""
    null_count = count_nulls(name for name in MEASUREMENTS if name in readings.columns)
    row_stats = readings.select(READING_ID, UNIT, CYCLE, null_count.alias("missing"))
    cycle_stats = (
        Segments.of(row_stats, [READING_ID])
        .with_lags(row_stats, [CYCLE], 1)
        .groupBy(UNIT, CYCLE)
        .agg(
            F.count("*").alias("copies"),
            F.sum("missing").alias("missing"),
            count_if(col(CYCLE) <= col(lag_column_name(CYCLE, 1))).alias("breaks"),
        )
    )
    engine_stats = cycle_stats.groupBy(UNIT).agg(
        F.sum("copies").alias("row_count"),
        F.sum("missing").alias("missing_values"),
        F.sum(col("copies") - 1).alias("duplicate_cycles"),
        F.sum("breaks").alias("order_breaks"),
    )
    return engine_stats.withColumn("passed", greatest(*HARD_CHECKS) == 0)


def blocked_engines(checks: DataFrame) -> DataFrame:
    """Return the engines that failed validation, with the names of their ``failed_checks``."""
    failed_checks = concat_ws(",", *(when(col(name) > 0, name) for name in HARD_CHECKS))
    return checks.filter(~col("passed")).select(
        UNIT, failed_checks.alias("failed_checks")
    )


def quality_report(
    readings: DataFrame,
    ranges: Mapping[str, NormalRange],
    checks: DataFrame | None = None,
) -> DataFrame:
    """Run the five table-level checks and report whether they block inference.

    Pass ``checks`` to reuse an existing ``run_engine_checks`` result. Missing columns are reported
    as a failure rather than raised; a check that requires them has a null value and also fails.
    """
    spark = readings.sparkSession
    missing_columns = sorted(set(TELEMETRY) - set(readings.columns))
    (null_count, out_of_range_rate), (duplicate_count, out_of_order_count) = (
        run_concurrently(
            spark,
            lambda: _measure_cell_faults(readings, ranges),
            lambda: _count_sequence_faults(readings, checks),
        )
    )
    results = [
        _hard_check(
            "required_schema",
            len(missing_columns),
            ", ".join(missing_columns) or "No column is absent",
        ),
        _hard_check("missing_values", null_count, "Cells without a value"),
        _hard_check(
            "duplicate_engine_cycles",
            duplicate_count,
            "Extra rows for an engine's cycle",
        ),
        _hard_check(
            "cycle_monotonicity",
            out_of_order_count,
            "Engines whose cycles do not always rise",
        ),
        CheckResult(
            "reference_range_rate",
            out_of_range_rate,
            WARN if out_of_range_rate > MAX_OUT_OF_RANGE_RATE else PASS,
            "Share of signal cells outside their normal range",
        ),
    ]
    is_blocked = any(result.status == FAIL for result in results)
    return create_literal_df(
        spark,
        ((*result, is_blocked) for result in results),
        "check_name string, check_value double, status string, detail string, "
        "inference_blocked boolean",
    )


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise ``TelemetryValidationError`` if any check in the quality report failed."""
    failed_checks = [
        row.check_name for row in report.filter(col("status") == FAIL).collect()
    ]
    if failed_checks:
        raise TelemetryValidationError(
            f"Inference is blocked by these checks: {', '.join(failed_checks)}"
        )


def estimate_activity(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct engines and engine cycles, per UTC month and for ``all``.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    Each month's sketches are merged in two stages so that no single task receives them all.
    """
    sketch_keys = {"engines": col(UNIT), "engine_cycles": xxhash64(UNIT, CYCLE)}
    merge_bucket = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    partial_aggs = (
        readings.withColumn("lane", merge_bucket)
        .groupBy(utc_month("recorded_at").alias("month"), "lane")
        .agg(
            F.count("*").alias("row_count"),
            *(
                theta_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    total_exprs = [
        _sum_or_zero(col("row_count")).alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(n, _SKETCH_BITS)).alias(n)
            for n in sketch_keys
        ),
    ]
    month_label = substring(col("month").cast("string"), 1, len("YYYY-MM"))
    overall = partial_aggs.agg(*total_exprs).withColumn("period_label", lit("all"))
    return (
        partial_aggs.groupBy(month_label.alias("period_label"))
        .agg(*total_exprs)
        .unionByName(overall)
    )


def _out_of_range_predicates(signal: str, bounds: NormalRange) -> tuple[str, str]:
    return f"{signal} < {bounds.lower_bound!r}D", f"{signal} > {bounds.upper_bound!r}D"


def _sum_or_zero(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))


def _hard_check(name: str, violation_count: int | None, detail: str) -> CheckResult:
    return CheckResult(
        name, violation_count, PASS if violation_count == 0 else FAIL, detail
    )


def _measure_cell_faults(
    readings: DataFrame, ranges: Mapping[str, NormalRange]
) -> tuple[int, float]:
    present_columns = [name for name in TELEMETRY if name in readings.columns]
    ranges = {
        signal: bounds for signal, bounds in ranges.items() if signal in present_columns
    }
    totals = readings.agg(
        F.count("*"),
        _sum_or_zero(count_nulls(present_columns)),
        _sum_or_zero(count_out_of_range(ranges)),
    )
    row_count, null_count, out_of_range_count = totals.first()
    return null_count, out_of_range_count / max(1, row_count * len(ranges))


def _count_sequence_faults(
    readings: DataFrame, checks: DataFrame | None
) -> Sequence[int | None]:
    if not {READING_ID, UNIT, CYCLE} <= set(readings.columns):
        return None, None
    checks = run_engine_checks(readings) if checks is None else checks
    out_of_order_count = count_if(col("order_breaks") > 0)
    return checks.agg(_sum_or_zero(col("duplicate_cycles")), out_of_order_count).first()
