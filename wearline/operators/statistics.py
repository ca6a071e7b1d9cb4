"""Compute moments and quantiles for many columns at once.

Spark's exact ``percentile`` holds every distinct value of a column in one task's memory. This
module uses iterative histogram refinement instead: each pass counts values in a bounded number of
buckets, and the next subdivides only the buckets that contain a target rank. Sensors have finite
resolution, so one pass is usually enough; each extra pass narrows the range a few hundredfold or
more. Only bucket counts are shuffled or collected.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, floor, var_samp

from wearline.functions.literals import create_literal_df

COLUMN_NO = "column_no"
VALUE = "value"

# A signal whose sample variance does not exceed this is treated as constant.
VARIANCE_FLOOR = 1e-12

_BUCKETS_PER_PASS = 2**17
_MAX_BUCKETS_PER_SPAN = 2**13
_MIN_BUCKETS_PER_SPAN = 2**4


class ColumnProfile(NamedTuple):
    """Summary statistics of a column's non-null values. Undefined statistics are None."""

    count: int = 0
    minimum: float | None = None
    maximum: float | None = None
    mean: float | None = None
    variance: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the column is non-constant, meaning its variance exceeds ``VARIANCE_FLOOR``."""
        return self.variance is not None and self.variance > VARIANCE_FLOOR


class Quantile(NamedTuple):
    """A quantile and the number of column values strictly below it."""

    value: float
    values_below: int


class _Span(NamedTuple):
    """A column's range ``[low, high]``, with ``size`` values in it and ``below`` values under it."""

    column: str
    low: float
    high: float
    below: int
    size: int


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with its index in ``columns`` and its value. Keeps nulls."""
    values_expr = f"CAST(array({', '.join(columns)}) AS array<double>)"
    return df.selectExpr(
        *id_columns, f"posexplode({values_expr}) AS ({COLUMN_NO}, {VALUE})"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnProfile]:
    """Compute summary statistics for the columns in one pass."""
    agg_funcs = (F.count, F.min, F.max, avg, var_samp)
    summary = (
        unpivot_columns(df, columns)
        .groupBy(COLUMN_NO)
        .agg(*(func(VALUE) for func in agg_funcs))
    )
    profiles = {row[0]: ColumnProfile(*row[1:]) for row in summary.collect()}
    return {
        column: profiles.get(index, ColumnProfile())
        for index, column in enumerate(columns)
    }


def drop_constant_profiles(
    profiles: Mapping[str, ColumnProfile],
) -> dict[str, ColumnProfile]:
    """Return the profiles of non-constant columns, preserving their order."""
    return {column: profile for column, profile in profiles.items() if profile.varies}


def exact_quantiles(
    df: DataFrame,
    profiles: Mapping[str, ColumnProfile],
    probabilities: Sequence[Fraction],
) -> dict[str, list[Quantile]]:
    """Compute linearly interpolated quantiles for each profiled column with non-null values.

    ``df`` is scanned once per pass, so materialize it first if it is expensive to compute.
    """
    positions = {
        column: [p * (profile.count - 1) for p in probabilities]
        for column, profile in profiles.items()
        if profile.count
    }
    ranks = {
        column: [
            rank
            for pos in target_positions
            for rank in (math.floor(pos), math.ceil(pos))
        ]
        for column, target_positions in positions.items()
    }
    spans = _locate_ranks(df, profiles, ranks, rank_error=0.0)
    return {
        column: [
            _interpolate(
                spans[column, math.floor(pos)],
                spans[column, math.ceil(pos)],
                float(pos % 1),
            )
            for pos in target_positions
        ]
        for column, target_positions in positions.items()
    }


def column_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[float]:
    """Return the exact quantiles of one column, or an empty list if it has no non-null values."""
    quantiles = exact_quantiles(df, profile_columns(df, [column]), probabilities)
    return [quantile.value for quantile in quantiles.get(column, [])]


def approximate_quantiles(
    df: DataFrame,
    profiles: Mapping[str, ColumnProfile],
    probabilities: Sequence[Fraction],
    rank_error: float,
) -> dict[str, list[Quantile]]:
    """Compute quantiles whose ranks are off by at most ``rank_error`` times the column's count.

    Refinement stops once a bucket is that small, so the pass count does not grow with table size.
    """
    ranks = {
        column: [max(0, round(p * profile.count) - 1) for p in probabilities]
        for column, profile in profiles.items()
        if profile.count
    }
    spans = _locate_ranks(df, profiles, ranks, rank_error)
    return {
        column: [
            Quantile(spans[column, rank].low, spans[column, rank].below)
            for rank in target_ranks
        ]
        for column, target_ranks in ranks.items()
    }


def compute_quantiles(
    df: DataFrame,
    profiles: Mapping[str, ColumnProfile],
    probabilities: Sequence[Fraction],
    rank_error: float,
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles when ``rank_error`` is 0, and approximate quantiles otherwise."""
    if rank_error:
        return approximate_quantiles(df, profiles, probabilities, rank_error)
    return exact_quantiles(df, profiles, probabilities)


def _locate_ranks(
    df: DataFrame,
    profiles: Mapping[str, ColumnProfile],
    ranks: Mapping[str, list[int]],
    rank_error: float,
) -> dict[tuple[str, int], _Span]:
    """Map each column and zero-based rank to a span that is single-valued or within tolerance."""
    spans = {
        (column, rank): _Span(
            column, profile.minimum, profile.maximum, 0, profile.count
        )
        for column, profile in profiles.items()
        for rank in ranks.get(column, [])
    }

    def needs_refinement(span: _Span) -> bool:
        return (
            span.low < span.high
            and span.size > rank_error * profiles[span.column].count
        )

    while pending_spans := sorted(set(filter(needs_refinement, spans.values()))):
        buckets = _count_buckets(df, pending_spans)
        for (column, rank), span in spans.items():
            if needs_refinement(span):
                spans[column, rank] = _find_bucket_for_rank(rank, span, buckets[span])
    return spans


def _count_buckets(df: DataFrame, spans: Sequence[_Span]) -> dict[_Span, pd.DataFrame]:
    """Build an equal-width histogram per span, with each non-empty bucket's count, min and max."""
    columns = sorted({span.column for span in spans})
    buckets_per_span = _BUCKETS_PER_PASS // len(spans)
    buckets_per_span = max(
        _MIN_BUCKETS_PER_SPAN, min(_MAX_BUCKETS_PER_SPAN, buckets_per_span)
    )
    # At most two spans per column and quantile. Scale by 0.5 if a span's width overflows a double.
    span_bounds = create_literal_df(
        df.sparkSession,
        (
            (
                index,
                columns.index(column),
                low,
                high,
                1.0 if math.isfinite(high - low) else 0.5,
            )
            for index, (column, low, high, _, _) in enumerate(spans)
        ),
        f"span int, {COLUMN_NO} int, low double, high double, scale double",
    )
    normalized_value = expr(
        f"({VALUE} * scale - low * scale) / (high * scale - low * scale)"
    )
    histogram = (
        unpivot_columns(df, columns)
        .join(broadcast(span_bounds), COLUMN_NO)
        .where(col(VALUE).between(col("low"), col("high")))
        .groupBy("span", floor(normalized_value * buckets_per_span).alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min(VALUE).alias("low"),
            F.max(VALUE).alias("high"),
        )
    )
    sorted_buckets = histogram.toArrow().to_pandas().sort_values("bucket")
    return {spans[index]: buckets for index, buckets in sorted_buckets.groupby("span")}


def _find_bucket_for_rank(rank: int, span: _Span, buckets: pd.DataFrame) -> _Span:
    sizes = buckets["size"].to_numpy()
    cumulative_counts = span.below + np.cumsum(sizes)
    index = np.searchsorted(cumulative_counts, rank, side="right")
    low = float(buckets["low"].iat[index])
    high = float(buckets["high"].iat[index])
    return _Span(
        span.column,
        low,
        high,
        int(cumulative_counts[index] - sizes[index]),
        int(sizes[index]),
    )


def _interpolate(lower: _Span, upper: _Span, weight: float) -> Quantile:
    value = min(upper.low, lower.low + (upper.low - lower.low) * weight)
    return Quantile(
        value, lower.below if value == lower.low else lower.below + lower.size
    )
