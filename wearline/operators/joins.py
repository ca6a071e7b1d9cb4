"""Skew-aware many-to-one joins, where a single join key may account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from wearline.columns import CYCLE, UNIT
from wearline.functions.numeric import sum_columns
from wearline.operators.segments import SAMPLES_PER_SEGMENT, sample_keys
from wearline.session import MAX_BROADCAST_BYTES, run_concurrently, get_size_limit

# Sentinel bounds for open-ended cycle ranges.
FIRST_CYCLE, LAST_CYCLE = -(2**63), 2**63 - 1

_MAX_SETTINGS_ROWS = 10_000
_SIZE_BOUND_FACTOR = 16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key (inner, left, semi or anti join).

    If its measured size is small, the lookup table is broadcast to avoid shuffling ``rows``.
    Otherwise only the few hot keys use a broadcast join, and the rest use a shuffle join.
    ``lookup_df`` is evaluated more than once, so materialize it first if it is costly to compute.
    """
    join_keys = list(on)
    if _size_in_bytes(lookup_df) <= get_size_limit(
        rows.sparkSession, MAX_BROADCAST_BYTES
    ):
        return rows.join(broadcast(lookup_df), join_keys, how)

    key_hash = xxhash64(*join_keys)
    key_counts = sample_keys(rows.select(key_hash.alias("key")))["key"].value_counts()
    hot_keys = key_counts[key_counts > SAMPLES_PER_SEGMENT].index.tolist()
    if not hot_keys:
        return rows.join(lookup_df, join_keys, how)
    is_hot = key_hash.isin(hot_keys)
    hot_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return rows.filter(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_df)


def cycles_between(rows: DataFrame, ranges: DataFrame, cycle: str = CYCLE) -> DataFrame:
    """Join rows to their engine's cycle range and keep those between ``since`` and ``until``.

    Bounds covering all ranges are pushed down to the scan, plus a tighter bound for each of the
    engines with the highest ``since``. This skips most of a table sorted by engine and cycle.
    """
    unit_col, cycle_col = col(UNIT), col(cycle)
    bounds, latest_starts = run_concurrently(
        rows.sparkSession,
        ranges.agg(F.min(UNIT), F.max(UNIT), F.min("since"), F.max("until")).first,
        lambda: ranges.select(UNIT, "since")
        .orderBy(desc("since"))
        .take(_SIZE_BOUND_FACTOR),
    )
    pushdown_filter = unit_col.between(*bounds[:2]) & cycle_col.between(*bounds[2:])
    if len(latest_starts) < _SIZE_BOUND_FACTOR:
        pushdown_filter &= unit_col.isin([engine for engine, _ in latest_starts])
    for engine, since in latest_starts:
        pushdown_filter &= (
            (unit_col < engine) | (unit_col > engine) | (cycle_col >= since)
        )
    in_range = cycle_col.between(col("since"), col("until"))
    return lookup_join(rows.filter(pushdown_filter), ranges, [UNIT]).filter(in_range)


def collect_settings(settings_df: DataFrame) -> list[Row]:
    """Collect a manually maintained settings table, raising ``ValueError`` if it is too large."""
    rows = settings_df.take(_MAX_SETTINGS_ROWS + 1)
    if len(rows) > _MAX_SETTINGS_ROWS:
        raise ValueError(f"A settings table may have at most {_MAX_SETTINGS_ROWS} rows")
    return rows


def _size_in_bytes(df: DataFrame) -> int:
    variable_width_sizes = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType | DateType)
    )
    row_bytes = 8 * (len(df.columns) + 1) + sum_columns(variable_width_sizes)
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0
