"""Window functions that stay parallel when the data is heavily skewed towards one engine.

A window partitioned by engine sends all of an engine's rows to one task. This module samples the
keys to detect oversized engines and choose boundaries that split them into contiguous segments.
Windows then run per segment, with the small amount of state they need carried over from preceding
segments. The sample only determines the boundaries: results are exact wherever they fall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from wearline.columns import UNIT
from wearline.functions.literals import search_sorted, struct_array_literal
from wearline.session import MIN_SEGMENT_ROWS, get_size_limit

SAMPLES_PER_SEGMENT = 64

_SEGMENTS_PER_PARTITION = 4
_MAX_SEGMENTS = 30_000
_SEGMENT = "_segment"
_IS_OVERLAP = "_borrowed"


def lag_column_name(column: str, offset: int) -> str:
    """Return the name that ``with_lags`` uses for ``column`` lagged by ``offset`` rows."""
    return f"_{column}_lag{offset}" if offset else column


def sample_keys(keys: DataFrame) -> pd.DataFrame:
    """Sample the keys so that ``SAMPLES_PER_SEGMENT`` rows represent one task's target row count.

    The sample has at most about two million rows, and is empty if the input fits in one task.
    """
    spark = keys.sparkSession
    row_count = keys.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_segments = min(_MAX_SEGMENTS, _SEGMENTS_PER_PARTITION * num_partitions)
    rows_per_segment = max(
        get_size_limit(spark, MIN_SEGMENT_ROWS), row_count / num_segments
    )
    if row_count <= rows_per_segment:
        return pd.DataFrame(columns=keys.columns)
    return (
        keys.sample(min(1.0, SAMPLES_PER_SEGMENT / rows_per_segment), seed=0)
        .toArrow()
        .to_pandas()
    )


@dataclass(frozen=True)
class Segments:
    """A partitioning of each group's ordered rows into segments small enough for one task.

    ``order`` must be unique and non-null within a group. ``sample`` holds the sorted sampled keys,
    and ``cuts`` holds the indices in it at which a group starts a new segment.
    With no cuts, groups are not split, which suits input that is already limited per group.
    ``partitions`` sets the partition count for ``with_lags``; by default Spark chooses it.
    """

    order: tuple[str, ...]
    group: str = UNIT
    sample: pd.DataFrame | None = None
    cuts: tuple[int, ...] = ()
    partitions: int | None = None

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], group: str = UNIT) -> "Segments":
        """Compute the segment boundaries for ``df``, reading only its key columns."""
        keys = [group, *order]
        sample = sample_keys(df.select(*keys)).sort_values(keys, ignore_index=True)
        index_in_group = sample.groupby(group).cumcount()
        cuts = sample.index[
            (index_in_group > 0) & (index_in_group % SAMPLES_PER_SEGMENT == 0)
        ]
        return cls(tuple(order), group, sample, tuple(cuts))

    def with_lags(
        self, df: DataFrame, columns: Sequence[str], max_lag: int
    ) -> DataFrame:
        """Add lags 1 to ``max_lag`` of each column, named by ``lag_column_name``.

        The input is scanned once and shuffled once.
        """
        if max_lag >= SAMPLES_PER_SEGMENT:
            raise ValueError(f"Cannot look back {SAMPLES_PER_SEGMENT} rows or more")
        lag_exprs = [
            f"lag({column}, {offset}) OVER ({self._window}) AS {lag_column_name(column, offset)}"
            for offset in range(1, max_lag + 1)
            for column in columns
        ]
        if not self.cuts or not lag_exprs:
            return self._dealt(df, self.group).selectExpr("*", *lag_exprs)
        overlapping = self._dealt(self._overlapping(df, max_lag), self.group, _SEGMENT)
        lagged = overlapping.selectExpr("*", *lag_exprs)
        return lagged.where(col(_IS_OVERLAP) == 0).drop(_SEGMENT, _IS_OVERLAP)

    def with_count_before(
        self, df: DataFrame, condition: str, output_col: str
    ) -> DataFrame:
        """Add a running count of the group's preceding rows that match a SQL condition."""
        frame = f"{self._window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        local_count = expr(f"count_if({condition}) OVER ({frame})")
        if not self.cuts:
            return df.withColumn(output_col, local_count)
        segmented = df.withColumn(_SEGMENT, self._marks_passed(df, self.cuts))
        cumulative_window = Window.partitionBy(self.group).orderBy(_SEGMENT)
        # At most two rows per boundary, which limits the size of this window and the broadcast.
        segment_offsets = (
            segmented.where(self._is_cut())
            .groupBy(self.group, _SEGMENT)
            .agg(count_if(expr(condition)).alias("_carried"))
            .withColumn(
                "_carried", F.sum("_carried").over(cumulative_window) - col("_carried")
            )
        )
        return (
            segmented.withColumn(output_col, local_count)
            .join(broadcast(segment_offsets), [self.group, _SEGMENT], "left")
            .select(
                *df.columns,
                (col(output_col) + coalesce("_carried", lit(0))).alias(output_col),
            )
        )

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a row number within each group, starting at 1."""
        return self.with_count_before(df, "true", output_col).withColumn(
            output_col, col(output_col) + 1
        )

    @property
    def _window(self) -> str:
        partition_by = f"{self.group}, {_SEGMENT}" if self.cuts else self.group
        return f"PARTITION BY {partition_by} ORDER BY {', '.join(self.order)}"

    def _dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(self.partitions, *keys) if self.partitions else df

    def _overlapping(self, df: DataFrame, max_lag: int) -> DataFrame:
        """Assign rows to segments, replicating those just before a boundary into the next segment.

        The overlap starts ``max_lag`` sampled rows before the boundary, so it has at least that
        many rows.
        """
        boundary_indices = [
            index for cut in self.cuts for index in (cut - max_lag, cut)
        ]
        segment_ids = "sequence(shiftright(_passed, 1), shiftright(_passed + 1, 1))"
        return df.withColumn(
            "_passed", self._marks_passed(df, boundary_indices)
        ).selectExpr(
            *df.columns, f"posexplode({segment_ids}) AS ({_IS_OVERLAP}, {_SEGMENT})"
        )

    def _marks_passed(self, df: DataFrame, indices: Sequence[int]) -> Column:
        """Count the sampled keys at ``indices`` at or before each row; 0 for unsplit groups."""
        keys = [self.group, *self.order]
        boundary_keys = self.sample.iloc[list(indices)].itertuples(
            index=False, name=None
        )
        boundaries = struct_array_literal(boundary_keys, df.select(*keys).schema)
        boundary_count = search_sorted(boundaries, len(indices), struct(*keys))
        return when(self._is_cut(), boundary_count).otherwise(0)

    def _is_cut(self) -> Column:
        split_groups = self.sample[self.group].iloc[list(self.cuts)].unique()
        return col(self.group).isin(split_groups.tolist())
