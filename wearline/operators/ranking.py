"""Ranking, latest-row and top-N operators that never send a whole table or engine to one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    dense_rank,
    desc,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from wearline.columns import CYCLE, UNIT
from wearline.functions.literals import typed_literal
from wearline.session import materialize

RECENCY = "recency"

# A single task merges the top N rows of every partition, so use ``rank_all`` for larger N.
MAX_TOP_N = 1_000

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


class Ranking(NamedTuple):
    """Materialized ranked rows and their total count."""

    rows: DataFrame
    size: int


def rank_all(df: DataFrame, order_by: Sequence[Column | str], rank_col: str) -> Ranking:
    """Assign global row numbers starting at 1. The ordering must have no ties.

    Rows are sorted into range partitions and numbered within each. A row's global rank is its
    local row number plus the row counts of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(counts, initial=0))
    local_index = col(rank_col).bitwiseAND(2**_ROW_BITS - 1)
    global_rank = (
        typed_literal(offsets, "array<bigint>")[partition_id] + local_index + 1
    )
    return Ranking(sorted_df.withColumn(rank_col, global_rank), offsets[-1])


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. The limit is applied before the window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def get_latest_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (UNIT,),
) -> DataFrame:
    """Return the latest ``n`` rows per group, with a ``recency`` rank of 1 for the most recent.

    Spark applies the limit in each task before the shuffle, so a large group costs no more than a
    small one. Duplicates that tie on ``order_by`` share a rank.
    """
    recency_window = Window.partitionBy(*partition_by).orderBy(
        *(desc(column) for column in order_by)
    )
    ranked = df.withColumn(RECENCY, dense_rank().over(recency_window))
    return ranked.filter(col(RECENCY) <= n)


def endpoint_agg(columns: Sequence[str], arrival_col: str) -> Column:
    """Aggregate an engine to its endpoint: the first row to arrive for its latest cycle."""
    return max_by(struct(*columns), struct(CYCLE, bitwise_not(arrival_col)))
