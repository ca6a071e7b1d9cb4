"""Helpers for embedding small constants, such as limits and cut points, in a query plan."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    from_json,
    inline,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a list or dict of any size to a single typed literal."""
    return from_json(lit(json.dumps(value)), data_type)


def struct_array_literal(
    rows: Iterable[Sequence[Any]], schema: StructType | str
) -> Column:
    """Convert tuples to a literal array of structs."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return typed_literal(
        [dict(zip(schema.names, row, strict=True)) for row in rows], ArrayType(schema)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Convert tuples to a DataFrame that can be read without starting Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(struct_array_literal(rows, schema))
    )


def search_sorted(sorted_array: Column, length: int, key: Column) -> Column:
    """Count the elements of an ascending array that are at most ``key``, using binary search."""
    strides = [2**power for power in reversed(range(length.bit_length()))]

    def search_step(position: Column, stride: Column) -> Column:
        probe = position + stride
        return when(try_element_at(sorted_array, probe) <= key, probe).otherwise(
            position
        )

    return aggregate(typed_literal(strides, "array<int>"), lit(0), search_step)
