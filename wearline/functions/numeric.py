"""Numeric helpers for remaining useful life (RUL), risk scores and counts."""

import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expm1, expr, lit, rint, when

# Error, in cycles, over which the penalty grows by a factor of e. Overestimating RUL costs more.
EARLY_SCALE = 13.0
LATE_SCALE = 10.0


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to an exact fraction (0.1 to 1/10) to avoid off-by-one errors in ranks."""
    return Fraction(repr(value))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Cast a boolean to 1 or 0, preserving nulls."""
    return condition.cast("int")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns, lit(0))


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true in each row, treating null as false."""
    return expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the null values across the given columns in each row."""
    return count_true(f"{column} IS NULL" for column in columns)


def fast_round(value: Column, decimals: int) -> Column:
    """Round away floating-point noise, without the decimal arithmetic that makes ``round`` slow."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def asymmetric_penalty(error: Column) -> Column:
    """Compute the penalty for ``error``, the predicted minus the actual RUL in cycles."""
    return expm1(when(error < 0, -error / EARLY_SCALE).otherwise(error / LATE_SCALE))


def floor_percent(risk: Column) -> Column:
    """Return the largest integer p such that ``risk >= p / 100``.

    Flooring ``100 * risk`` would be wrong on the boundaries: 100 * 0.29 is 28.999... in doubles.
    """
    rounded = rint(risk * 100)
    return when(risk >= rounded / 100, rounded).otherwise(rounded - 1).cast("int")
