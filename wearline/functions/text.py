"""Display labels and hash-based sort keys for reproducible shuffling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    initcap,
    length,
    lit,
    md5,
    repeat,
    translate,
)


def engine_label(unit: Column) -> Column:
    """Format an engine id as a zero-padded label like ``ENG-007``, without truncating longer ids."""
    digits = unit.cast("string")
    return concat(lit("ENG-"), repeat(lit("0"), 3 - length(digits)), digits)


def display_name(identifier: Column) -> Column:
    """``Random Forest`` for ``random_forest``."""
    return initcap(translate(identifier, "_", " "))


def random_sort_key(id_col: str, *salts: object) -> Column:
    """Build a pseudorandom sort key that is deterministic across clusters and file layouts."""
    suffix = "".join(f"-{salt}" for salt in salts)
    return md5(concat(col(id_col).cast("string"), lit(suffix)))
