"""Parse the text files of a delivery.

A trajectory file has no header and 26 values per line: engine, cycle, settings and sensors. A truth
file has one number per line; the k-th is the RUL of the test engine with the k-th smallest ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    when,
)

from wearline.columns import MEASUREMENTS, TELEMETRY

# Regex patterns for both formats. Stricter than Spark's casts, which accept values such as "1.5f".
_WHITESPACE = r"[ \t\r]"
_TOKEN = r"[^ \t\r]++"
_INTEGER = r"[0-9]{1,18}+"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def explode_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``file_text`` into one row per non-blank line. ``line_no`` counts blank lines too."""
    lines_df = files_df.select(
        *keep_cols, posexplode(split("file_text", "\n")).alias("line_no", "line")
    )
    return _repartition_if_needed(
        lines_df.withColumn("line_no", col("line_no").cast("bigint") + 1).filter(
            filled()
        )
    )


def filled(line: Column | None = None) -> Column:
    """Check whether a line is non-blank."""
    return (col("line") if line is None else line).rlike(_TOKEN)


def is_valid_reading() -> Column:
    """Check whether ``line`` is a well-formed trajectory record."""
    return _matches_reading_pattern(f"(?:{_NUMBER}|NaN)")


def has_reading_keys() -> Column:
    """Check whether ``line`` has a reading's token count and starts with an engine ID and cycle."""
    return _matches_reading_pattern(_TOKEN)


def parse_key_token(position: int) -> Column:
    """Parse the engine ID (position 1) or cycle (2) of a line that passes ``has_reading_keys``."""
    keys_pattern = rf"\A{_WHITESPACE}*+({_INTEGER}){_WHITESPACE}++({_INTEGER})"
    return regexp_extract("line", keys_pattern, position).try_cast("bigint")


def parse_leading_number() -> Column:
    """Parse the first token of ``line`` as a double, or return null if it is not numeric."""
    first_token = regexp_extract(
        "line", rf"\A{_WHITESPACE}*+({_NUMBER})(?:{_WHITESPACE}|\z)", 1
    )
    return nullif(first_token, lit("")).cast("double")


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Add ``token_count``, ``problem`` and the 26 typed columns (null for malformed lines)."""
    tokenized_df = lines_df.withColumn("tokens", _tokens())
    token_count = size("tokens")
    parse_error = when(token_count != len(TELEMETRY), "width").when(
        ~is_valid_reading(), "value"
    )
    validated_df = tokenized_df.withColumns(
        {"token_count": token_count, "problem": parse_error}
    )
    cast_exprs = (
        f"CAST(if(problem IS NULL, nullif(tokens[{index}], 'NaN'), NULL) "
        f"AS {'double' if name in MEASUREMENTS else 'bigint'}) AS {name}"
        for index, name in enumerate(TELEMETRY)
    )
    return validated_df.selectExpr(
        *lines_df.columns, "token_count", "problem", *cast_exprs
    )


def parse_truth(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse each non-blank truth line into ``engine_ordinal`` and ``rul`` (null if not numeric)."""
    lines = F.filter(split("file_text", "\n"), lambda line: filled(line))
    return files_df.select(*keep_cols, posexplode(lines).alias("place", "line")).select(
        *keep_cols,
        (col("place").cast("bigint") + 1).alias("engine_ordinal"),
        parse_leading_number().alias("rul"),
    )


def _tokens() -> Column:
    """Tokenize ``line``. Splitting on a single character is faster than matching each token."""
    normalized_line = col("line")
    for char in "\t\r":
        normalized_line = replace(normalized_line, lit(char), lit(" "))
    return array_remove(split(normalized_line, " "), "")


def _matches_reading_pattern(value_pattern: str) -> Column:
    keys_pattern = f"{_INTEGER}{_WHITESPACE}++{_INTEGER}"
    measurements_pattern = f"(?:{_WHITESPACE}++{value_pattern}){{{len(MEASUREMENTS)}}}"
    return col("line").rlike(
        rf"\A{_WHITESPACE}*+{keys_pattern}{measurements_pattern}{_WHITESPACE}*+\z"
    )


def _repartition_if_needed(lines_df: DataFrame) -> DataFrame:
    """Repartition the lines if there are too few input files to keep the cluster busy."""
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism)
        if len(lines_df.inputFiles()) * 2 <= parallelism
        else lines_df
    )
