"""Corpus-wide passage deduplication using sliding windows of lines.

Uses only built-in expressions. Windows are shuffled as hashes, and partial aggregation finds the
first occurrence of each, so even a passage shared by a third of all documents causes no skew. The
first occurrences are then joined back to each document; all its other windows are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from wearline.llm.corpus import (
    document_key,
    evaluate_once,
    null_to_empty,
    apply_text_transform,
    unique_column_name,
    with_struct_fields,
)
from wearline.session import materialize


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every window of consecutive lines that duplicates an earlier one.

    Occurrences are ordered by ``doc_id``, then by position in the text. Lines are trimmed before
    comparison. Blank lines do not count towards the window size and are removed only if they fall
    inside a removed window. Adds ``n_lines``, ``n_removed_lines`` and ``removed_spans`` (merged,
    zero-based, end-exclusive line ranges).

    Null texts and texts shorter than a window are unchanged. Null IDs sort last. Rows with the same
    ID and text are treated as one document, so they get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    key_col = unique_column_name(documents, "key")
    indices_col = unique_column_name(documents, "firsts")
    # Materialize so that AQE can split the skewed join when a row is heavily duplicated.
    first_windows = materialize(
        _find_first_occurrences(documents, window_lines).toDF(key_col, indices_col)
    )
    # Use a shuffle hash join, built on the small side, to avoid sorting the texts.
    joined = documents.withColumn(key_col, document_key()).join(
        first_windows.hint("shuffle_hash"), key_col, "left"
    )
    first_indices = coalesce(indices_col, array().cast("array<int>"))
    result = evaluate_once(
        _split_lines(),
        lambda lines: _remove_duplicate_windows(lines, first_indices, window_lines),
    )
    return with_struct_fields(joined, result).drop(key_col, indices_col)


def drop_repeated_passages(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages and drop documents this leaves blank, keeping the input schema."""
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    return apply_text_transform(
        documents,
        lambda df: remove_repeated_lines(df, window_lines).filter(should_keep),
    )


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _index_range(stop: Column) -> Column:
    """Return an array of the integers from 0 to ``stop``, exclusive."""
    return when(stop > 0, sequence(lit(0), stop - 1)).otherwise(array())


def _find_first_occurrences(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return, per document, the indices of the windows that are first occurrences in the corpus."""

    def hash_windows(lines: Column) -> Column:
        # Use 128 bits because a large corpus has enough windows for 64-bit hashes to collide.
        return transform(
            _index_range(size(lines) - window_lines + 1),
            lambda i: unhex(md5(concat_ws("\n", F.slice(lines, i + 1, window_lines)))),
        )

    window_hashes = evaluate_once(
        array_remove(transform(_split_lines(), _trim_line), ""), hash_windows
    )
    return (
        documents.select(document_key().alias("key"), window_hashes.alias("windows"))
        # Use posexplode_outer because posexplode makes Spark recompute the array in a filter.
        .select("key", posexplode_outer("windows").alias("number", "digest"))
        .filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(struct("key", "number")).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.number"))
    )


def _remove_duplicate_windows(
    lines: Column, first_indices: Column, window_lines: int
) -> Column:
    line_indices = _index_range(size(lines))

    def find_lines_to_remove(nonblank_indices: Column) -> Column:
        duplicates = array_except(
            _index_range(size(nonblank_indices) - window_lines + 1), first_indices
        )
        last_offset = window_lines - 1
        ranges = transform(
            duplicates,
            lambda i: sequence(nonblank_indices[i], nonblank_indices[i + last_offset]),
        )
        return array_distinct(flatten(ranges))

    def build_result(removed_indices: Column) -> Column:
        remaining_lines = transform(
            array_except(line_indices, removed_indices), lambda i: lines[i]
        )
        text = when(
            size(removed_indices) > 0, concat_ws("\n", remaining_lines)
        ).otherwise(col("text"))
        return struct(
            text.alias("text"),
            when(col("text") != "", size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            size(removed_indices).cast("long").alias("n_removed_lines"),
            _collapse_to_ranges(removed_indices).alias("removed_spans"),
        )

    nonblank_indices = F.filter(line_indices, lambda i: _trim_line(lines[i]) != "")
    return evaluate_once(
        evaluate_once(nonblank_indices, find_lines_to_remove), build_result
    )


def _collapse_to_ranges(indices: Column) -> Column:
    """Merge consecutive integers in an ascending array into end-exclusive ranges."""
    starts = F.filter(indices, lambda n, i: ~get(indices, i - 1).eqNullSafe(n - 1))
    ends = F.filter(indices, lambda n, i: ~get(indices, i + 1).eqNullSafe(n + 1))
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
