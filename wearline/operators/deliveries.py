"""Verify and load deliveries: sets of text files with checksums listed in a sender's manifest.

Files are hashed in the task that reads them. Only checksums and IDs are shuffled to select a copy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from wearline.columns import CYCLE, TELEMETRY, UNIT
from wearline.operators import parsing
from wearline.operators.joins import lookup_join
from wearline.operators.segments import Segments

DELIVERY_ID_COL = "delivery_id"
FILE_KEY = (DELIVERY_ID_COL, "file_name")

# Files required for a complete delivery.
TRAIN_FILE = "train.txt"
TEST_FILE = "test.txt"
TRUTH_FILE = "rul.txt"
DATA_FILES = (TRAIN_FILE, TEST_FILE, TRUTH_FILE)

LOADED = "loaded"


def compute_checksums(copies_df: DataFrame) -> DataFrame:
    """Replace each copy's ``file_text`` with its ``size_bytes`` and ``sha256``."""
    checksum_cols = {
        "size_bytes": octet_length("file_text").cast("bigint"),
        "sha256": sha2("file_text", 256),
    }
    return copies_df.withColumns(checksum_cols).drop("file_text")


def verify_checksums(copies_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return each copy's checksum and its verification ``status`` against the manifest."""
    status = (
        when(col("expected_sha256").isNull(), "unlisted")
        .when(col("sha256").isNull(), "failed")
        .when(col("sha256") == col("expected_sha256"), "match")
        .otherwise("mismatch")
    )
    joined_df = lookup_join(compute_checksums(copies_df), manifest_df, FILE_KEY, "left")
    return joined_df.select(
        "file_id", *FILE_KEY, "size_bytes", "sha256", status.alias("status")
    )


def select_verified_copies(
    checksums_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return each manifest file's ``status`` and a verified copy, preferring the primary origin.

    ``checksums_df`` is the output of ``compute_checksums``.
    """
    is_match = col("sha256").eqNullSafe(col("expected_sha256"))
    priority = struct(col("origin") != "primary", "file_id", "origin", "size_bytes")
    best_copies_df = (
        lookup_join(checksums_df, manifest_df, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(
            F.min(when(is_match, priority)).alias("best"),
            count_if(~is_match).alias("rejected"),
        )
    )
    status = (
        when(col("best").isNotNull(), "verified")
        .when(col("rejected").isNull(), "missing")
        .otherwise("corrupt")
    )
    return manifest_df.join(best_copies_df, list(FILE_KEY), "left").select(
        *FILE_KEY,
        status.alias("status"),
        "best.file_id",
        "best.origin",
        "best.size_bytes",
        coalesce("rejected", lit(0)).alias("rejected_copies"),
    )


def with_published_flag(selected_df: DataFrame) -> DataFrame:
    """Add ``published``, which is true when all files in the delivery are verified."""
    all_verified = bool_and(col("file_id").isNotNull()).alias("published")
    return lookup_join(
        selected_df,
        selected_df.groupBy(DELIVERY_ID_COL).agg(all_verified),
        [DELIVERY_ID_COL],
    )


def get_verified_texts(copies_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the text of the selected copy of each verified file."""
    file_ids_df = selected_df.select("file_id").dropna()
    return lookup_join(copies_df, file_ids_df, ["file_id"], "semi").select(
        *FILE_KEY, "file_text"
    )


def named(df: DataFrame, *file_names: str) -> DataFrame:
    """Filter to rows whose ``file_name`` is in ``file_names``."""
    return df.filter(col("file_name").isin(*file_names))


def parse_data_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line of the three data files into a ``valid`` flag and a reading or ``rul``."""
    is_truth = col("file_name") == TRUTH_FILE
    rul = when(is_truth, parsing.parse_leading_number())
    parsed_df = parsing.parse_readings(lines_df).withColumn("rul", rul)
    is_valid = when(is_truth, col("rul").isNotNull()).otherwise(col("problem").isNull())
    return parsed_df.select(
        *FILE_KEY, "line_no", is_valid.alias("valid"), *TELEMETRY, "rul"
    )


def build_load_report(parsed_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the load status, line counts and engine counts of each delivery in the manifest."""
    is_train, is_test, is_truth = (col("file_name") == name for name in DATA_FILES)
    line_counts_df = parsed_df.groupBy(*FILE_KEY, "valid", UNIT).count()
    is_valid = col("valid")
    line_count = col("count")
    metrics = {
        "train_rows": F.sum(when(is_valid & is_train, line_count)),
        "train_engines": count_if(is_valid & is_train),
        "test_rows": F.sum(when(is_valid & is_test, line_count)),
        "test_engines": count_if(is_valid & is_test),
        "truth_rows": F.sum(when(is_valid & is_truth, line_count)),
        "bad_lines": F.sum(when(~is_valid, line_count)),
    }
    counts_df = line_counts_df.groupBy(DELIVERY_ID_COL).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    report_df = _check_files_verified(selected_df, DATA_FILES).join(
        counts_df, DELIVERY_ID_COL, "left"
    )
    report_df = report_df.withColumns(
        {name: when(col("verified"), coalesce(name, lit(0))) for name in metrics}
    )
    status = (
        when(~col("verified"), "unverified")
        .when(col("bad_lines") > 0, "bad_lines")
        .when(col("test_engines") != col("truth_rows"), "truth_mismatch")
        .otherwise(LOADED)
    )
    return report_df.select(DELIVERY_ID_COL, status.alias("status"), *metrics)


def build_typed_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Build the ``train``, ``test`` and ``truth`` tables from parsed lines of valid deliveries."""
    train_df, test_df = (
        named(parsed_df, name).select(DELIVERY_ID_COL, "line_no", *TELEMETRY)
        for name in (TRAIN_FILE, TEST_FILE)
    )
    truth_df = named(parsed_df, TRUTH_FILE).select(DELIVERY_ID_COL, "line_no", "rul")
    ranked_df = Segments.of(truth_df, ["line_no"], DELIVERY_ID_COL).with_position(
        truth_df, "engine_ordinal"
    )
    return {
        "train": train_df,
        "test": test_df,
        "truth": ranked_df.select(DELIVERY_ID_COL, "engine_ordinal", "rul"),
    }


def parse_truth_files(files_df: DataFrame) -> DataFrame:
    """Parse each delivery's truth file into RUL values and their ordinal positions."""
    return parsing.parse_truth(named(files_df, TRUTH_FILE), [DELIVERY_ID_COL])


def extract_test_engines(files_df: DataFrame) -> DataFrame:
    """Return the engines in each delivery's test file, with their ``last_cycle``."""
    lines_df = parsing.explode_lines(named(files_df, TEST_FILE), [DELIVERY_ID_COL])
    keys_df = lines_df.filter(parsing.has_reading_keys()).select(
        DELIVERY_ID_COL,
        parsing.parse_key_token(1).alias(UNIT),
        parsing.parse_key_token(2).alias(CYCLE),
    )
    return keys_df.groupBy(DELIVERY_ID_COL, UNIT).agg(F.max(CYCLE).alias("last_cycle"))


def check_truth_counts(
    engines_df: DataFrame, truth_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Compare truth row and test engine counts for each delivery with both files verified."""
    report_df = (
        _check_files_verified(selected_df, (TEST_FILE, TRUTH_FILE))
        .filter("verified")
        .select(DELIVERY_ID_COL)
    )
    for name, df in (("test_engines", engines_df), ("truth_rows", truth_df)):
        counts_df = df.groupBy(DELIVERY_ID_COL).agg(count("*").alias(name))
        report_df = report_df.join(counts_df, DELIVERY_ID_COL, "left").fillna(0, [name])
    return report_df.withColumn(
        "counts_agree", col("test_engines") == col("truth_rows")
    )


def attach_truth(engines_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Join the k-th smallest engine ID in each delivery to the k-th value in its truth file.

    This positional join is only valid when the counts match; see ``check_truth_counts``.
    """
    ranked_df = Segments.of(engines_df, [UNIT], DELIVERY_ID_COL).with_position(
        engines_df, "engine_ordinal"
    )
    return ranked_df.join(truth_df, [DELIVERY_ID_COL, "engine_ordinal"])


def _check_files_verified(
    selected_df: DataFrame, file_names: tuple[str, ...]
) -> DataFrame:
    is_verified = col("file_name").isin(*file_names) & col("file_id").isNotNull()
    return selected_df.groupBy(DELIVERY_ID_COL).agg(
        (count_if(is_verified) == len(file_names)).alias("verified")
    )
