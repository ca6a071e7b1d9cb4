"""Verify raw text files and ingest them into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.columns import UNIT
from wearline.operators import deliveries, parsing
from wearline.operators.deliveries import (
    DATA_FILES,
    DELIVERY_ID_COL,
    TEST_FILE,
    TRAIN_FILE,
    TRUTH_FILE,
)
from wearline.operators.joins import lookup_join
from wearline.session import run_concurrently, materialize
from wearline.sources import text_files
from wearline.sources.folders import Folder
from wearline.sources.tables import read_manifest, read_table


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw file's size and SHA-256 checksum, and verify it against the manifest."""
    return deliveries.verify_checksums(*_read_copies_and_manifest(spark, data_dir))


def acquire_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Write each complete delivery to its directory and return the status of each manifest entry.

    Falls back to a mirror when the primary has no verified copy. Reruns skip files that are
    already up to date, unless ``force`` is set.
    """
    raw_files, manifest = _read_copies_and_manifest(spark, data_dir)
    selected_copies = materialize(
        deliveries.select_verified_copies(
            deliveries.compute_checksums(raw_files), manifest
        )
    )
    report = deliveries.with_published_flag(selected_copies)
    texts = deliveries.get_verified_texts(raw_files, report.filter("published"))
    text_files.publish_files(
        texts, Folder.for_job(spark, output_dir, "deliveries"), force
    )
    return report


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Load valid deliveries into typed tables and return the status of each manifest delivery.

    Publishes ``train``, ``test``, ``truth`` and ``rejected`` (with rejection reasons) as one new
    version. If ``text_dir`` is set, files are read from that directory instead of ``raw_files``,
    and large files are split across tasks. In both cases, each line is parsed only once.
    """
    if text_dir:
        lines, selected_copies = _read_verified_lines(spark, data_dir, text_dir)
    else:
        texts, selected_copies = _read_verified_texts(spark, data_dir, *DATA_FILES)
        lines = parsing.explode_lines(texts, deliveries.FILE_KEY)
    # Left join so that deliveries with no data files in the manifest still appear in the report.
    manifest_files = read_manifest(spark, data_dir).join(
        selected_copies, list(deliveries.FILE_KEY), "left"
    )
    output = Folder.for_job(spark, output_dir, "loaded")
    with Folder.scratch(spark, "parsed") as scratch, output.new_version() as staging:
        scratch.write_table("lines", deliveries.parse_data_lines(lines))
        parsed_lines = scratch.read_table("lines")
        report = materialize(deliveries.build_load_report(parsed_lines, manifest_files))
        is_loaded = col("status") == deliveries.LOADED
        accepted_lines = lookup_join(
            parsed_lines,
            report.filter(is_loaded).select(DELIVERY_ID_COL),
            [DELIVERY_ID_COL],
            "semi",
        )
        tables = deliveries.build_typed_tables(accepted_lines) | {
            "rejected": report.filter(~is_loaded)
        }
        run_concurrently(
            spark, *(partial(staging.write_table, *table) for table in tables.items())
        )
    return report


def read_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse all training and test files into typed rows, flagging lines that fail to parse.

    Malformed lines are also quarantined in ``malformed_lines`` with their raw text. If ``text_dir``
    is set, files are read from that directory and identified by ``file_path`` instead of an ID.
    """
    if text_dir:
        lines = text_files.read_lines(spark, text_dir, f"{{{TRAIN_FILE},{TEST_FILE}}}")
    else:
        raw_files = deliveries.named(
            read_table(spark, data_dir, "raw_files"), TRAIN_FILE, TEST_FILE
        )
        lines = parsing.explode_lines(raw_files, ["file_id"])
    malformed = parsing.parse_readings(lines.filter(~parsing.is_valid_reading()))
    with Folder.for_job(spark, output_dir, "trajectories").new_version() as staging:
        staging.write_table(
            "malformed_lines", malformed.select(*lines.columns, "problem")
        )
    return parsing.parse_readings(lines).drop("line")


def read_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's verified ground truth file into RUL values keyed by engine ordinal."""
    texts, _ = _read_verified_texts(spark, data_dir, TRUTH_FILE)
    return deliveries.parse_truth_files(texts)


def truth_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test engine and ground truth row counts per delivery with both files verified."""
    texts, selected_copies = _read_verified_texts(
        spark, data_dir, TEST_FILE, TRUTH_FILE
    )
    engines = deliveries.extract_test_engines(texts)
    ground_truth = deliveries.parse_truth_files(texts)
    return deliveries.check_truth_counts(engines, ground_truth, selected_copies)


def attach_truth_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test engines to ground truth rows by position, for deliveries whose counts match."""
    texts, selected_copies = _read_verified_texts(
        spark, data_dir, TEST_FILE, TRUTH_FILE
    )
    engines, ground_truth = run_concurrently(
        spark,
        lambda: materialize(deliveries.extract_test_engines(texts)),
        lambda: materialize(deliveries.parse_truth_files(texts)),
    )
    valid_deliveries = deliveries.check_truth_counts(
        engines, ground_truth, selected_copies
    ).filter("counts_agree")
    engines = lookup_join(
        engines,
        materialize(valid_deliveries.select(DELIVERY_ID_COL)),
        [DELIVERY_ID_COL],
        "semi",
    )
    matched = deliveries.attach_truth(engines, ground_truth)
    return matched.select(DELIVERY_ID_COL, UNIT, "engine_ordinal", "last_cycle", "rul")


def _read_copies_and_manifest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_files"), read_manifest(spark, data_dir)


def _read_verified_lines(
    spark: SparkSession, data_dir: str, text_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of the verified data files in ``text_dir`` and the selected file copies."""
    checksums, lines = run_concurrently(
        spark,
        lambda: text_files.read_digests(spark, text_dir),
        lambda: text_files.read_lines(spark, text_dir, f"{{{','.join(DATA_FILES)}}}"),
    )
    selected_copies = materialize(
        deliveries.select_verified_copies(checksums, read_manifest(spark, data_dir))
    )
    verified_ids = selected_copies.select("file_id").dropna()
    return (
        lookup_join(
            text_files.with_file_keys(lines), verified_ids, ["file_id"], "semi"
        ),
        selected_copies,
    )


def _read_verified_texts(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, DataFrame]:
    """Return the contents of the verified files matching ``names`` and the selected file copies."""
    raw_files, manifest = (
        deliveries.named(table, *names)
        for table in _read_copies_and_manifest(spark, data_dir)
    )
    selected_copies = materialize(
        deliveries.select_verified_copies(
            deliveries.compute_checksums(raw_files), manifest
        )
    )
    return deliveries.get_verified_texts(raw_files, selected_copies), selected_copies
