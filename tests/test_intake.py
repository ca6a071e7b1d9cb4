"""Tests for intake job outputs. All file contents and malicious file names are synthetic."""

import hashlib
import json
import math
import re

import pytest

from tests.builders import (
    LARGE_ID,
    make_edge_case_tables,
    make_valid_file_tables,
    line,
    run,
    write_tables,
)
from tests.support import assert_same_rows
from wearline.operators import parsing
from wearline.plans import history, intake
from wearline.sources.folders import Folder

FILES = {
    (1, "train.txt"): f"{line(1, 1)}\r\n\n{line(1, 2, 'NaN')}",
    (1, "test.txt"): f"{line(8, 1)}\n{line(2, 1)}\n",
    (1, "rul.txt"): "4\n\n7\n",
    (1, "notes + more.txt.gz"): "Prüfstand\r\n\x00°C",
    (2, "train.txt"): "",
}


def written(directory):
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path.relative_to(directory): path.read_bytes() for path in files}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), **make_valid_file_tables(FILES)
    )


def test_only_complete_deliveries_are_published(spark, awkward_dir, tmp_path):
    intake.acquire_deliveries(spark, awkward_dir, str(tmp_path))
    manifest = make_edge_case_tables()["file_manifest"]
    files = written(tmp_path)
    checksums = {
        str(path): hashlib.sha256(data).hexdigest() for path, data in files.items()
    }
    assert checksums == {
        f"{row['delivery_id']}/{row['file_name']}": row["expected_sha256"]
        for row in manifest
        if row["delivery_id"] != 5
    }


def test_rerun_rewrites_only_corrupted_files_unless_forced(spark, data_dir, tmp_path):
    output = tmp_path / "with space"
    intact_file = output / "1" / "train.txt"
    corrupted_file = output / "1" / "rul.txt"
    intake.acquire_deliveries(spark, data_dir, str(output))
    snapshot = written(output)
    assert sorted(snapshot.values()) == sorted(text.encode() for text in FILES.values())

    original_mtime = intact_file.stat().st_mtime_ns
    corrupted_file.write_text("5\n\n7\n")
    intake.acquire_deliveries(spark, data_dir, str(output))
    assert (
        written(output) == snapshot and intact_file.stat().st_mtime_ns == original_mtime
    )

    intake.acquire_deliveries(spark, data_dir, str(output), force=True)
    assert (
        written(output) == snapshot and intact_file.stat().st_mtime_ns > original_mtime
    )


def test_prevents_path_traversal_in_file_names(spark, tmp_path):
    names = ["../../escaped", "/absolute", "..", ".", ""]
    data_dir = write_tables(
        tmp_path / "data", **make_valid_file_tables({(1, name): name for name in names})
    )
    intake.acquire_deliveries(spark, data_dir, str(tmp_path / "area" / "files"))
    assert [str(path.parent) for path in written(tmp_path / "area")] == [
        "files/1"
    ] * len(names)


def test_load_writes_only_valid_deliveries_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        intake.load_deliveries(spark, awkward_dir, str(tmp_path))
    loaded = Folder(spark, tmp_path).current_version()
    train = loaded.read_table("train").select(
        "delivery_id", "line_no", "unit_number", "setting_1"
    )
    lines = [(1, 1, 0.5), (3, 1, -50.0), (4, 2, None)]
    assert_same_rows(
        train.collect(),
        [(delivery_id, *row) for delivery_id in (1, LARGE_ID) for row in lines],
    )
    assert loaded.read_table("test").count() == 8
    expected_truth = [(1, 1, 7.0), (1, 2, 15.0), (LARGE_ID, 1, 1.0), (LARGE_ID, 2, 2.0)]
    assert_same_rows(loaded.read_table("truth").collect(), expected_truth)
    reasons = dict(
        loaded.read_table("rejected").select("delivery_id", "status").collect()
    )
    assert reasons == {2: "bad_lines", 3: "truth_mismatch", 5: "unverified"}


def test_load_from_published_directory_matches_source_table(spark, data_dir, tmp_path):
    intake.acquire_deliveries(spark, data_dir, str(tmp_path))
    report = intake.load_deliveries(spark, data_dir, text_dir=str(tmp_path))
    unverified = (2, "unverified", *[None] * 6)
    assert_same_rows(report.collect(), [(1, "loaded", 2, 1, 2, 2, 2, 0), unverified])


def test_load_requires_only_text_files_and_csv_manifest(spark, tmp_path):
    (tmp_path / "1").mkdir()
    manifest = ["delivery_id,file_name,expected_sha256"]
    for name in ("train.txt", "test.txt", "rul.txt"):
        content = FILES[1, name].encode()
        (tmp_path / "1" / name).write_bytes(content)
        manifest.append(f"1,{name},{hashlib.sha256(content).hexdigest()}")
    (tmp_path / "file_manifest.csv").write_text("\n".join(manifest))
    report = intake.load_deliveries(spark, str(tmp_path), text_dir=str(tmp_path))
    assert report.collect() == [(1, "loaded", 2, 1, 2, 2, 2, 0)]


def test_preserves_line_numbers_across_file_splits(strained, tmp_path):
    lines = [line(1, line_no) if line_no % 7 else "" for line_no in range(1, 301)]
    lines[99] = "cut off\r"
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "train.txt").write_text("\n".join(lines), newline="")
    (tmp_path / "texts" / "notes.txt").write_text(line(1, 1))
    strained.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        parsed = intake.read_trajectories(
            strained, "", str(tmp_path), str(tmp_path / "texts")
        )
        rows = parsed.collect()
    finally:
        strained.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == sum(map(bool, lines))
    assert all(row.line_no == row.time_in_cycles for row in rows if row.problem is None)
    (malformed,) = (
        Folder(strained, tmp_path)
        .current_version()
        .read_table("malformed_lines")
        .collect()
    )
    assert malformed.file_path.endswith("train.txt") and malformed[1:] == (
        100,
        "cut off\r",
        "width",
    )


def test_large_file_is_loaded_by_multiple_tasks(strained, tmp_path):
    train = "\n".join(
        line(1, line_no) if line_no % 7 else "" for line_no in range(1, 701)
    )
    data_dir = write_tables(
        tmp_path / "data", **make_valid_file_tables(FILES | {(1, "train.txt"): train})
    )
    text_dir = str(tmp_path / "the texts")
    output = tmp_path / "loaded"
    intake.acquire_deliveries(strained, data_dir, text_dir)
    strained.conf.set("spark.sql.files.maxPartitionBytes", 8000)
    try:
        report = intake.load_deliveries(strained, data_dir, str(output), text_dir)
    finally:
        strained.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        report.collect(), intake.load_deliveries(strained, data_dir).collect()
    )
    loaded = Folder(strained, output).current_version().read_table("train")
    assert len(loaded.inputFiles()) > 1
    assert loaded.filter("line_no = time_in_cycles").count() == 600


def test_run_id_is_hash_of_canonical_json(spark, tmp_path):
    record = run(1, None, rul_cap=None, validation_size=0.0002)
    manifest = make_valid_file_tables({(1, "zählung 🔧\n.txt"): "a", (1, "B"): "b"})[
        "file_manifest"
    ]
    data_dir = write_tables(tmp_path, run_history=[record], file_manifest=manifest)
    payload = {key: record[key] for key in ("experiment", "operations")}
    payload["timestamp"] = record["created_at"]
    payload["data"] = {row["file_name"]: row["expected_sha256"] for row in manifest}
    canonical = json.dumps(payload, sort_keys=True)
    assert (
        canonical.isascii() and '"rul_cap": null' in canonical and "0.0002" in canonical
    )
    expected = hashlib.sha256(canonical.encode()).hexdigest()[:16]
    assert history.run_identifiers(spark, data_dir).collect() == [(1, expected, 2)]


def test_splits_on_space_tab_and_cr_without_regexp_extract_all(spark):
    values = [str(number) for number in range(1, 27)]
    delimiters = (" ", "\t", "\r", " \t\r  ")
    non_delimiters = ("\x0b", "\x0c", "\xa0", "\n", ",")
    texts = [f"{sep}{sep.join(values)}{sep}" for sep in delimiters + non_delimiters] + [
        "",
        " \t",
        "é\tü",
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no int, line string")
    parsed = parsing.parse_readings(lines)
    rows = sorted(parsed.collect())
    assert [row.token_count for row in rows] == [
        len(re.findall("[^ \t\r]+", t)) for t in texts
    ]
    assert [row.problem for row in rows] == [None] * 4 + ["width"] * 8
    assert [row[4:] for row in rows[:4]] == [tuple(range(1, 27))] * 4
    assert (
        "regexp_extract_all" not in parsed._jdf.queryExecution().analyzed().toString()
    )
