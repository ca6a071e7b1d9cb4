"""Tests for output folders, keyed tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wearline.functions.literals import create_literal_df
from wearline.session import get_checkpoint_dir
from wearline.sinks.keyed_table import KeyedTable
from wearline.sources.folders import Folder

SCHEMA = "key bigint, amount bigint"


def test_version_is_not_visible_until_committed(spark, tmp_path):
    output = Folder(spark, tmp_path)
    for version in (1, 2):
        with output.new_version() as staging:
            staging.write_document("result.json", {"b": version, "a": "é"})
            assert len(output.names()) == version - 1
    assert output.current_version().read_document("result.json") == {"a": "é", "b": 2}


def test_failed_write_rolls_back_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = Folder(spark, tmp_path)
    with pytest.raises(OSError, match="disk full"), output.new_version() as staging:
        staging.write_document("result.json", 1)
        raise OSError("disk full")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        output.current_version()


def test_old_versions_are_retained_and_unmanaged_folder_is_not_replaced(
    spark, tmp_path
):
    output = Folder(spark, tmp_path / "own")
    for version in range(3):
        with output.new_version() as staging:
            staging.write_document("result.json", version)
    assert output.names() == ["current"]
    assert (output / "_superseded").names() == ["v000001", "v000002"]

    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="in the way"), Folder(
        spark, tmp_path
    ).new_version():
        pass
    assert sorted(path.name for path in tmp_path.iterdir()) == ["current", "own"]


def test_publishing_raises_if_destination_exists(spark, tmp_path):
    (tmp_path / "run").mkdir()
    with pytest.raises(FileExistsError), Folder(spark, tmp_path).publishing(
        "run"
    ) as staging:
        staging.write_document("result.json", 1)
    assert list((tmp_path / "run").iterdir()) == []


def test_job_output_defaults_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Folder.for_job(spark, None, "job").path.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_replaces_rows_by_key_once_per_version(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    table.upsert(create_literal_df(spark, [(1, 10), (1, 11), (2, 20)], SCHEMA), 0)
    table.upsert(create_literal_df(spark, [(1, None), (3, 30)], SCHEMA), 1)
    table.upsert(create_literal_df(spark, [(2, 99)], SCHEMA), 1)
    assert sorted(table.read().collect()) == [(1, None), (2, 20), (3, 30)]
    assert sorted(table.read(before=1).collect()) == [(1, 10), (1, 11), (2, 20)]
    assert table.read(lambda df: df.filter("key = 3")).collect() == [(3, 30)]


def test_compaction_preserves_current_and_historical_reads(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = KeyedTable(Folder(spark, tmp_path), SCHEMA, ["key"], merge=sum_by_key)
    for version in range(10):
        table.upsert(create_literal_df(spark, [(version % 2, 1)], SCHEMA), version)
    assert len(table.superseded()) == 8
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
    assert sorted(table.read().collect()) == [(0, 5), (1, 5)]
    assert sorted(table.read(before=7).collect()) == [(0, 4), (1, 3)]
