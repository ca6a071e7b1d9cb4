"""Streaming ingestion and checksum verification of delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wearline.operators.deliveries import DELIVERY_ID_COL, FILE_KEY, verify_checksums
from wearline.session import materialize
from wearline.sinks.keyed_table import KeyedTable
from wearline.sources.folders import Folder
from wearline.streaming.job import StreamJob, build_batch_key_filter


class FileIngestion(StreamJob):
    """Tracks each delivery's ``status`` and adds it to ``releases`` exactly once on completion."""

    def __init__(self, folder: Folder, manifest: DataFrame) -> None:
        super().__init__(folder)
        self.manifest = manifest
        self.files = KeyedTable(
            folder / "files",
            f"{DELIVERY_ID_COL} bigint, file_name string, copies bigint, good_file_id bigint",
            FILE_KEY,
            merge=_aggregate_file_copies,
        )
        self.status = KeyedTable(
            folder / "status",
            f"{DELIVERY_ID_COL} bigint, copies_seen bigint, files_listed bigint, files_verified bigint, "
            "released boolean, completing_file_id bigint",
            [DELIVERY_ID_COL],
        )
        self.releases = KeyedTable(
            folder / "releases",
            f"{DELIVERY_ID_COL} bigint, batch_id bigint",
            [DELIVERY_ID_COL],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        verified_file_id = when(col("status") == "match", col("file_id"))
        checked_df = verify_checksums(batch_df, self.manifest)
        batch_files_df = checked_df.withColumns(
            {"copies": lit(1), "good_file_id": verified_file_id}
        )
        batch_files_df = materialize(_aggregate_file_copies(batch_files_df))
        self.files.upsert(batch_files_df, batch_id)

        key_filter = build_batch_key_filter(batch_files_df, [DELIVERY_ID_COL])
        status_df = materialize(
            _compute_delivery_status(
                self.files.read(key_filter), key_filter(self.manifest)
            )
        )
        self.status.upsert(status_df, batch_id)

        prior_releases_df = self.releases.read(key_filter, before=batch_id)
        new_releases_df = status_df.filter("released").join(
            prior_releases_df, DELIVERY_ID_COL, "anti"
        )
        self.releases.upsert(
            new_releases_df.withColumn("batch_id", lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.status.read()


def _aggregate_file_copies(files: DataFrame) -> DataFrame:
    return files.groupBy(*FILE_KEY).agg(
        F.sum("copies").alias("copies"), F.min("good_file_id").alias("good_file_id")
    )


def _compute_delivery_status(files: DataFrame, manifest: DataFrame) -> DataFrame:
    listed_df = manifest.select(DELIVERY_ID_COL, lit(True).alias("listed"))
    is_released = (count("good_file_id") == count("listed")) & (count("listed") > 0)
    return (
        files.unionByName(listed_df, allowMissingColumns=True)
        .groupBy(DELIVERY_ID_COL)
        .agg(
            F.sum("copies").alias("copies_seen"),
            count("listed").alias("files_listed"),
            count("good_file_id").alias("files_verified"),
            is_released.alias("released"),
            when(is_released, F.max("good_file_id")).alias("completing_file_id"),
        )
    )
