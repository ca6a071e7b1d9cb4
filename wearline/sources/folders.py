"""Output folders on any file system accessible to the cluster.

A job writes to a hidden staging folder and publishes it with a single rename once it is complete.
Readers therefore never see partial output, and a failed or repeated run never corrupts earlier
output. This module never deletes published data; that is left to a retention policy.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearline.session import resolve_output_dir

# Subfolders for a job's latest and archived outputs. Spark readers skip underscore-prefixed names.
CURRENT, SUPERSEDED = "current", "_superseded"
_VERSION_FILE = "_version.json"


class Folder:
    """An output folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Folder":
        """Return the folder at ``output_dir``, or a unique one under the checkpoint directory."""
        return cls(spark, resolve_output_dir(spark, output_dir, job_name))

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, job_name: str) -> Iterator["Folder"]:
        """Yield a temporary folder under the checkpoint directory and delete it on exit."""
        folder = cls.for_job(spark, None, job_name)
        try:
            yield folder
        finally:
            folder._files.delete(folder._location, True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    @contextmanager
    def publishing(
        self, name: str, before_publish: Callable[[], None] = lambda: None
    ) -> Iterator["Folder"]:
        """Yield a staging folder and publish it as the subfolder ``name`` if the block succeeds."""
        staging_root = self / f"_staging-{uuid.uuid4().hex}"
        target = self / name
        # Use a subfolder, because Spark will not read back a folder with a hidden name.
        staging = staging_root / "draft"
        self._files.mkdirs(staging._location)
        try:
            yield staging
            before_publish()
            if target.exists() or not self._files.rename(
                staging._location, target._location
            ):
                raise FileExistsError(
                    f"Could not publish {target.path}; is it there already?"
                )
        finally:
            self._files.delete(staging_root._location, True)

    @contextmanager
    def new_version(self) -> Iterator["Folder"]:
        """Publish a new version as ``current``, archiving the previous one in ``_superseded``."""
        with self.publishing(CURRENT, self._archive_current) as staging:
            yield staging
            staging.write_document(_VERSION_FILE, self._last_version() + 1)

    def current_version(self) -> "Folder":
        """Return the latest published version, even if a run failed while replacing it."""
        if (self / CURRENT).exists():
            return self / CURRENT
        if archived_versions := (self / SUPERSEDED).names():
            return self / SUPERSEDED / archived_versions[-1]
        raise FileNotFoundError(f"Nothing has been published in {self.path}")

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        page_rows: int = 20_000,
    ) -> None:
        """Write ``df`` as Parquet. A page is the smallest unit that a filtered read can skip."""
        writer = df.write.option("parquet.page.row.count.limit", page_rows)
        writer.parquet(f"{self.path}/{name}", partitionBy=partition_by)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table written by ``write_table``."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV with a header. Sort order is preserved across part files."""
        df.write.csv(f"{self.path}/{name}", header=True, escape='"')

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per row, with explicit nulls."""
        df.write.json(f"{self.path}/{name}", ignoreNullFields=False)

    def write_document(self, name: str, document: Any) -> None:
        """Write one small JSON file with sorted keys."""
        text = json.dumps(document, indent=2, sort_keys=True) + "\n"
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_document(self, name: str) -> Any:
        """Read one small JSON file."""
        file = self / name
        if not file.exists():
            raise FileNotFoundError(f"There is no {name} in {self.path}")
        stream = self._files.open(file._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _last_version(self) -> int:
        try:
            latest = self.current_version()
        except FileNotFoundError:
            return 0
        if not (latest / _VERSION_FILE).exists():
            raise FileExistsError(
                f"{latest.path} is in the way, and no job published it"
            )
        return latest.read_document(_VERSION_FILE)

    def _archive_current(self) -> None:
        current = self / CURRENT
        archive = self / SUPERSEDED
        if current.exists():
            target = archive / f"v{self._last_version():06d}"
            self._files.mkdirs(archive._location)
            self._files.rename(current._location, target._location)
