"""Merge-on-read upserts on plain Parquet.

Each upsert writes only its own rows to a versioned segment folder, and reads keep the latest
version of each key. To keep reads cheap, every eight segments in a tier are compacted into one in
the next tier, so a row is rewritten only a logarithmic number of times as the table grows. Files
are sorted by key and use small pages, so reads with a key range filter skip most of each file.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from wearline.functions.literals import create_literal_df
from wearline.sources.folders import Folder

_VERSION = "_version"
_SEGMENTS_PER_TIER = 8
_PAGE_ROWS = 1_000

Transform = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A folder containing the merged result of upsert versions ``first`` through ``last``."""

    last: int
    tier: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.tier}-{self.first:012d}"


class KeyedTable:
    """A single-writer table in which an upsert replaces all rows with matching keys.

    If ``merge`` is given, it aggregates rows with the same key instead. It must preserve the
    columns and give the same result when applied to its own partial aggregates.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        merge: Transform | None = None,
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self._stored = StructType.fromDDL(f"{schema}, {_VERSION} bigint")
        self._merge = merge
        self.columns = self._stored.names[:-1]

    def next_version(self) -> int:
        """Return the version after the last one applied, or 0 for a new table."""
        return max((segment.last + 1 for segment in self._parts()), default=0)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` as ``version``, unless that version has already been applied."""
        if version < self.next_version():
            return
        self._write(_Segment(version, 0, version), df)
        while True:
            segments = self._parts()[-_SEGMENTS_PER_TIER:]
            if (
                len(segments) < _SEGMENTS_PER_TIER
                or segments[0].tier != segments[-1].tier
            ):
                return
            compacted_df = self._combine(segments).repartitionByRange(*self.keys)
            self._write(
                _Segment(version, segments[0].tier + 1, segments[0].first), compacted_df
            )

    def read(
        self, key_filter: Transform | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``key_filter`` filters rows by key before versions are merged, so only the matching rows
        are shuffled.
        """
        return self._combine(self._parts(before), key_filter)

    def superseded(self) -> list[str]:
        """List the paths of segments replaced by compaction, for a retention policy to delete."""
        active_names = {segment.name for segment in self._parts()}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name not in active_names
        ]

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """Return the fewest segments that cover all upserts before a version, oldest first."""
        published = (
            _Segment(*map(int, name.split("-"))) for name in self.folder.names()
        )
        selected = []
        for segment in sorted(published, reverse=True):
            if before is None or segment.last < before:
                selected.append(segment)
                before = segment.first
        return selected[::-1]

    def _combine(
        self, segments: Sequence[_Segment], key_filter: Transform | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        if not segments:
            return create_literal_df(spark, [], self._stored).select(*self.columns)
        paths = (f"{self.folder.path}/{segment.name}/rows" for segment in segments)
        df = spark.read.schema(self._stored).parquet(*paths)
        df = key_filter(df) if key_filter else df
        if len(segments) > 1:
            df = self._merge(df) if self._merge else self._newest_per_key(df)
        return df.select(*self.columns)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1)

    def _write(self, segment: _Segment, df: DataFrame) -> None:
        versioned_df = df.withColumn(_VERSION, lit(segment.last)).to(self._stored)
        with self.folder.publishing(segment.name) as staging:
            staging.write_table(
                "rows",
                versioned_df.sortWithinPartitions(self.keys),
                page_rows=_PAGE_ROWS,
            )
