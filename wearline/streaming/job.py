"""Base class and shared helpers for streaming jobs.

Late data is accepted with no time limit, so watermarks cannot be used to evict state. History is
therefore kept in keyed tables, with the same shuffle and skew handling as any batch input, and the
state store holds only state that stays small. Table writes are idempotent per batch ID. Together
with the query checkpoint, this gives exactly-once semantics: a job can stop at any point and
resume without losing or duplicating rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.joins import lookup_join
from wearline.session import materialize
from wearline.sinks.keyed_table import Transform
from wearline.sources.folders import Folder


class StreamJob(ABC):
    """Incrementally updates tables in a folder, resuming from that folder's checkpoint on restart."""

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch, which may be a replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def follow(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Run the query until it terminates and return the job's result."""
        self.start(stream_df, interval).awaitTermination()
        return self.result()

    def pinned(self, name: str, compute: Callable[[], Any]) -> Any:
        """Load a small baseline, computed and saved on first start so all batches use the same one."""
        if not (self.folder / name).exists():
            with self.folder.publishing(name) as staging_folder:
                staging_folder.write_document(f"{name}.json", compute())
        return (self.folder / name).read_document(f"{name}.json")


def build_batch_key_filter(batch_df: DataFrame, keys: Sequence[str]) -> Transform:
    """Return a transform that filters a table to rows whose keys occur in the batch.

    A range predicate on the first key is pushed down to the scan to skip old dates and deliveries.
    """

    @cache
    def get_keys_and_range() -> tuple[DataFrame, Column]:
        keys_df = materialize(batch_df.select(*keys).distinct())
        return keys_df, col(keys[0]).between(
            *keys_df.agg(F.min(keys[0]), F.max(keys[0])).first()
        )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        keys_df, in_range = get_keys_and_range()
        return lookup_join(df.filter(in_range), keys_df, keys, "semi")

    return filter_by_keys
