"""Read and write deliveries as plain files, laid out as ``<folder>/<delivery id>/<file name>``."""

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType

from wearline.operators.parsing import filled
from wearline.operators.segments import Segments
from wearline.session import materialize, register_pickle_by_value, tune_for_wide_rows
from wearline.sources.folders import Folder

register_pickle_by_value(__name__)

_STAGING_DIR = "_incoming"


def read_lines(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Read the non-blank lines of the files under ``input_dir`` whose names match a glob pattern.

    Returns ``file_path``, ``line_no`` and ``line``. Large files are split across tasks, so lines
    are numbered by split offset, then by position within the split.
    """
    text_df = tune_for_wide_rows(spark).read.text(
        input_dir, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines = materialize(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    segments = Segments.of(lines, ["file_block_start", "place"], "file_path")
    numbered_lines = segments.with_position(lines, "line_no")
    return numbered_lines.filter(filled()).select("file_path", "line_no", "line")


def read_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the delivered files as primary copies, each with its ``size_bytes`` and ``sha256``.

    Executors hash the files as streams, so file size is not limited by memory.
    """

    @arrow_udf(StringType())
    def compute_digests(uris: pa.Array) -> pa.Array:
        return pa.array(map(_compute_sha256, uris.to_pylist()), pa.string())

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    metadata_df = files_df.select(
        "_metadata.file_path", col("length").alias("size_bytes")
    )
    extra_cols = {"origin": lit("primary"), "sha256": compute_digests("file_path")}
    return materialize(with_file_keys(metadata_df).withColumns(extra_cols))


def with_file_keys(df: DataFrame) -> DataFrame:
    """Add ``file_id``, ``delivery_id`` and ``file_name`` columns derived from ``file_path``."""
    path_parts = split("file_path", "/")
    encoded_name = replace(element_at(path_parts, -1), lit("+"), lit("%2B"))
    keys = {
        "file_id": xxhash64("file_path"),
        "delivery_id": element_at(path_parts, -2).try_cast("bigint"),
        "file_name": try_url_decode(encoded_name),
    }
    return df.withColumns(keys).dropna(subset=list(keys))


def publish_files(files_df: DataFrame, folder: Folder, force: bool = False) -> int:
    """Write each row's text to its file on the executors and return the number of files written.

    Files whose content already matches are skipped unless ``force`` is set. Each write is staged
    and then published with a single rename, so task failures and retries are safe.
    """
    uri = folder.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            num_written = 0
            for delivery_id, name, content in zip(*batch.columns, strict=True):
                target = f"{root}/{delivery_id}/{_escape_file_name(name.as_py())}"
                if force or not _content_matches(filesystem, target, content.as_py()):
                    _write_atomically(filesystem, root, target, content.as_py())
                    num_written += 1
            yield pa.record_batch({"written": [num_written]})

    contents = files_df.select(
        "delivery_id", "file_name", col("file_text").cast("binary")
    )
    counts = contents.mapInArrow(write_batches, "written bigint")
    return counts.agg(F.sum("written")).first()[0] or 0


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _compute_sha256(uri: str) -> str:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _escape_file_name(name: str) -> str:
    """Escape a sender-supplied file name to prevent path traversal."""
    escaped = quote(name, safe="")
    return escaped if escaped.strip(".") else escaped.replace(".", "%2E") or "%00"


def _content_matches(filesystem: fs.FileSystem, path: str, content: bytes) -> bool:
    if filesystem.get_file_info(path).size != len(content):
        return False
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read() == content


def _write_atomically(
    filesystem: fs.FileSystem, root: str, target: str, content: bytes
) -> None:
    staging_path = f"{root}/{_STAGING_DIR}/{uuid.uuid4().hex}"
    for path in (staging_path, target):
        filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(staging_path, target)
