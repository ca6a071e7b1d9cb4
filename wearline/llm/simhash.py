"""Near-duplicate detection with 64-bit SimHash fingerprints.

The search reads document text once and never shuffles it. Only distinct fingerprints are compared,
so exact duplicates add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count
from pyspark.sql.types import LongType

from wearline.llm.components import with_root
from wearline.llm.corpus import (
    document_key,
    limit_python_batches,
    unique_column_name,
    to_utf8,
)
from wearline.llm.hamming_graph import hamming_components
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SEED = 42
_SHINGLES_PER_BATCH = 2**16


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    All pairs of fingerprints with a Hamming distance of at most ``max_distance`` are connected.
    ``component_id`` is the smallest document ID in the connected component.

    Null texts and texts with no words have fingerprint zero and are matched like any other.
    Duplicate rows share a component. ``component_id`` is null only if all of its IDs are null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    node_roots, components = _compute_components(fingerprints, max_distance)
    return fingerprints.join(node_roots.join(components, "root"), "node").select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("first_key.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group, choosing the smallest ID."""
    key_col = unique_column_name(documents, "key")
    _, components = _compute_components(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    canonical_keys = components.select(col("first_key").alias(key_col))
    # Deduplicate before joining so text is shuffled only once, with duplicates merged map-side.
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col).drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``document_key`` as ``key`` and its fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    limit_python_batches(documents.sparkSession)

    @arrow_udf(LongType())
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(fingerprints, pa.int64())

    node = fingerprint_udf(to_utf8("text")).alias("node")
    return materialize(documents.select(document_key().alias("key"), node))


def _compute_components(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``node`` to ``root`` mapping, and each component's ``first_key`` and size.

    DataFrames with potentially skewed join keys are materialized first, so that AQE can split a hot
    key across tasks.
    """
    node_aggs = F.min("key").alias("key"), count("*").alias("n")
    nodes = materialize(fingerprints.groupBy("node").agg(*node_aggs))
    node_roots = with_root(
        nodes, hamming_components(nodes.select("node"), max_distance)
    )
    root_aggs = F.min("key").alias("first_key"), F.sum("n").alias("component_size")
    return node_roots.select("node", "root"), materialize(
        node_roots.groupBy("root").agg(*root_aggs)
    )
