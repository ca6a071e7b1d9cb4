"""Connected components of the graph that links 64-bit fingerprints within a Hamming distance.

When the bits are split into blocks, fingerprints within d bits differ in at most d blocks.
Fingerprints that agree on a given combination of all but d blocks form a shard, so every edge falls
within some shard. Each shard is indexed in a BK-tree and queried with its own members.

A large cluster of near-duplicates skews its shards, and comparing all their members would take
quadratic time. A skewed shard is therefore first searched in small chunks, which already connects
most of a cluster: sorted chunks contain close neighbours, and hashed chunks link nodes that sorting
separates. An additional edge matters only if an endpoint is outside the shard's largest component.
Trees of those remaining nodes are replicated to all the chunks. This uses a shuffle instead of a
broadcast because the total size of the trees is unbounded.

The remaining nodes may also form a large cluster, so a tree skips chunks that are entirely in its
own component, and chunks where the bits that are constant on each side already differ by more than
the maximum distance.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    max_by,
    pmod,
    reduce,
    struct,
    when,
    xxhash64,
)

from wearline.llm.bk_tree import BKForest
from wearline.llm.components import connected_components, compute_star_edges, with_root
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_MEAN_SHARD_SIZE = 128
_MAX_SHARD_MASKS = 256
# Limits search memory even when every pair of fingerprints is within the radius.
_MAX_PAIRS_PER_BATCH = 2**19


def hamming_components(
    nodes: DataFrame, max_distance: int, tree_size: int = 512
) -> DataFrame:
    """Return the ``connected_components`` of distinct, materialized ``node`` fingerprints.

    ``tree_size`` limits the size of each unit of work and does not affect the result.
    """
    masks = build_shard_masks(nodes.count(), max_distance)
    shard_keys = (xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    members_df = nodes.select(explode(array(*shard_keys)).alias("shard"), "node")
    skewed_shards_df = materialize(
        members_df.groupBy("shard").count().filter(col("count") > tree_size)
    )
    small_shards_df = (
        members_df.join(skewed_shards_df, "shard", "anti")
        .groupBy("shard")
        .agg(collect_list("node"))
    )
    trees_df = small_shards_df.toDF("shard", "tree").filter(F.size("tree") > 1)
    if skewed_shards_df.isEmpty():
        return connected_components(_find_edges(trees_df, "tree", max_distance))

    # BK-trees prune poorly on near-duplicates, so these chunks are smaller than regular trees.
    chunk_size = math.ceil(tree_size / 4)
    skewed_df = materialize(members_df.join(skewed_shards_df, "shard"))
    chunks_df = _chunk_by_order(skewed_df, chunk_size, "node").union(
        _chunk_by_hash(skewed_df, chunk_size)
    )
    roots_df = connected_components(
        _find_edges(trees_df.union(chunks_df), "tree", max_distance)
    )
    labeled_df = materialize(with_root(skewed_df.drop("count"), roots_df))
    remaining_trees_df = _chunk_by_component(
        _exclude_largest_component(labeled_df), tree_size
    )
    pairs_df = _join_trees_to_chunks(
        remaining_trees_df, _chunk_by_component(labeled_df, chunk_size)
    )
    extra_edges_df = _find_edges(
        pairs_df.filter(_may_add_edge(max_distance)), "nodes", max_distance
    )
    return connected_components(extra_edges_df.union(roots_df))


def build_shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two linked fingerprints are equal under at least one.

    More blocks give smaller shards but replicate each fingerprint to more of them, so this uses the
    fewest blocks that keep the shards small.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _MAX_MEAN_SHARD_SIZE * 2 ** (64 * (1 - max_distance / n_blocks))
        and n_blocks < 64
        and math.comb(n_blocks + 1, max_distance) <= _MAX_SHARD_MASKS
    ):
        n_blocks += 1
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = map(sum, combinations(block_masks, n_blocks - max_distance))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _chunk_by_order(members_df: DataFrame, size: int, *sort_cols: str) -> DataFrame:
    """Split each shard into sorted chunks of at most ``size`` rows, one array per sort column."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, shard_starts = np.unique(batch["shard"].to_numpy(), return_index=True)
            shard_ranges = pairwise([*shard_starts, len(batch)])
            starts = [
                start
                for first, end in shard_ranges
                for start in range(first, end, size)
            ]
            offsets = [*starts, len(batch)]
            arrays = {
                f"{name}s": pa.ListArray.from_arrays(offsets, batch[name])
                for name in sort_cols
            }
            yield pa.record_batch({"shard": batch["shard"].take(starts), **arrays})

    sorted_df = members_df.repartitionByRange("shard", *sort_cols).sortWithinPartitions(
        "shard", *sort_cols
    )
    schema = ", ".join(["shard long", *(f"{name}s array<long>" for name in sort_cols)])
    return materialize(sorted_df.mapInArrow(chunk_batches, schema))


def _chunk_by_hash(members_df: DataFrame, size: int) -> DataFrame:
    """Hash-partition each shard of ``count`` members into chunks of about ``size``."""
    bucket = pmod(xxhash64("shard", "node"), ceil(col("count") / size)).alias("run")
    return (
        members_df.groupBy("shard", bucket)
        .agg(collect_list("node").alias("nodes"))
        .drop("run")
    )


def _chunk_by_component(members_df: DataFrame, size: int) -> DataFrame:
    """Chunk each shard in component order and summarize each chunk in an ``outline`` struct.

    The struct holds the nodes' ``root`` (null if they have several) and bit masks of their common
    ``ones`` and ``zeros``.
    """
    first_node = col("nodes")[0]
    summary = struct(
        when(array_min("roots") == array_max("roots"), array_min("roots")).alias(
            "root"
        ),
        reduce("nodes", first_node, lambda acc, x: acc.bitwiseAND(x)).alias("ones"),
        bitwise_not(reduce("nodes", first_node, lambda acc, x: acc.bitwiseOR(x))).alias(
            "zeros"
        ),
    )
    chunks_df = _chunk_by_order(members_df, size, "root", "node")
    return chunks_df.select("shard", "nodes", summary.alias("outline"))


def _may_add_edge(radius: int) -> Column:
    """Build a filter that prunes tree-chunk pairs whose summaries rule out a new connection."""
    chunk = col("outline")
    tree = col("tree_outline")
    diff_bits = chunk.ones.bitwiseAND(tree.zeros).bitwiseOR(
        chunk.zeros.bitwiseAND(tree.ones)
    )
    return coalesce(chunk.root != tree.root, lit(True)) & (
        bit_count(diff_bits) <= radius
    )


def _exclude_largest_component(members_df: DataFrame) -> DataFrame:
    sizes_df = members_df.groupBy("shard", "root").count()
    largest_df = materialize(
        sizes_df.groupBy("shard").agg(max_by("root", "count").alias("root"))
    )
    return members_df.join(largest_df, ["shard", "root"], "anti")


def _join_trees_to_chunks(trees_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Join on shard, salting the chunks and replicating each tree to all of its shard's salts."""
    n_salts = int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = chunks_df.withColumn("lane", pmod(xxhash64("nodes"), n_salts))
    salts_df = salted_df.groupBy("shard").agg(collect_set("lane").alias("lanes"))
    replicated_df = trees_df.join(salts_df, "shard").select(
        "shard", explode("lanes"), "nodes", "outline"
    )
    replicated_df = replicated_df.toDF("shard", "lane", "tree", "tree_outline")
    # Use a sort-merge join: a broadcast join could run every search in the replicating task.
    return salted_df.join(replicated_df.hint("merge"), ["shard", "lane"])


def _find_edges(df: DataFrame, queries_col: str, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting each row's queries to ``tree`` nodes within ``radius``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                a, b = _find_spanning_edges(*sub_batch.columns, radius).astype(np.int64)
                yield pa.record_batch({"a": a, "b": b})

    return df.select("tree", col(queries_col).alias("queries")).mapInArrow(
        search, "a long, b long"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = [
        column.value_lengths().to_numpy().astype(np.int64) for column in batch.columns
    ]
    _, starts = np.unique(
        np.cumsum(sizes[0] * sizes[1]) // _MAX_PAIRS_PER_BATCH, return_index=True
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _find_spanning_edges(
    trees: pa.ListArray, queries: pa.ListArray, radius: int
) -> np.ndarray:
    def flatten_to_uint64(lists: pa.ListArray) -> np.ndarray:
        return lists.flatten().to_numpy().view(np.uint64)

    forest = BKForest(flatten_to_uint64(trees), trees.value_lengths().to_numpy())
    tree_indices = np.repeat(
        np.arange(len(queries)), queries.value_lengths().to_numpy()
    )
    return compute_star_edges(
        forest.search(flatten_to_uint64(queries), tree_indices, radius)
    )
