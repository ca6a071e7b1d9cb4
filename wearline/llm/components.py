"""Connected components of a graph with integer node ids.

Each node points to its smallest neighbour. Pointers then jump to their grandparents and other edges
are rewired to their endpoints' parents until only stars remain (Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components", 2019). Pointer jumping halves long paths on each
iteration, the edge count never grows, and no node's adjacency list is ever collected in one place.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, the smallest id in its component.

    Root nodes are omitted from the result. Each iteration is materialized in the shared folder,
    which also lets adaptive query execution split joins skewed by the root of a giant component.
    """
    edges = _distinct_edges(input_edges, col("a"), col("b"))
    while not (nodes := _find_min_neighbours(edges)).filter("unsettled").isEmpty():
        parents = nodes.select("node", "parent")
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("lower", "lower_parent"), "lower", "left"
        )
        is_parent_edge = col("lower") == col("parent")
        upper_endpoint = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _distinct_edges(
            edges_with_parents, upper_endpoint, coalesce("lower_parent", "lower")
        )
    return nodes.select("node", col("parent").alias("root"))


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, using the output of ``connected_components``."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge per non-root node, preserving connectivity.

    Tasks apply this to their local edges so that a dense component emits fewer edges than nodes.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return materialize(df.filter(src != dst).select(*endpoints).distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each non-root node's ``parent``, flagging nodes with other edges as ``unsettled``."""
    endpoints = explode(array("node", "lower")).alias("node")
    edges_by_node = edges.select(endpoints, "lower").groupBy("node")
    summary_df = edges_by_node.agg(
        F.min("lower").alias("parent"), (count("*") > 1).alias("unsettled")
    )
    return materialize(summary_df.filter("parent < node"))
