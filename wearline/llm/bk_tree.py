"""Array-backed BK-trees over 64-bit fingerprints, with vectorized construction and search.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance d from a node, any match within ``radius`` is in a subtree keyed from d - radius to
d + radius, so a search follows only those edges.
"""

import numpy as np

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_DISTANCES = 65


class BKForest:
    """One BK-tree per consecutive slice of unsigned ``fingerprints``. ``sizes`` must be nonzero."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray) -> None:
        self._values = fingerprints
        self._roots = np.cumsum(sizes) - sizes
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]

        # Insert all fingerprints level by level; the first to reach an unused edge becomes its child.
        pending = np.setdiff1d(
            np.arange(len(fingerprints)), self._roots, assume_unique=True
        )
        parents = np.repeat(self._roots, sizes - 1)
        while len(pending):
            edge_ids = parents * _NUM_DISTANCES + np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parents]
            )
            unique_edges, first_indices, inverse = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            edges.append(unique_edges)
            children.append(pending[first_indices])
            parents = pending[first_indices][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]

        # Sort children by parent and key so that a key range is a contiguous slice.
        edge_ids = np.concatenate(edges)
        self._children = np.concatenate(children)[np.argsort(edge_ids)]
        self._edges_before = np.zeros(len(fingerprints) * _NUM_DISTANCES + 1, np.int32)
        self._edges_before[edge_ids + 1] = 1
        np.cumsum(self._edges_before, out=self._edges_before)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> np.ndarray:
        """Find the fingerprints within ``radius`` of each query in that query's tree.

        Returns a (2, n) array of (query, match) pairs, excluding exact matches.
        """
        matches = [np.empty((2, 0), np.uint64)]
        nodes = self._roots[tree_indices]
        while len(nodes):
            values = self._values[nodes]
            distance = np.bitwise_count(queries ^ values).astype(np.int32)
            is_match = (distance <= radius) & (distance > 0)
            matches.append(np.stack([queries[is_match], values[is_match]]))

            starts = self._edges_before[
                nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            ends = self._edges_before[
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            counts = ends - starts
            queries = np.repeat(queries, counts)
            child_indices = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
                len(queries)
            )
            nodes = self._children[child_indices]
        return np.concatenate(matches, axis=1)
