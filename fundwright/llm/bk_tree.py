"""A Burkhard-Keller tree of 64-bit fingerprints, built and searched one level at a time with NumPy.

Each child is keyed by its Hamming distance to its parent. If a query is at distance `d` from a node, then by
the triangle inequality only the edges `d - radius` to `d + radius` can lead to matches within `radius`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 256


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order, so a node's children are contiguous and sorted by edge key.

    Node 0 is the root. `edges[n - 1]` is `65 * parent + distance` for node `n`.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct signed 64-bit fingerprints."""
        pending = np.sort(fingerprints)
        nodes = pending[:1]
        pending = pending[1:]
        edges = np.empty(0, np.int64)
        parent_idx = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parent_idx * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parent_idx]
            )
            new_edges, inserted_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent_idx = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.concatenate([nodes, pending[inserted_idx]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices into `queries` and `fingerprints` for pairs that differ in at most `radius` bits."""
        # For each possible edge key, the index of the first node with an equal or greater key.
        edge_offsets = 1 + np.cumsum(
            np.bincount(
                self.edges + 1, minlength=_NUM_DISTANCES * len(self.fingerprints) + 1
            )
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            node_idx = np.zeros(len(query_idx), np.int64)
            while len(query_idx):
                distances = hamming_distance(
                    queries[query_idx], self.fingerprints[node_idx]
                )
                matches = np.flatnonzero(distances <= radius)
                yield query_idx[matches], node_idx[matches]
                first_child = edge_offsets[
                    node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                ]
                child_counts = (
                    edge_offsets[
                        node_idx * _NUM_DISTANCES
                        + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                    ]
                    - first_child
                )
                query_idx = np.repeat(query_idx, child_counts)
                node_idx = np.repeat(
                    first_child + child_counts - np.cumsum(child_counts), child_counts
                ) + np.arange(len(query_idx))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)
