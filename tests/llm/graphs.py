"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def min_reachable_ids(
    adjacency: np.ndarray, ids: Sequence[int | None]
) -> list[int | None]:
    """Return the minimum non-null id reachable from each node of a symmetric boolean adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = expanded
    return [
        min((ids[n] for n in np.flatnonzero(row) if ids[n] is not None), default=None)
        for row in reachable
    ]
