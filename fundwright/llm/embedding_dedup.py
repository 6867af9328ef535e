"""Detect near-duplicate embeddings by counting collisions on sorted random projections.

This implements query-aware LSH (Huang et al., VLDB 2015). Unit vectors are projected onto many random
directions and sorted along each. Two vectors collide on a projection if one falls in a window centered on
the other. Similar vectors collide on most projections, so cosine similarity is only computed for pairs that
reach a minimum collision count, derived from the binomial distribution for the target recall.

A window is a contiguous range of the sorted order, so its members are the difference of two prefix bitsets,
and collisions are counted 64 at a time. The cost is still quadratic in the number of vectors per label, but
each task handles only one tile at a time. For very large labels, `planes` first partitions the vectors into
cells, at some cost in recall. Whether two vectors are linked depends only on those vectors and the
configuration, never on other rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id, size

from fundwright.functions.sql import exprs
from fundwright.llm.groups import (
    union_roots,
    with_component_representatives,
    split_buckets,
)
from fundwright.operators.joins import lookup
from fundwright.runtime import checkpoint, checkpoint_with_stats, parallelism

_IS_VALID_EMBEDDING = """label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
    AND exists(embedding, x -> x <> 0)"""
_DIGEST = "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low)"

# Window half-width, as a multiple of the distance between unit vectors at the similarity threshold.
_WINDOW_WIDTH = 1.6
# Fraction of the false-negative budget allotted to collision counting. The rest goes to cell partitioning.
_COLLISION_COUNTING_THRESHOLD = 0.001
_BITSET_SIZE = 256
_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class CollisionIndex:
    """LSH configuration that finds a pair at `min_cosine` with probability `recall`, or higher for closer pairs.

    When `planes` is 0, all vectors of a label share one cell and only 0.1% of the false-negative budget is
    used. A `recall` of 1 then verifies every pair, giving exact results. Each hyperplane roughly halves the
    pairs per cell, but requires more hash tables (`cuttings`). The hyperplanes pass through `centre`: if the
    vectors share a common direction, set it to the mean of their unit vectors. `tile_size` only limits the
    size of a task.
    """

    min_cosine: float = 0.93
    recall: float = 0.99
    projections: int = 48
    planes: int = 0
    centre: tuple[float, ...] = ()
    tile_size: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall <= 1
            and 0 < self.projections < 256
            and self.tile_size > 0
        ):
            raise ValueError(
                f"Cosine and recall lie between 0 and 1, and projections between 1 and 255: {self}"
            )
        if (
            not 0 <= self.planes < 63
            or self.planes
            and (self.recall == 1 or self._widest_angle >= math.pi)
        ):
            raise ValueError(
                f"Planes can't give this recall around this centre: {self}"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision count that a pair at the threshold reaches with the required probability."""
        p_collision = math.erf(_WINDOW_WIDTH / math.sqrt(2))
        trials = self.projections
        cdf = accumulate(
            math.comb(trials, n) * p_collision**n * (1 - p_collision) ** (trials - n)
            for n in range(trials)
        )
        return sum(
            p_miss < _COLLISION_COUNTING_THRESHOLD * (1 - self.recall) for p_miss in cdf
        )

    @property
    def _widest_angle(self) -> float:
        """The maximum angle between a pair at the threshold, measured from `centre`."""
        half_angle = math.acos(self.min_cosine) / 2
        return 2 * math.atan2(
            math.sin(half_angle), math.cos(half_angle) - math.hypot(*self.centre)
        )

    @property
    def cuttings(self) -> int:
        """The number of hash tables needed for a pair at the threshold to share a cell at the target recall."""
        if not self.planes:
            return 1
        p_same_cell = (1 - self._widest_angle / math.pi) ** self.planes
        return math.ceil(
            math.log((1 - _COLLISION_COUNTING_THRESHOLD) * (1 - self.recall))
            / math.log1p(-p_same_cell)
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell in each hash table. `centre` only applies if its dimension matches."""
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], self.cuttings * self.planes)
        )
        sign_bits = (
            vectors - (self.centre if len(self.centre) == vectors.shape[1] else 0)
        ) @ normals > 0
        return sign_bits.reshape(len(vectors), self.cuttings, self.planes) @ (
            1 << np.arange(self.planes)
        )

    def candidates(
        self, queries: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices in `queries` and `indexed` of the unit vector pairs that reach `min_collisions`."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, queries.shape[1])
        )
        radius = _WINDOW_WIDTH * math.sqrt(2 - 2 * self.min_cosine)
        windows = []
        for positions, centers in zip(directions @ indexed.T, directions @ queries.T):
            order = np.argsort(positions)
            window_starts = np.searchsorted(positions[order], centers - radius, "left")
            windows.append(
                (
                    order,
                    window_starts,
                    np.searchsorted(positions[order], centers + radius, "right"),
                )
            )
        for offset in range(0, len(indexed), _BITSET_SIZE):
            candidate_bits = _threshold_bitsets(
                (_build_window_bitsets(*window, offset) for window in windows),
                self.min_collisions,
            )
            query_rows, words = np.nonzero(candidate_bits)
            hits, bits = np.nonzero(
                np.unpackbits(
                    candidate_bits[query_rows, words, None].view(np.uint8),
                    1,
                    bitorder="little",
                )
            )
            indexed_rows = offset + 64 * words[hits] + bits
            yield query_rows[hits][indexed_rows < len(indexed)], indexed_rows[
                indexed_rows < len(indexed)
            ]


def _build_window_bitsets(
    order: np.ndarray, starts: np.ndarray, stops: np.ndarray, offset: int
) -> np.ndarray:
    """Build a membership bitset for each window of one projection, covering the block of vectors at `offset`."""
    in_block = (order >= offset) & (order < offset + _BITSET_SIZE)
    words, bits = np.divmod(order[in_block] - offset, 64)
    prefixes = np.zeros((len(words) + 1, words.max() + 1), "<u8")
    prefixes[np.arange(len(words)) + 1, words] = np.uint64(1) << bits.astype(np.uint64)
    prefixes = np.bitwise_or.accumulate(prefixes)
    prefix_counts = np.append(0, np.cumsum(in_block))
    return prefixes.take(prefix_counts[stops], axis=0) ^ prefixes.take(
        prefix_counts[starts], axis=0
    )


def _threshold_bitsets(bitsets: Iterator[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits that are set in at least `min_count` of the `bitsets`, which must number fewer than 256.

    Uses a carry-save adder: three bitsets of one weight reduce to a sum of that weight and a carry of twice
    the weight. The counter starts at `256 - min_count`, so the result is the carry into weight 256.
    """
    first = next(bitsets)
    digits = [[first | ~first] * (256 - min_count >> place & 1) for place in range(9)]

    def add(bits: np.ndarray, place: int) -> None:
        while len(digits[place]) == 2:
            a, b = digits[place]
            partial_sum = a ^ b
            digits[place], bits, place = (
                [partial_sum ^ bits],
                a & b | partial_sum & bits,
                place + 1,
            )
        digits[place].append(bits)

    for bits in chain([first], bitsets):
        add(bits, 0)
    for place in range(8):
        add(np.zeros_like(first), place)
    return digits[8][0] if digits[8] else np.zeros_like(first)


def embedding_groups(
    embeddings: DataFrame, index: CollisionIndex = CollisionIndex()
) -> DataFrame:
    """Cluster near-duplicate rows of `embeddings` (`vec_id`, `embedding`, `label`) within each label.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the minimum id in its connected component) and `kept` (whether it has that id). Every
    link is verified in double precision.

    A row is never linked if its label is null, or its vector is null, empty, all zeros or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as linked to
    each other, and a null id represents a component only if all its ids are null. Other columns are ignored,
    and empty input returns no rows.

    Exact duplicates are collapsed first. Oversized cells are split into parts, and each pair of parts is
    compared as a separate tile, which returns link counts and a spanning forest rather than every pair.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    distinct_vectors = checkpoint(
        _with_cells(rows.filter(_IS_VALID_EMBEDDING), index)
        .withColumn("digest", expr(_DIGEST))
        .withColumn("node", monotonically_increasing_id())
    )
    cell_keys = ["label", "dimensions", "cutting", "cell"]
    cell_members = distinct_vectors.selectExpr(
        "* EXCEPT (first, digest)", "posexplode(cells) AS (cutting, cell)"
    )
    tile_keys = [*cell_keys, "low", "high"]

    def link_tile(members: pa.Table) -> pa.Table:
        return _find_tile_edges(members, index)

    edges = checkpoint_with_stats(
        split_buckets(cell_members, cell_keys, index.tile_size)
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr(
            "* EXCEPT (parts, other)",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
        )
        .withColumn("cells", expr("slice(cells, 1, cutting)"))
        .repartition(parallelism(rows.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(link_tile, "node BIGINT, root BIGINT, links BIGINT")
    ).compact()
    degrees = checkpoint_with_stats(
        edges.groupBy("node").agg(*exprs("sum(links) AS links"))
    )
    clustered = with_component_representatives(
        distinct_vectors.select("node", "digest", "copies", "first"), edges
    )
    assignments = lookup(
        clustered, degrees, ["node"], spread_by=None, how="left"
    ).selectExpr("digest", "leader", "copies - 1 + coalesce(links, 0) AS n_links")
    keyed_rows = rows.selectExpr(
        "vec_id", f"IF({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL) AS digest"
    )
    return (
        lookup(
            keyed_rows,
            checkpoint_with_stats(assignments),
            ["digest"],
            spread_by="vec_id",
            how="left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _with_cells(valid_embeddings: DataFrame, index: CollisionIndex) -> DataFrame:
    """Deduplicate by label and vector, and add `cells` with one cell id per hash table."""

    @arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = [None] * len(vectors)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for row, row_cells in zip(
                indices, index.cells(_to_unit_vectors(vectors.take(indices)))
            ):
                cells[row] = row_cells
        return pa.array(cells, pa.list_(pa.int64()))

    return (
        valid_embeddings.groupBy("label", "embedding")
        .agg(*exprs("count(*) AS copies", "min(vec_id) AS first"))
        .withColumn(
            "cells", assign_cells("embedding") if index.planes else expr("array(0L)")
        )
        .withColumn("dimensions", size("embedding"))
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // len(lists))


def _to_unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(lists).astype(np.float64)
    # Rescale first so that squaring very large or very small elements does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_tile_edges(members: pa.Table, index: CollisionIndex) -> pa.Table:
    """Find the edges within one part of a cell, or between two parts.

    A pair is counted only in the first hash table where both vectors share a cell.
    """
    vectors = _to_unit_vectors(members["embedding"])
    earlier_cells = _to_matrix(members["cells"])
    nodes, copies, part = (
        members[name].to_numpy() for name in ("node", "copies", "part")
    )
    low_rows, high_rows = (
        np.flatnonzero(part == members[name][0].as_py()) for name in ("low", "high")
    )
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for query_rows, indexed_rows in index.candidates(
        vectors[low_rows], vectors[high_rows]
    ):
        pairs = np.stack([low_rows[query_rows], high_rows[indexed_rows]])
        pairs = pairs[:, (part[pairs[0]] < part[pairs[1]]) | (pairs[0] < pairs[1])]
        for left, right in np.array_split(
            pairs, pairs.shape[1] * vectors.shape[1] // _MAX_BATCH_VALUES + 1, axis=1
        ):
            is_new = (earlier_cells[left] != earlier_cells[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
            is_similar = (
                np.einsum("ij,ij->i", vectors[left], vectors[right]) >= index.min_cosine
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_roots(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )
