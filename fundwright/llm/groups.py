"""Cluster near duplicates from their links, without materializing every pair in a cluster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundwright.functions.sql import exprs
from fundwright.operators.components import connected_components
from fundwright.operators.joins import lookup
from fundwright.runtime import checkpoint_with_stats


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets containing `left[i]` and `right[i]`, updating `roots` in place.

    `roots` maps each index to the minimum index in its set. A task emits each index with its root instead
    of every pair it found, so a cluster of near duplicates needs only one edge per member.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def split_buckets(df: DataFrame, keys: Sequence[str], part_size: int) -> DataFrame:
    """Split each bucket of `keys` into `parts` of at most about `part_size` rows, and assign each `node` a `part`."""
    part_counts = df.groupBy(*keys).agg(
        *exprs(f"ceil(count(*) / {part_size}) AS parts")
    )
    return (
        lookup(
            df,
            checkpoint_with_stats(part_counts.filter("parts > 1")),
            keys,
            spread_by="node",
            how="left",
        )
        .withColumn("parts", expr("coalesce(parts, 1L)"))
        .withColumn("part", expr("pmod(xxhash64('part', node), parts)"))
    )


def with_component_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `nodes` that have duplicates or links, adding `leader`: the minimum `first` in their component.

    `nodes` has one row per distinct item: a BIGINT `node`, its number of `copies` and their minimum key,
    `first`. `links` has `node` and `root`. Singletons are dropped, which keeps most of a corpus out of
    the connected components iterations.
    """
    edges = checkpoint_with_stats(
        links.filter("node <> root").selectExpr("node AS a", "root AS b").distinct()
    )
    linked_nodes = checkpoint_with_stats(
        edges.compact()
        .selectExpr("explode(array(a, b)) AS node", "true AS linked")
        .distinct()
    )
    non_singletons = (
        lookup(nodes, linked_nodes, ["node"], spread_by=None, how="left")
        .filter("linked OR copies > 1")
        .drop("linked")
    )
    components = connected_components(
        checkpoint_with_stats(non_singletons).compact(), edges
    )
    representatives = checkpoint_with_stats(
        components.groupBy("component").agg(*exprs("min(first) AS leader"))
    )
    return lookup(components, representatives, ["component"], spread_by="node").drop(
        "component"
    )
