"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours,
then rewrites the edges between the merged nodes. A clique contracts in one iteration, and any graph,
even a long chain, loses a constant fraction of its nodes on average, so the iteration count is logarithmic.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from fundwright.functions.sql import exprs
from fundwright.operators.joins import lookup
from fundwright.runtime import MeasuredFrame, checkpoint, checkpoint_with_stats, staged


def connected_components(nodes: DataFrame, edges: MeasuredFrame) -> DataFrame:
    """Add a `component` label to `nodes`, shared by all nodes connected by a path in `edges`.

    `nodes` has a BIGINT column `node`; `edges` has `a` and `b`, two distinct nodes in either order.
    """
    labelled_nodes = nodes.selectExpr("*", "node AS component")
    seed = 0
    with ExitStack() as stack:
        while edges.rows:
            seed += 1
            merges = checkpoint_with_stats(_component_merges(edges.compact(), seed))
            labelled_nodes = checkpoint(
                _relabel(labelled_nodes, merges, spread_by="node")
            )
            # A checkpoint would keep Spark's size estimate, which is cubed on every iteration until planning stalls.
            edges = stack.enter_context(
                staged(_contract_edges(edges.compact(), merges))
            )
    return labelled_nodes


def _component_merges(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        f"struct(xxhash64({seed}, {node}) AS draw, {node} AS node)"
        for node in ("component", "other")
    )
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (component, other)")
        .groupBy("component")
        .agg(*exprs(f"min(least({', '.join(hashed_nodes)})).node AS merged"))
    )


def _contract_edges(edges: DataFrame, merges: MeasuredFrame) -> DataFrame:
    a_relabelled = _relabel(
        edges.selectExpr("a AS component", "b"), merges, spread_by="b"
    )
    both_relabelled = _relabel(
        a_relabelled.selectExpr("component AS a", "b AS component").distinct(),
        merges,
        spread_by="a",
    )
    canonical_edges = both_relabelled.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    )
    return canonical_edges.filter("a <> b").distinct()


def _relabel(df: DataFrame, merges: MeasuredFrame, spread_by: str) -> DataFrame:
    return lookup(
        df, merges, ["component"], spread_by=spread_by, how="left"
    ).selectExpr(
        "* EXCEPT (component, merged)", "coalesce(merged, component) AS component"
    )
