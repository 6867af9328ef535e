"""Propagate state along a chain of chunks with a parallel prefix scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundwright.runtime import checkpoint_with_stats


def propagate_chunk_states(
    transitions: DataFrame, direction: int, initial: int, within: Sequence[str] = ()
) -> DataFrame:
    """Resolve each `chunk_no`'s output state (`outcome`) from `outcomes`, its output for every possible input state.

    A chunk's output is the input of its neighbour in `direction`, +1 or -1. Each `within` group is a separate
    chain that starts in state `initial`. Most chunks have only one possible output. The rest are resolved by
    composing transitions at twice the distance in each pass, so the number of passes is logarithmic in the
    chain length.
    """
    join_keys = [*within, "chunk_no"]
    unresolved_sql = "count_if(array_min(outcomes) < array_max(outcomes)) AS undecided"
    compose_sql = f"transform(coalesce(inputs, array({initial})), input -> outcomes[input]) AS outcomes"
    chain = checkpoint_with_stats(transitions, unresolved_sql)
    offset = direction
    while chain.figures["undecided"]:
        shifted_df = chain.frame.selectExpr(
            *within, f"chunk_no + {offset} AS chunk_no", "outcomes AS inputs"
        )
        chain = checkpoint_with_stats(
            chain.frame.join(shifted_df, join_keys, "left").selectExpr(
                *join_keys, compose_sql
            ),
            unresolved_sql,
        )
        offset *= 2
    return chain.frame.selectExpr(*join_keys, "outcomes[0] AS outcome")
