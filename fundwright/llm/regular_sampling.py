"""Exact ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts one run of rows. Every run is sampled at regular intervals, and evenly spaced samples
become the splitters. These range-partition each run into segments, and one task merges the segments of
each range. The algorithm is deterministic, and no task gets much more than twice the average number of
rows, regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc, expr, monotonically_increasing_id

from fundwright.operators.ranking import with_row_number
from fundwright.runtime import checkpoint, parallelism

# The low bits of `monotonically_increasing_id` are the row index within a partition.
_ROW_INDEX_IN_RUN = f"_row & {2**33 - 1}"


def with_rank(
    df: DataFrame,
    rank_col: str,
    keys: Sequence[str],
    *,
    rows: int,
    parts: int | None = None,
) -> DataFrame:
    """Add the 1-based rank `rank_col` to `df`, ordered ascending by the non-null BIGINT expressions `keys`.

    Rows with equal keys get consecutive ranks and are split across tasks like any others. `rows` is the
    row count of `df`. `parts` is the number of sorted runs and of merge tasks. By default it is at most
    the cube root of `rows`, which keeps the sample of `parts` squared rows smaller than one run.
    """
    parts = parts or max(1, min(parallelism(df.sparkSession), round(math.cbrt(rows))))
    sort_cols = [*(f"_key_{n}" for n in range(len(keys))), "_row"]
    keyed = df.selectExpr(
        "*", *(f"bigint({key}) AS {column}" for key, column in zip(keys, sort_cols))
    )
    runs = checkpoint(
        keyed.coalesce(parts)
        .sortWithinPartitions(*sort_cols[:-1])
        .withColumn("_row", monotonically_increasing_id())
    )
    # Spark's sorter detects the presorted runs in its input and merges them, spilling to disk if needed.
    merged = checkpoint(
        runs.withColumn(
            "_segment",
            range_partition_id(
                sort_cols, select_splitters(runs, sort_cols, rows, parts)
            ),
        )
        .repartitionById(parts, "_segment")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _segment ORDER BY {', '.join(sort_cols)}) AS _place",
        )
        .drop(*sort_cols)
    )
    segment_sizes = dict(merged.groupBy("_segment").count().collect())
    segment_offsets = accumulate(
        (segment_sizes.get(segment, 0) for segment in range(parts)), initial=0
    )
    rank_expr = f"array({', '.join(f'{offset}L' for offset in segment_offsets)})[_segment] + _place"
    return merged.withColumn(rank_col, expr(rank_expr)).drop("_segment", "_place")


def select_splitters(
    runs: DataFrame, sort_cols: Sequence[str], rows: int, parts: int
) -> np.ndarray:
    """Select fewer than `parts` keys that partition the sorted `runs` evenly, without collecting the whole sample."""
    stride = max(rows // parts**2, 1)
    samples = runs.filter(f"({_ROW_INDEX_IN_RUN}) % {stride} = {stride // 2}").select(
        *sort_cols
    )
    sample_count = samples.count()
    spacing = max(math.ceil(sample_count / parts), 1)
    numbered = with_row_number(
        samples, "_sample", [asc(key) for key in sort_cols], rows=sample_count
    )
    splitters = (
        numbered.filter(f"_sample % {spacing} = 0 AND _sample < {sample_count}")
        .select(*sort_cols)
        .toArrow()
    )
    return np.sort(_to_sortable_bytes(splitters.columns))


def range_partition_id(sort_cols: Sequence[str], splitters: np.ndarray) -> Column:
    """Return a row's range partition id: the number of `splitters` that sort before it."""

    @arrow_udf("int")
    def find_partition(*keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(splitters, _to_sortable_bytes(keys)), pa.int32()
        )

    return find_partition(*sort_cols)


def _to_sortable_bytes(keys: Sequence[pa.Array]) -> np.ndarray:
    """Encode rows of signed integers as order-preserving byte strings."""
    unsigned = np.stack([key.to_numpy() for key in keys], axis=1).view(
        np.uint64
    ) ^ np.uint64(1 << 63)
    return unsigned.astype(">u8").view(f"S{8 * len(keys)}").ravel()
