"""Measure a corpus before shuffling its texts, and handle skew caused by duplicate rows.

Rows with the same id and text have no key that a shuffle could distribute them by, and a random salt
would send them to different partitions when a task is retried. Instead they are counted, collapsed by
map-side aggregation, and regenerated with a distinct copy index each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from fundwright.functions.sql import exprs
from fundwright.llm.columns import TEXT_BYTES
from fundwright.operators.joins import lookup
from fundwright.runtime import (
    MeasuredFrame,
    checkpoint,
    parallelism,
    rows_per_task,
    staged,
)

# Fewer than this many distinct rows can each exceed a millionth of the corpus, so their hashes are safe to broadcast.
_MAX_SKEWED_ROWS = 1_000_000
_ROW_BYTES = "(octet_length(text) + 1L)"

COPY_COUNT_AGGREGATES = "sum(copies) AS all_copies", "max(copies) AS most_copies"


class SizedTexts(NamedTuple):
    """`rows` (`doc_id`, binary `text`, `copy`) and their total text size in `bytes`, counting one terminator per text."""

    rows: DataFrame
    bytes: int


def index_duplicates(docs: DataFrame, max_bytes: int) -> SizedTexts:
    """Add a `copy` index to the rows of `docs` (`doc_id`, `text`), replacing null texts with empty ones.

    `copy` is a 0-based index over the duplicates of a row whose combined size exceeds both `max_bytes` and
    a millionth of the corpus. It is null for all other rows, for which only hashes and sizes are shuffled.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    keyed = texts.withColumn("identity", xxhash64("doc_id", "text"))
    totals = keyed.groupBy("identity").agg(
        *exprs("count(*) > 1 AS repeated", f"sum({_ROW_BYTES}) AS bytes")
    )
    with staged(
        totals, "sum(bytes) AS total", "max(IF(repeated, bytes, 0)) AS heaviest"
    ) as sizes:
        total_bytes = sizes.figures["total"] or 0
        skew_threshold = max(max_bytes, total_bytes // _MAX_SKEWED_ROWS)
        if (sizes.figures["heaviest"] or 0) <= skew_threshold:
            return SizedTexts(
                texts.selectExpr("*", "bigint(NULL) AS copy"), total_bytes
            )
        skewed_keys = checkpoint(
            sizes.frame.filter(f"repeated AND bytes > {skew_threshold}").select(
                "identity", "repeated"
            )
        )

    flagged = keyed.join(broadcast(skewed_keys), "identity", "left")
    unskewed = flagged.filter("repeated IS NULL").selectExpr(
        *texts.columns, "bigint(NULL) AS copy"
    )
    return SizedTexts(
        unskewed.unionByName(
            _regenerate_indexed_copies(flagged.filter("repeated"), skew_threshold)
        ),
        total_bytes,
    )


def left_join_skewed(left: DataFrame, right: MeasuredFrame, key: str) -> DataFrame:
    """Left-join `left` to `right` on `key` without shuffling all rows of a skewed key to one partition.

    `right` must have each key's row count in `copies` and be measured with `COPY_COUNT_AGGREGATES`. Skewed
    keys use a broadcast join, even if the remaining rows have to be shuffled.
    """
    skew_threshold = max(
        rows_per_task(left.sparkSession),
        (right.figures["all_copies"] or 0) // _MAX_SKEWED_ROWS,
    )
    if (right.figures["most_copies"] or 0) <= skew_threshold:
        return lookup(left, right, [key], spread_by=None, how="left")
    skewed_right = broadcast(right.frame.filter(f"copies > {skew_threshold}"))
    unskewed_joined = lookup(
        left.join(skewed_right, key, "left_anti"),
        right,
        [key],
        spread_by=None,
        how="left",
    )
    return unskewed_joined.unionByName(left.join(skewed_right, key))


def _regenerate_indexed_copies(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Collapse duplicate rows, then regenerate them in parallel with a `copy` index, in chunks of about `chunk_bytes`."""
    spark = df.sparkSession
    return (
        df.groupBy("doc_id", "text")
        .agg(*exprs("count(*) AS copies"))
        .withColumn(
            "lot",
            expr(f"least({chunk_bytes} div {_ROW_BYTES} + 1, {rows_per_task(spark)})"),
        )
        .withColumn("first", expr("explode(sequence(0L, copies - 1, lot))"))
        .repartition(parallelism(spark), "doc_id", "text", "first")
        .selectExpr(
            "doc_id",
            "text",
            "explode(sequence(first, least(first + lot, copies) - 1)) AS copy",
        )
    )
