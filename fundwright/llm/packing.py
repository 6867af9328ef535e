"""Hierarchical multi-length sequence packing (based on Yao et al., "Hierarchical Balance Packing", 2025).

Each document is assigned to the smallest context size (tier) that fits it. Tiers are packed longest
first, and the remaining space in a window is filled from shorter tiers. The sequences of each tier are
then grouped into optimizer steps by similar attention cost, to avoid stragglers among data-parallel ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from fundwright.llm.batches import with_memory_release, small_batch_scope
from fundwright.llm.repeats import index_duplicates
from fundwright.llm.tokenizing import (
    ID_TYPE,
    encode_rows,
    encoding_tasks,
    broadcast_vocabulary,
    take_rows_by_tokens,
)
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import MeasuredFrame, checkpoint_with_stats, new_folder

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "row_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("context", pa.int32()),
        ("n_tokens", pa.int32()),
        ("attention_cost", pa.int64()),
        ("input_ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class Piece(NamedTuple):
    """A slice of `length` tokens starting at offset `start` in the document at index `document`."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackingResult:
    """Packed sequences and their training schedule.

    `sequences` has `sequence_id`, `context` (its tier), `n_tokens`, `attention_cost` (the sum of the
    squared piece lengths), `input_ids` (little-endian uint32, without padding) and `pieces`.
    Each piece has `doc_id`, `row_id` (unique per input row), `start`, `length`, `doc_tokens` and its
    `offset` in the sequence. `schedule` maps each `sequence_id` to a `step` and a `rank`.
    """

    sequences: DataFrame
    schedule: MeasuredFrame

    def pieces(self) -> DataFrame:
        """Explode the sequences to one row per piece, with its `sequence_id`, `context` and slice of `input_ids`."""
        bytes_per_token = ID_TYPE.itemsize
        return self.sequences.selectExpr(
            "sequence_id", "context", "input_ids", "inline(pieces)"
        ).withColumn(
            "input_ids",
            expr(
                f"substring(input_ids, {bytes_per_token} * offset + 1, {bytes_per_token} * length)"
            ),
        )

    def scheduled(self, df: DataFrame) -> DataFrame:
        """Join sequences or pieces to the schedule, adding `step` and `rank`."""
        return lookup(df, self.schedule, ["sequence_id"], spread_by=None).select(
            *df.columns, "step", "rank"
        )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024),
    max_padding: int = 0,
    step_tokens: int = 32768,
    ranks: int = 8,
    seed: int = 0,
    pool_bytes: int = 4 << 20,
    output_dir: str | None = None,
) -> PackingResult:
    """Tokenize `docs` (`doc_id`, `text`), pack every token exactly once and write the sequences to Parquet.

    Texts are shuffled once, by a seeded hash, into pools of about `pool_bytes` that are packed one at
    a time. The result is therefore independent of input partitioning, and large sources, duplicate
    texts and heavily repeated rows do not cause task skew. Gaps larger than `max_padding` are filled by
    splitting a short document, so only the last sequence of a pool can have more padding than that.

    A null or empty text is encoded as the single token `end_id`. A text longer than the largest tier is
    split into full windows and a remainder. Duplicate rows and rows with a null id are all packed, each
    with its own `row_id`. Other columns are ignored, and empty input produces no sequences. `output_dir`
    must not already exist; it defaults to a new directory under the shared checkpoint directory.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1 or step_tokens < ranks * tiers[-1]:
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the largest for each rank"
        )
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    indexed_docs = index_duplicates(docs, pool_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, rows in groupby(
            encode_rows(batches, vocabulary, end_id, "pool", "doc_id"), itemgetter(0)
        ):
            sequence_ids, row_ids = count(pool_id << 32), count(pool_id << 32)
            # Only duplicates of a single row, or a very large text, can overflow a pool.
            while buffered_rows := take_rows_by_tokens(rows, 2 * pool_bytes):
                documents = [
                    (doc_id, next(row_ids), token_ids)
                    for _, doc_id, token_ids in buffered_rows
                ]
                windows = plan_windows(
                    [len(token_ids) for *_, token_ids in documents], tiers, max_padding
                )
                sequences = [
                    _build_sequence_row(next(sequence_ids), *window, documents)
                    for window in windows
                ]
                yield pa.record_batch(list(zip(*sequences)), _SEQUENCE_SCHEMA)

    packed_df = (
        indexed_docs.rows.select(
            "doc_id",
            "text",
            xxhash64(lit(seed), "doc_id", "text", "copy").alias("draw"),
        )
        .withColumn("pool", pmod("draw", lit(indexed_docs.bytes // pool_bytes + 1)))
        .repartition(encoding_tasks(spark, indexed_docs.bytes), "pool")
        .sortWithinPartitions("pool", "draw", "doc_id")
        .mapInArrow(
            with_memory_release(pack_partition), from_arrow_schema(_SEQUENCE_SCHEMA)
        )
    )
    output_path = output_dir or new_folder(spark, "sequences")
    with small_batch_scope(spark):
        packed_df.write.parquet(output_path, compression="zstd")
    sequences = spark.read.schema(packed_df.schema).parquet(output_path)
    return PackingResult(
        sequences,
        checkpoint_with_stats(
            balance_steps(sequences, step_tokens=step_tokens, ranks=ranks, seed=seed)
        ),
    )


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int], max_padding: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given `lengths`, yielding (tier, pieces) per window. `tiers` must be ascending."""
    max_context = tiers[-1]
    pending_by_tier: list[list[Piece]] = [[] for _ in tiers]
    for doc_index, length in enumerate(lengths):
        tier_index = min(bisect_left(tiers, length), len(tiers) - 1)
        pending_by_tier[tier_index] += (
            Piece(min(max_context, length - start), doc_index, start)
            for start in range(0, length, max_context)
        )
    for pieces in pending_by_tier:
        pieces.sort()
    for tier_index in reversed(range(len(tiers))):
        while pending_by_tier[tier_index]:
            yield tiers[tier_index], _fill_window(
                tiers[tier_index], pending_by_tier[: tier_index + 1], max_padding
            )


def _fill_window(
    free_tokens: int, pending_by_tier: list[list[Piece]], max_padding: int
) -> list[Piece]:
    """Greedily take the longest pieces that fit, largest tier first, then split the shortest to avoid excess padding."""
    window = []
    for pieces in reversed(pending_by_tier):
        while num_fitting := bisect_left(pieces, (free_tokens + 1,)):
            window.append(pieces.pop(num_fitting - 1))
            free_tokens -= window[-1].length
    split_candidates = next(filter(None, pending_by_tier), None)
    if free_tokens > max_padding and split_candidates:
        length, doc_index, start = split_candidates.pop(0)
        window.append(Piece(free_tokens, doc_index, start))
        insort(
            split_candidates,
            Piece(length - free_tokens, doc_index, start + free_tokens),
        )
    return window


def balance_steps(
    sequences: DataFrame, *, step_tokens: int, ranks: int, seed: int = 0
) -> DataFrame:
    """Assign a `step` and `rank` to each `sequence_id`.

    Each step holds `step_tokens` worth of sequences from one tier, adjacent in attention cost order;
    only the last step of a tier can be partial. Sequences are assigned to ranks in snake order. Steps
    are numbered from 0 using a golden-ratio stride, which spreads tiers and costs evenly over the run.
    """
    first_step_by_context, num_steps = {}, 0
    for context, num_sequences in sorted(
        sequences.groupBy("context").count().collect()
    ):
        first_step_by_context[context] = num_steps
        num_steps += math.ceil(num_sequences / (step_tokens // context))
    stride = next(
        n
        for n in count(round(num_steps * _GOLDEN_SECTION))
        if math.gcd(n, num_steps) == 1
    )
    first_step_expr = " + ".join(
        [
            "0L",
            *(
                f"IF(context = {context}, {step}L, 0L)"
                for context, step in first_step_by_context.items()
            ),
        ]
    )
    keyed_sequences = sequences.selectExpr(
        "sequence_id",
        "context",
        "attention_cost",
        f"xxhash64({seed}, sequence_id) AS draw",
    )
    sort_order = [desc("attention_cost"), asc("draw"), asc("sequence_id")]
    sequences_per_step = f"({step_tokens} div context)"
    cycle_position = f"(place % {sequences_per_step} % {2 * ranks})"
    return with_preceding_total(
        keyed_sequences, "place", sort_order, within=["context"]
    ).selectExpr(
        "sequence_id",
        f"({first_step_expr} + place div {sequences_per_step}) * {stride} % {max(num_steps, 1)} AS step",
        f"int(least({cycle_position}, {2 * ranks - 1} - {cycle_position})) AS rank",
    )


def _build_sequence_row(
    sequence_id: int, context: int, window: list[Piece], documents: list[tuple]
) -> tuple:
    pieces, token_slices, offset = [], [], 0
    for length, doc_index, start in window:
        doc_id, row_id, token_ids = documents[doc_index]
        pieces.append((doc_id, row_id, start, length, len(token_ids), offset))
        token_slices.append(token_ids[start : start + length])
        offset += length
    return (
        sequence_id,
        context,
        offset,
        sum(piece.length**2 for piece in window),
        b"".join(token_slices),
        pieces,
    )
