"""Repair conversations with minimum-cost edits, so that user and assistant alternate after an optional system turn.

All turns are sorted into one chain and split into equal-length chunks, so a very long conversation is spread
over as many tasks as the same number of turns in short ones. The Viterbi recurrence runs on all chunks in
parallel using rank convergence (Maleki, Musuvathi and Mytkowicz, 2014): each chunk starts from a guessed cost
vector, and fix-up passes recompute it from its neighbour's vector until the old and new vectors differ only by
a constant. The combined backward costs then determine the first of the minimum-cost edits at each turn. These
passes read one byte per turn instead of its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc, expr, lit, monotonically_increasing_id

from fundwright.functions.sql import exprs, string_literals
from fundwright.llm.batches import small_batch_scope
from fundwright.llm.chains import propagate_chunk_states
from fundwright.llm.columns import TEXT
from fundwright.llm.trellis import (
    ENDED,
    FIRST_CODE,
    ROLE_INITIALS,
    LAST,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    Trellis,
)
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import with_row_number
from fundwright.runtime import (
    checkpoint,
    checkpoint_with_stats,
    new_folder,
    parallelism,
)
from fundwright.sources.parquet_files import write_table

FAULT_TYPES = "blank", "duplicate", "truncated"

_LAST_NON_SPACE_BYTE = (
    r"substring(binary(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)), -1, 1)"
)
_TEXT_FAULT = f"""CASE WHEN length({_LAST_NON_SPACE_BYTE}) = 0 THEN 'blank'
    WHEN {_LAST_NON_SPACE_BYTE} NOT IN (binary('.'), binary('!'), binary('?')) THEN 'truncated' END"""
_ROLE_INDEX_TEMPLATE = f"pmod(array_position(array({string_literals(ROLE_INITIALS)}), left({{}}, 1)) - 1, {len(ROLE_INITIALS)})"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    chunk_turns: int = 256,
    fix_up_passes: int = 4,
) -> DataFrame:
    """Find the minimum-cost edits that give each conversation in `turns` a valid role sequence.

    `turns` has `conv_id`, `turn`, `role` and `text`. Roles are identified by their first letter, and the
    sequence must match `(s?(ua)+)?`. An edit is `K` (keep), `R` (reassign the turn to the user or assistant),
    `D` (delete) or `I` (insert an empty turn). Ties between equal-cost edit sequences are broken
    lexicographically. A turn's `fault` is the first that applies: `blank`, `duplicate` (the same role and
    text appear earlier in the conversation) or `truncated` (its last non-whitespace character is not one
    of `.!?`). Blank and duplicate turns are always deleted.

    Returns one row per `conv_id` and `part`; order by `part` to get the `edits` in sequence. Each edit has its
    `edit` letter, the resulting `role` and `text`, its `cost`, and the original `turn`, `old_role` and `fault`.
    A part holds up to `chunk_turns` turns; if `whole` is true, it is guaranteed to be the conversation's only
    part. Neither `chunk_turns` nor `fix_up_passes` affects the edits.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by role and text.
    Rows with a null `conv_id` form one conversation. Repeated rows count as duplicates, text length is
    unlimited, empty input produces empty output, and other columns are ignored.
    """
    if chunk_turns < 1:
        raise ValueError(f"A chunk needs at least one turn, got {chunk_turns}")
    trellis = Trellis(costs)
    parts = _sort_into_parts(turns, chunk_turns)
    chunks = _with_backward_costs(_build_chunks(parts), trellis, fix_up_passes)
    transitions_df = chunks.select(
        "chunk_no",
        _apply_chunk_udf(trellis.last_states, "symbols", "vectors").alias("outcomes"),
    )
    chunks_with_state = _with_incoming_state(
        chunks, propagate_chunk_states(transitions_df, +1, START), +1, START
    )
    plan_col = _apply_chunk_udf(
        lambda *args: trellis.trace(*args)[0],
        "symbols",
        "vectors",
        "handed",
        kind="string",
    )
    parts_with_plan = lookup(
        parts,
        checkpoint_with_stats(
            chunks_with_state.select("chunk", plan_col.alias("plan"))
        ),
        ["chunk"],
        spread_by=None,
    )
    return _apply_edits(parts_with_plan, trellis.scripts, costs)


def select_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the turns left after `repair_conversations`: `conv_id`, `role`, `text`, and sort keys `part` and `step`."""
    edits_df = repairs.selectExpr(
        "conv_id", "part", "posexplode(edits) AS (step, made)"
    )
    return edits_df.filter("made.edit <> 'D'").select(
        "conv_id", "part", "step", "made.role", "made.text"
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Summarize the faults found and the edits made by `repair_conversations` for each conversation.

    `gaps` counts the missing turn numbers between the minimum and maximum, each `FAULT_TYPES` column counts the
    turns with that fault, and `illegal` counts invalid role transitions. `audit` has one letter per edit.
    """
    original_turns = "filter(edits, made -> made.edit <> 'I')"
    role_initial = f"substr('{ROLE_INITIALS}', {_ROLE_INDEX_TEMPLATE.format('made.old_role')} + 1, 1)"
    derived_cols = {
        "roles": f"array_join(transform({original_turns}, made -> {role_initial}), '')",
        "numbers": "array_distinct(array_compact(edits.turn))",
    }
    part_stats_df = with_columns_evaluated_once(repairs, derived_cols).selectExpr(
        "conv_id",
        *(
            f"size(filter(edits, made -> made.fault <=> '{fault}')) AS {fault}"
            for fault in FAULT_TYPES
        ),
        "regexp_count(roles, '(?=..)(?!su|ua|au).') AS illegal",
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "size(numbers) AS numbered",
        """struct(part, array_min(numbers) AS low, array_max(numbers) AS high, left(roles, 1) AS opener,
                  right(roles, 1) AS closer, array_join(edits.edit, '') AS audit) AS outline""",
    )

    def count_part_boundaries(condition: str) -> str:
        return f"size(filter(parts, (later, i) -> IF(i = 0, false, {condition})))"

    sum_exprs = (f"sum({name}) AS {name}" for name in part_stats_df.columns[1:-1])
    turn_range = "try_subtract(array_max(parts.high), array_min(parts.low))"
    return (
        part_stats_df.groupBy("conv_id")
        .agg(*exprs(*sum_exprs, "sort_array(collect_list(outline)) AS parts"))
        .selectExpr(
            "conv_id",
            f"coalesce({turn_range} - numbered + {count_part_boundaries('parts[i - 1].high = later.low')} + 1, 0) AS gaps",
            *FAULT_TYPES,
            "illegal + "
            + count_part_boundaries(
                "concat(parts[i - 1].closer, later.opener) NOT IN ('su', 'ua', 'au')"
            )
            + " AS illegal",
            "cost",
            "array_join(parts.audit, '') AS audit",
        )
    )


def _sort_into_parts(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Sort the turns and write one row per `chunk` and conversation, with its `turns` and chunk offset (`first`)."""
    spark = turns.sparkSession
    turns_df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        f"{TEXT} AS text",
    )
    # The `copy` salt lets duplicate rows go to different tasks. Sorting first keeps it deterministic across retries.
    salted_df = turns_df.sortWithinPartitions(*turns_df.columns).withColumn(
        "copy", monotonically_increasing_id()
    )
    sorted_df = (
        salted_df.repartitionByRange(parallelism(spark), *salted_df.columns)
        .sortWithinPartitions(*turns_df.columns)
        .selectExpr(
            "conv_id", f"struct(turn, role, text, {_TEXT_FAULT} AS fault) AS said"
        )
    )

    def split_into_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_chunk_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            conv_indices = (
                batch["conv_id"]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            chunk_offsets = np.append(np.arange(0, len(batch), chunk_turns), len(batch))
            part_offsets = np.union1d(
                chunk_offsets, np.flatnonzero(np.diff(conv_indices)) + 1
            )
            is_inside_chunk = ~np.isin(part_offsets, chunk_offsets)
            yield pa.record_batch(
                {
                    "chunk": next_chunk_id + part_offsets[:-1] // chunk_turns,
                    "first": part_offsets[:-1] % chunk_turns,
                    "whole": is_inside_chunk[:-1] & is_inside_chunk[1:],
                    "conv_id": batch["conv_id"].take(part_offsets[:-1]),
                    "turns": pa.ListArray.from_arrays(part_offsets, batch["said"]),
                }
            )
            next_chunk_id += len(chunk_offsets) - 1

    key_type, turn_type = (dtype for _, dtype in sorted_df.dtypes)
    parts = sorted_df.mapInArrow(
        split_into_parts,
        f"chunk BIGINT, first BIGINT, whole BOOLEAN, conv_id {key_type}, turns ARRAY<{turn_type}>",
    )
    with small_batch_scope(spark):
        return write_table(parts, new_folder(spark, "repair"), "parts")


def _build_chunks(parts: DataFrame) -> DataFrame:
    """Return one row per `chunk`, with its position in the chain (`chunk_no`) and the `symbols` encoding its turns.

    Only the first occurrence of a duplicated turn in a conversation is usable. Deduplication aggregates on
    a text hash, so any number of copies are combined map-side before the shuffle.
    """
    symbol_sql = f"{_ROLE_INDEX_TEMPLATE.format('said.role')} + IF(said.fault <=> 'truncated', {TRUNCATED}, 0)"
    usable_df = (
        parts.selectExpr("conv_id", "chunk", "first", "posexplode(turns) AS (n, said)")
        .filter("NOT said.fault <=> 'blank'")
        .groupBy("conv_id", "said.role", expr("unhex(sha2(said.text, 256))"))
        .agg(
            *exprs(
                f"min(struct(chunk, first + n AS place, {symbol_sql} AS symbol)) AS earliest"
            )
        )
        .groupBy("earliest.chunk")
        .agg(*exprs("collect_list(array(earliest.place, earliest.symbol)) AS usable"))
    )
    boundaries_df = parts.groupBy("chunk").agg(
        *exprs(
            "struct(min_by(conv_id, first) AS id) AS opener",
            "struct(max_by(conv_id, first) AS id) AS closer",
            "sort_array(collect_list(first + size(turns.turn))) AS ends",
        )
    )
    checkpointed = checkpoint_with_stats(boundaries_df.join(usable_df, "chunk", "left"))
    numbered_df = checkpoint(
        with_row_number(
            checkpointed.frame, "chunk_no", [asc("chunk")], rows=checkpointed.rows
        )
    )
    next_chunk_df = numbered_df.selectExpr("chunk_no - 1 AS chunk_no", "opener AS next")
    symbols_col = _apply_chunk_udf(
        _encode_symbols, "ends", "usable", expr("closer <=> next"), kind="binary"
    )
    joined_df = numbered_df.join(next_chunk_df, "chunk_no", "left").repartition(
        "chunk_no"
    )
    return joined_df.select("chunk", "chunk_no", symbols_col.alias("symbols"))


def _encode_symbols(
    ends: list[int], usable: list[list[int]] | None, continued: bool
) -> bytes:
    symbols = bytearray([UNUSABLE]) * ends[-1]
    for position, symbol in usable or ():
        symbols[position] = symbol
    for end in ends[:-1] if continued else ends:
        symbols[end - 1] |= LAST
    return bytes(symbols)


def _with_backward_costs(
    chunks: DataFrame, trellis: Trellis, fix_up_passes: int
) -> DataFrame:
    """Add the exact backward cost `vectors`, starting from the guess that each chunk ends its conversation.

    Vectors converge within a few well-formed turns, so one fix-up pass is usually enough. A long single-role
    run never converges and would need one pass per chunk. After `fix_up_passes`, the fallback is to compute
    each chunk's output for every possible incoming vector and compose these transitions along the chain.
    """

    def recompute_vectors(chunks_with_state: DataFrame) -> DataFrame:
        vectors_col = _apply_chunk_udf(trellis.backward, "symbols", "handed", "vectors")
        return chunks_with_state.select(
            *chunks.columns, expr("vectors[0] AS was"), vectors_col.alias("vectors")
        )

    current_df = checkpoint(
        chunks.withColumn(
            "vectors", _apply_chunk_udf(trellis.backward, "symbols", lit(ENDED))
        )
    )
    for _ in range(fix_up_passes):
        first_vectors_df = current_df.selectExpr("chunk_no", "vectors[0] AS outcome")
        updated = checkpoint_with_stats(
            recompute_vectors(
                _with_incoming_state(current_df, first_vectors_df, -1, ENDED)
            ),
            "count_if(vectors[0] <> was) AS changed",
        )
        current_df = updated.frame.drop("was")
        if not updated.figures["changed"]:
            return current_df
    transitions_df = current_df.select(
        "chunk_no", _apply_chunk_udf(trellis.first_vectors, "symbols").alias("outcomes")
    )
    return checkpoint(
        recompute_vectors(
            _with_incoming_state(
                current_df, propagate_chunk_states(transitions_df, -1, ENDED), -1, ENDED
            )
        ).drop("was")
    )


def _with_incoming_state(
    chunks: DataFrame, outcomes: DataFrame, direction: int, initial: int
) -> DataFrame:
    """Join each chunk's `outcome` to its neighbour in `direction` as `handed`, using `initial` at the chain's start."""
    shifted_df = outcomes.selectExpr(
        f"chunk_no + {direction} AS chunk_no", "outcome AS handed"
    )
    return chunks.join(shifted_df, "chunk_no", "left").fillna(initial, "handed")


def _apply_chunk_udf(
    func: Callable, *columns: str | Column, kind: str = "array<int>"
) -> Column:
    arrow_type = {
        "array<int>": pa.list_(pa.int32()),
        "binary": pa.binary(),
        "string": pa.string(),
    }[kind]

    @arrow_udf(kind)
    def run(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *((value.as_py() for value in array) for array in arrays)),
            arrow_type,
        )

    return run(*columns)


def _apply_edits(
    parts_with_plan: DataFrame, scripts: list[str], costs: EditCosts
) -> DataFrame:
    """Build each part's `edits` from its slice of the chunk's `plan`."""
    truncation_penalty = f"IF(said.fault <=> 'truncated', {costs.truncated}, 0)"

    def build_edit_struct(
        edit: str, role: str, cost: str | int, fault: str = "said.fault"
    ) -> str:
        text = "said.text"
        turn = "said.turn"
        old_role = "said.role"
        if edit == "I":
            text = "''"
            turn = "bigint(NULL)"
            old_role = "string(NULL)"
            fault = "string(NULL)"
        return f"""named_struct('edit', '{edit}', 'role', {role}, 'text', {text}, 'cost', {cost},
                                'turn', {turn}, 'old_role', {old_role}, 'fault', {fault})"""

    edit_structs = {
        "K": build_edit_struct("K", "said.role", truncation_penalty),
        "D": build_edit_struct("D", "said.role", costs.delete),
        "X": build_edit_struct(
            "D",
            "said.role",
            costs.delete,
            "IF(said.fault <=> 'blank', 'blank', 'duplicate')",
        ),
    }
    for role in ("user", "assistant"):
        edit_structs[role[0]] = build_edit_struct("I", f"'{role}'", costs.insert)
        edit_structs[role[0].upper()] = build_edit_struct(
            "R", f"'{role}'", f"{costs.rerole} + {truncation_penalty}"
        )
    step_sql = (
        "CASE step "
        + " ".join(
            f"WHEN '{letter}' THEN {edit}" for letter, edit in edit_structs.items()
        )
        + " END"
    )
    script_sql = f"array({', '.join(f'array({string_literals(script)})' for script in scripts)})[ascii(code) - {FIRST_CODE}]"
    codes_sql = "split(substr(plan, first + 1, size(turns)), '')"
    edits_sql = f"flatten(zip_with(turns, {codes_sql}, (said, code) -> transform({script_sql}, step -> {step_sql})))"
    return with_columns_evaluated_once(
        parts_with_plan, {"edits": edits_sql}
    ).selectExpr("conv_id", "chunk AS part", "whole", "edits")
