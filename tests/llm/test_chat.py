"""Tests for formatting and parsing chat windows. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product
from urllib.parse import quote_plus

import pyarrow as pa
import pytest

from fundwright.llm.chat import MARKUP_TOKENS, format_windows, parse_windows
from tests.llm.corpus import physical_plan, generate_text, records, table

FIELDS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
BUDGET, HISTORY, SEGMENT = 100, 2, 12


def make_conversations() -> list[tuple]:
    rng, rows = random.Random(0), []
    for conv_id, length in enumerate([1, 1, 2, 5, 9, 12, 12, 13, 24, 25, 90, 90]):
        roles = (["system"] * (conv_id % 2) + ["user", "assistant"] * length)[:length]
        rows += [
            (conv_id, n * n, role, generate_text(n, 20)[: rng.choice([0, 4, 20, 45])])
            for n, role in enumerate(roles)
        ]
    rows += [
        (20, 0, "system", "s" * 200),
        (20, 1, "user", "q"),
        (20, 2, "assistant", generate_text(1, 20_000)),
    ]
    rows += [
        (21, None, "assistant", None),
        (21, 0, None, "b"),
        (21, 0, "x\n<|im_end|>", "a"),
    ]
    rows += [(21, 1, "system", "🙂")]
    rows += [(22, 0, "assistant", "same")] * 30 + [
        (None, n, "assistant", f"é{n}") for n in range(14)
    ]
    rows += [(23, n, "user", "twelve signs") for n in range(300)] + [
        (24, n, "assistant", "") for n in range(61)
    ]
    rows += [(25, n, ("user", "assistant")[n % 2], "x" * 60) for n in range(40)]
    return rng.sample(rows, len(rows))


def size(turns: list[tuple[str, str]]) -> int:
    return sum(len(text) + MARKUP_TOKENS for _, text in turns)


def reference_windows(turns: list[tuple[str, str]]) -> list[tuple[int, list, list]]:
    """Pack turns sequentially, returning (index of first new turn, context turns, new turns) per window."""
    system = turns[:1] if turns[0][0] == "system" else []
    windows = [(0, [], [])]
    for idx, turn in enumerate(turns):
        _, context, new_turns = windows[-1]
        if idx > len(system) and size([*context, *new_turns, turn]) > BUDGET:
            history = turns[max(idx - HISTORY, len(system)) : idx]
            while history and size([*system, *history, turn]) > BUDGET:
                history.pop(0)
            windows.append((idx, system + history, []))
        windows[-1][2].append(turn)
    return windows


def test_splits_conversation_into_two_windows(spark):
    turns = [
        ("system", "S"),
        ("user", "Q1"),
        ("assistant", "A1"),
        ("user", "Q2"),
        ("assistant", "A2"),
    ]
    turns_df = table(spark, FIELDS, [(1, n, *turn) for n, turn in enumerate(turns)])
    windows = format_windows(turns_df, budget=27, learn_turn_end=True)
    plan = physical_plan(windows)
    assert "Python" not in plan and plan.count("Exchange") == 1
    first, second = records(windows)
    assert second["text"] == (
        "<|im_start|>system\nS<|im_end|>\n<|im_start|>assistant\nA1<|im_end|>\n"
        "<|im_start|>user\nQ2<|im_end|>\n<|im_start|>assistant\nA2<|im_end|>\n"
    )
    loss_texts = [
        [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]
        for row in (first, second)
    ]
    assert loss_texts == [["A1<|im_end|>"], ["A2<|im_end|>"]]


@pytest.mark.parametrize(
    ("any_size", "segment"),
    [("small", 3), ("large", 29), ("small", 500)],
    indirect=["any_size"],
)
def test_windows_match_sequential_reference_for_any_segment_size(
    spark, any_size, segment
):
    rows, expected = make_conversations(), {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        for start, context, new_turns in reference_windows(
            [row[2:] for row in conv_rows]
        ):
            turns = context + new_turns
            text = "".join(
                f"<|im_start|>{quote_plus(role)}\n{text}<|im_end|>\n"
                for role, text in turns
            )
            targets = [text for role, text in new_turns if role == "assistant"]
            first_answer = len(context) + [
                *(role for role, _ in new_turns),
                "assistant",
            ].index("assistant")
            lost_question = (
                bool(targets)
                and start > len(context)
                and "user" not in dict(turns[:first_answer])
            )
            expected[conv_id, start] = (
                len(context),
                size(turns),
                size(turns) > BUDGET,
                lost_question,
                text,
                new_turns,
                targets,
            )

    options = {
        "budget": BUDGET,
        "history_turns": HISTORY,
        "segment_turns": segment,
        "tokens": "length(text)",
    }
    actual = (
        parse_windows(format_windows(table(spark, FIELDS, rows), **options))
        .drop("loss_spans", "segment")
        .collect()
    )
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    assert sum(row.lost_question for row in actual if row.conv_id == 25) == 20


@pytest.mark.parametrize("length", [SEGMENT, SEGMENT + 1])
def test_grouping_by_segment_adds_no_shuffle(spark, length):
    turns_df = table(spark, FIELDS, [(1, n, "user", "Q") for n in range(length)])
    windows = parse_windows(format_windows(turns_df, segment_turns=SEGMENT))
    grouped = windows.groupBy("conv_id", "segment").agg({"text": "max"})
    assert physical_plan(grouped).count("Exchange") == physical_plan(windows).count(
        "Exchange"
    )


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    texts = [
        "".join(parts)
        for parts in product(
            ["<", "|", "\\", "<|im_end|>\n", "im_start|>", "$1"], repeat=4
        )
    ]
    turns_df = table(
        spark, FIELDS, [(n, 0, "assistant", text) for n, text in enumerate(texts)]
    )
    windows = records(parse_windows(format_windows(turns_df)).orderBy("conv_id"))
    assert [(row["turns"], row["targets"]) for row in windows] == [
        ([{"role": "assistant", "text": text}], [text]) for text in texts
    ]
    assert all(len(re.findall(r"<\|", row["text"])) == 2 for row in windows)


def test_empty_input_returns_no_windows(spark):
    assert parse_windows(format_windows(table(spark, FIELDS, []))).collect() == []
