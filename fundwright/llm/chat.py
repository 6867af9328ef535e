r"""Format conversations as training windows that fit a token budget.

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Window boundaries are chosen from prefix sums
of the token counts and always fall between turns. Each later window repeats the conversation's system turn
and some recent history. Repeated turns are excluded from the loss, so each response is trained on once.

Text is escaped to prevent control marker injection: `<|` becomes `<\|`, and any run of backslashes already
between the two characters gains one more. `unescape` reverses this. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from fundwright.functions.sql import exprs, text
from fundwright.llm.chains import propagate_chunk_states
from fundwright.llm.columns import TEXT, estimate_tokens
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import checkpoint, checkpoint_with_stats

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Token overhead per turn: two markers, the role and two line breaks.
MARKUP_TOKENS = 5

_IS_PINNED = "place = 0 AND turn.role = 'system'"


def escape(value: str) -> str:
    """Return SQL that escapes anything in the string expression `value` that could start a control marker."""
    return rf"regexp_replace({value}, r'<(\\*)\|', r'<\\$1|')"


def unescape(value: str) -> str:
    """Return SQL that reverses `escape`."""
    return rf"regexp_replace({value}, r'<\\(\\*)\|', r'<$1|')"


def format_windows(
    turns: DataFrame,
    *,
    budget: int = 1024,
    history_turns: int = 2,
    tokens: str | None = None,
    learn_turn_end: bool = False,
    segment_turns: int = 256,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) as one row per window.

    Columns: `conv_id`; `first_turn`, the zero-based position of the window's first new turn; `repeated_turns`,
    the number of leading turns that are repeats; `n_tokens`; `over_budget`; `lost_question`; `text`; and
    `loss_spans`, the `start` and exclusive `end`, in code points, of each new assistant text. With
    `learn_turn_end` a span includes the end marker. `tokens` is a SQL expression for the token count of a
    turn's text, and defaults to an estimate.

    The first turn is treated as the system turn if it has that role. Up to `history_turns` earlier turns are
    repeated, provided they fit alongside the first new one. Turns are never truncated or dropped: an oversized
    turn gets its own window, flagged `over_budget`. A window is flagged `lost_question` if it omits earlier
    turns and trains on a response before any user turn appears.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept as separate turns.
    Other columns are ignored, and empty input produces no windows.

    Texts are shuffled once. A conversation with more than `segment_turns` turns is first numbered using range
    partitioning and split into segments, so that no single task collects all of it. Splits fall only on window
    boundaries, so `segment_turns` affects only the `segment` column, which is zero-based and null for
    unsplit conversations. The output stays partitioned by `conv_id` and `segment`, so grouping by both
    needs no second shuffle.
    """
    if budget < 1 or not 0 <= history_turns < segment_turns:
        raise ValueError(
            "The budget must be positive, and the history shorter than a segment"
        )
    turns_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        f"""struct(turn IS NULL AS unnumbered, turn, coalesce(string(role), '') AS role, {TEXT} AS text,
            greatest(bigint({tokens or estimate_tokens(escape(TEXT))}), 0L) + {MARKUP_TOKENS} AS tokens) AS turn""",
    )
    segments = (
        _assign_segments(turns_df, segment_turns, budget, history_turns)
        .groupBy("conv_id", "segment")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(place, turn))) AS placed",
                "int(count_if(place < start)) AS carried",
                "max(start) AS segment_start",
            )
        )
        .selectExpr(
            "conv_id",
            "segment",
            "segment_start",
            "carried",
            "placed.turn AS turns",
            "int(placed[0].place = 0 AND placed[0].turn.role = 'system') AS pinned",
        )
    )
    return _render_windows(
        _choose_windows(segments, budget, history_turns), budget, learn_turn_end
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding `turns` and `targets`, both unescaped.

    `turns` holds the `role` and `text` of each turn that is not a repeat. `targets` holds the text covered
    by each loss span.
    """
    parts = f"split(text, {text(rf'\Q{TURN_START}\E')})"
    new_parts = f"filter({parts}, (part, n) -> n > repeated_turns)"
    body = f"substring(part, instr(part, '\\n') + 1, length(part) - instr(part, '\\n') - {len(TURN_END)})"
    turn = f"struct(url_decode(substring_index(part, '\\n', 1)) AS role, {unescape(body)} AS text)"
    target = unescape("substring(text, span.start + 1, span.end - span.start)")
    return windows.withColumns(
        {
            "turns": expr(f"transform({new_parts}, part -> {turn})"),
            "targets": expr(f"transform(loss_spans, span -> {target})"),
        }
    )


def _assign_segments(
    turns_df: DataFrame, segment_turns: int, budget: int, history_turns: int
) -> DataFrame:
    """Replicate each turn to every `segment` that needs it, along with that segment's `start` position.

    For short conversations the segment is null, and `place` and `start` are 0.
    """
    unsplit_cols = (
        "conversation.conv_id",
        "turn",
        "0L AS place",
        "0L AS start",
        "bigint(NULL) AS segment",
    )
    long_conversations = checkpoint_with_stats(
        turns_df.groupBy("conversation")
        .agg(*exprs("count(*) AS length"))
        .filter(f"length > {segment_turns}")
    )
    if not long_conversations.rows:
        # Including the constant `segment` in the partition keys would hide the partitioning from later steps.
        return turns_df.selectExpr(*unsplit_cols).repartition("conv_id")

    turns_df = lookup(
        turns_df, long_conversations, ["conversation"], spread_by="turn", how="left"
    )
    distinct_df = (
        turns_df.filter("length IS NOT NULL")
        .groupBy(*turns_df.columns)
        .agg(*exprs("count(*) AS copies"))
    )
    numbered_df = checkpoint(
        with_preceding_total(
            distinct_df,
            "before",
            [asc("turn")],
            weight="copies",
            within=["conversation"],
        )
    )
    indexed_df = numbered_df.selectExpr(
        "*", "explode(sequence(before, before + copies - 1)) AS place"
    )
    # A window has at most `chunk_size` new turns, so every chunk but the last contains the start of a segment.
    chunk_size = max(segment_turns, budget // MARKUP_TOKENS, 2)
    spans_df = _compute_segment_spans(
        indexed_df, chunk_size, budget, history_turns
    ).selectExpr(
        "*",
        f"explode(sequence(greatest(start - {history_turns}, 0) div {chunk_size}, (stop - 1) div {chunk_size})) AS chunk_no",
    )
    chunk_no_sql = f"explode(sequence(place div {chunk_size}, IF({_IS_PINNED}, length - 1, place) div {chunk_size})) AS chunk_no"
    return (
        lookup(
            indexed_df.selectExpr("*", chunk_no_sql),
            checkpoint_with_stats(spans_df),
            ["conversation", "chunk_no"],
            spread_by=None,
        )
        .filter(
            f"IF({_IS_PINNED}, chunk_no = segment, place >= start - {history_turns} AND place < stop)"
        )
        .select("conversation.conv_id", "turn", "place", "start", "segment")
        .unionByName(turns_df.filter("length IS NULL").selectExpr(*unsplit_cols))
    )


def _compute_segment_spans(
    indexed_df: DataFrame, chunk_size: int, budget: int, history_turns: int
) -> DataFrame:
    """Compute each `segment`'s `start` and `stop` from token counts alone.

    A segment starts at the first window of its chunk, and a window's end depends only on its start. Each chunk
    therefore maps every possible start of its first window to the start of the next chunk's first window, and
    these transitions are composed along the chain.
    """
    last_position = (
        f"IF({_IS_PINNED}, length - 1, least(place + {history_turns}, length - 1))"
    )
    sizes_df = (
        indexed_df.selectExpr(
            "*",
            f"explode(sequence(greatest(place div {chunk_size} - 1, 0), {last_position} div {chunk_size})) AS chunk_no",
        )
        .groupBy("conversation", "length", "chunk_no")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(place, turn.tokens))).tokens AS sizes",
                f"int(count_if(place < chunk_no * {chunk_size})) AS carried",
                f"int(count_if({_IS_PINNED})) AS pinned",
            )
        )
    )
    step_sizes = f"array({', '.join(str(1 << bit) for bit in reversed(range(chunk_size.bit_length())))})"
    can_extend = (
        f"last + step < size(sizes) AND {_fits_budget('since', 'last + step', budget)}"
    )
    last_turn = f"aggregate({step_sizes}, greatest(carried + i, pinned), (last, step) -> IF({can_extend}, last + step, last))"
    first_turn = "least(carried + i, size(sizes) - 1)"
    history_starts = f"transform(sequence(0, {chunk_size - 1}), i -> {_history_start(first_turn, budget, history_turns)})"
    next_window_starts = (
        f"transform({history_starts}, (since, i) -> {last_turn} + 1 - carried)"
    )
    next_chunk_starts = f"aggregate({step_sizes}, {next_window_starts}, (hops, _) -> transform(hops, hop -> IF(hop < {chunk_size}, hops[hop], hop)))"
    transitions_df = with_columns_evaluated_once(
        sizes_df, {"sums": _prefix_sums("sizes")}
    ).selectExpr(
        "conversation",
        "length",
        "chunk_no",
        f"transform({next_chunk_starts}, hop -> hop - {chunk_size}) AS outcomes",
    )
    stops_df = propagate_chunk_states(
        transitions_df, +1, 0, ["conversation", "length"]
    ).selectExpr(
        "conversation",
        "chunk_no AS segment",
        f"least((chunk_no + 1) * {chunk_size} + outcome, length) AS stop",
    )
    starts_df = stops_df.selectExpr(
        "conversation", "segment + 1 AS segment", "stop AS start"
    )
    return (
        stops_df.join(starts_df, ["conversation", "segment"], "left")
        .fillna(0, "start")
        .filter("start < stop")
    )


def _fits_budget(first_turn: str, last_turn: str, budget: int) -> str:
    return f"sums[pinned] + sums[{last_turn} + 1] - sums[{first_turn}] <= {budget}"


def _history_start(first_turn: str, budget: int, history_turns: int) -> str:
    """Return SQL for the earliest history turn of the window starting at `first_turn`, or that turn if it has none."""
    candidates = f"sequence(greatest({first_turn} - {history_turns}, 0), {first_turn})"
    within_budget = f"filter({candidates}, early -> early = {first_turn} OR {_fits_budget('early', first_turn, budget)})"
    return f"greatest(pinned, array_min({within_budget}))"


def _prefix_sums(values: str) -> str:
    """Return SQL for an array whose element `n` is the sum of the first `n` elements of `values`."""
    return f"aggregate({values}, array(0L), (sums, value) -> array_append(sums, element_at(sums, -1) + value))"


def _choose_windows(segments: DataFrame, budget: int, history_turns: int) -> DataFrame:
    """Greedily fill each window with as many turns as fit. `pinned` is 1 if every window includes the first turn."""
    in_current_window = f"n <= greatest(carried, pinned) OR {_fits_budget('reach[element_at(opened, -1)]', 'n', budget)}"
    window_starts = f"aggregate(places, array(carried), (opened, n) -> IF({in_current_window}, opened, array_append(opened, n)))"
    window_stop = "coalesce(get(openers, k + 1), size(turns))"
    return (
        segments.selectExpr(
            "*",
            f"{_prefix_sums('turns.tokens')} AS sums",
            "sequence(0, size(turns) - 1) AS places",
        )
        .selectExpr(
            "*",
            f"transform(places, n -> {_history_start('n', budget, history_turns)}) AS reach",
        )
        .selectExpr("*", f"{window_starts} AS openers")
        .selectExpr(
            "conv_id",
            "segment",
            f"""inline(transform(openers, (n, k) -> struct(
                segment_start + n - carried AS first_turn,
                pinned + n - reach[n] AS repeated_turns,
                concat(slice(turns, 1, pinned), slice(turns, reach[n] + 1, {window_stop} - reach[n])) AS turns)))""",
        )
    )


def _render_windows(windows: DataFrame, budget: int, learn_turn_end: bool) -> DataFrame:
    header = f"concat({text(TURN_START)}, url_encode(turn.role), '\\n')"
    lengths = f"transform(parts, part -> length(part.head) + length(part.body) + {len(TURN_END)})"
    targets = "filter(sequence(repeated_turns, size(turns) - 1), n -> turns[n].role = 'assistant')"
    has_user_prompt = "array_contains(slice(turns.role, 1, get(targets, 0)), 'user')"
    masked_suffix_length = len("\n" if learn_turn_end else TURN_END)
    return (
        windows.selectExpr(
            "*",
            f"transform(turns, turn -> struct({header} AS head, {escape('turn.text')} AS body)) AS parts",
            "aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens",
            f"{targets} AS targets",
        )
        .selectExpr("*", f"{_prefix_sums(lengths)} AS starts")
        .selectExpr(
            "conv_id",
            "first_turn",
            "segment",
            "repeated_turns",
            "n_tokens",
            f"n_tokens > {budget} AS over_budget",
            f"first_turn > repeated_turns AND {has_user_prompt} IS FALSE AS lost_question",
            f"array_join(transform(parts, part -> concat(part.head, part.body, {text(TURN_END)})), '') AS text",
            f"""transform(targets, n -> named_struct(
                'start', starts[n] + length(parts[n].head), 'end', starts[n + 1] - {masked_suffix_length})) AS loss_spans""",
        )
    )
