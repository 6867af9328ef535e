"""Per-task Viterbi steps that find the minimum-cost edits to make roles alternate in a chunk of turns.

A conversation is in one of four states: at its start, or after a system, user or assistant turn. A cost
vector holds the minimum cost of the remaining conversation from each state. Adding a constant to a
vector does not change any decision, so vectors are normalized and identified by an integer ID. Only a few
dozen distinct vectors occur, so every step reduces to a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Each turn is encoded as one byte: its role's index in `ROLE_INITIALS`, combined with these bit flags.
ROLE_INITIALS = "suax"
TRUNCATED, UNUSABLE, LAST = 4, 8, 16
_SYMBOLS = range(32)

# The ID of the end-of-conversation cost vector, and the code point that encodes the first edit script.
ENDED = 0
FIRST_CODE = ord("0")

# For each state, the expected next role and the resulting state.
_EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
_MISSING_AT_END = "", "ua", "a", ""

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Small integer edit costs. Keeping a turn is free; `truncated` is a penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something, got {self}")


class Trellis:
    """Precomputed backward and forward Viterbi steps for the given `costs`.

    `scripts` lists the possible edit scripts for a turn: `K` keeps it, `D` deletes a usable turn, `X` deletes
    an unusable one, `U` and `A` reassign it to the user or the assistant, and `u` and `a` insert an empty
    user or assistant turn before or after it.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self.vectors: list[CostVector] = [
            tuple(costs.insert * len(missing) for missing in _MISSING_AT_END)
        ]
        self.scripts: list[str] = []
        self._earlier: list[list[int]] = []
        self._moves: list[list[list[tuple[str, int]]]] = []
        while len(self._earlier) < len(self.vectors):
            next_vectors = [
                self.vectors[ENDED if symbol & LAST else len(self._earlier)]
                for symbol in _SYMBOLS
            ]
            self._earlier.append(
                [
                    _get_or_add_index(self.vectors, self._before(*step))
                    for step in enumerate(next_vectors)
                ]
            )
            self._moves.append(
                [
                    [self._move(state, *step) for state in STATES]
                    for step in enumerate(next_vectors)
                ]
            )

    def _options(
        self, state: int, symbol: int, next_vector: CostVector
    ) -> Iterator[tuple[int, str, str, int]]:
        """Yield each candidate edit of a turn as (remaining cost, audit string, edit script, next state)."""
        costs = self._costs
        role = ROLE_INITIALS[symbol % 4]
        inserted_roles = ""
        penalty = costs.truncated if symbol & TRUNCATED else 0
        for num_inserts in range(3):
            expected_role, expected_state = _EXPECTED_TRANSITIONS[state]
            edits = [(costs.delete, "D", "X" if symbol & UNUSABLE else "D", state)]
            if not symbol & UNUSABLE:
                edits.append(
                    (costs.rerole + penalty, "R", expected_role.upper(), expected_state)
                )
                if role == expected_role or (role, state) == ("s", START):
                    edits.append(
                        (
                            penalty,
                            "K",
                            "K",
                            expected_state if role == expected_role else AFTER_SYSTEM,
                        )
                    )
            for cost, audit, script, next_state in edits:
                yield num_inserts * costs.insert + cost + next_vector[
                    next_state
                ], "I" * num_inserts + audit, inserted_roles + script, next_state
            state = expected_state
            inserted_roles = inserted_roles + expected_role

    def _before(self, symbol: int, next_vector: CostVector) -> CostVector:
        min_costs = [
            min(self._options(state, symbol, next_vector))[0] for state in STATES
        ]
        return tuple(cost - min(min_costs) for cost in min_costs)

    def _move(
        self, state: int, symbol: int, next_vector: CostVector
    ) -> tuple[str, int]:
        _, _, script, next_state = min(self._options(state, symbol, next_vector))
        if symbol & LAST:
            script = script + _MISSING_AT_END[next_state]
            next_state = START
        return chr(FIRST_CODE + _get_or_add_index(self.scripts, script)), next_state

    def backward(
        self,
        symbols: bytes,
        next_vector_id: int,
        cached_ids: Sequence[int] | None = None,
    ) -> list[int]:
        """Return the cost vector ID before each turn, followed by `next_vector_id`.

        If `cached_ids` from a pass with a different final vector are given, stop as soon as the two passes
        converge, since all earlier vectors can then differ only by the same constant.
        """
        vector_ids = [
            *(cached_ids[:-1] if cached_ids else [None] * len(symbols)),
            next_vector_id,
        ]
        for i in reversed(range(len(symbols))):
            next_vector_id = self._earlier[next_vector_id][symbols[i]]
            if next_vector_id == vector_ids[i]:
                break
            vector_ids[i] = next_vector_id
        return vector_ids

    def first_vectors(self, symbols: bytes) -> list[int]:
        """Return the vector ID before the first turn, for each possible vector after the last turn."""
        cached_ids = self.backward(symbols, ENDED)
        return [
            self.backward(symbols, next_vector_id, cached_ids)[0]
            for next_vector_id in range(len(self.vectors))
        ]

    def trace(
        self, symbols: bytes, vector_ids: Sequence[int], state: int
    ) -> tuple[str, int]:
        """Return each turn's script code on the minimum-cost path, and the final state. The smallest audit string breaks ties."""
        codes = []
        for symbol, next_vector_id in zip(symbols, vector_ids[1:]):
            code, state = self._moves[next_vector_id][symbol][state]
            codes.append(code)
        return "".join(codes), state

    def last_states(self, symbols: bytes, vector_ids: Sequence[int]) -> list[int]:
        """Return the state after the last turn, for each possible initial state of the chunk."""
        return [self.trace(symbols, vector_ids, state)[1] for state in STATES]


def _get_or_add_index[Item](items: list[Item], item: Item) -> int:
    if item not in items:
        items.append(item)
    return items.index(item)
