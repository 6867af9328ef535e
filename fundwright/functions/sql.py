"""Helpers for writing column expressions as Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert `selectExpr`-style SQL strings to Columns for `agg` and `observe`."""
    return [expr(expression) for expression in expressions]


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal. The opening brace is also escaped to prevent `${name}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals, for `IN (...)` or `array(...)`."""
    return ", ".join(map(text, values))


def double(value: float) -> str:
    """Return a DOUBLE literal. Spark would parse a bare `0.3` as a DECIMAL."""
    return f"double('{float(value)!r}')"


def translate(value: str, mapping: Mapping[str, str]) -> str:
    """Look up `value` in a small mapping using a CASE expression; null if there is no match."""
    branches = " ".join(
        f"WHEN {text(key)} THEN {text(mapped_value)}"
        for key, mapped_value in mapping.items()
    )
    return f"CASE {value} {branches} END" if mapping else "string(NULL)"
