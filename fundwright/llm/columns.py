"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

TEXT = "coalesce(string(text), '')"
TEXT_BYTES = f"binary({TEXT})"

# Distinguishes documents even when ids are duplicated or null, and sorts by id with nulls last.
DOCUMENT_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id AS id, xxhash64(string(text)) AS content)"
)


def estimate_tokens(text: str) -> str:
    """Return SQL for a tokenizer-free token estimate: three per eight characters, plus one per extra UTF-8 byte.

    This approximates a byte-level tokenizer on out-of-vocabulary words, and overestimates for common English.
    """
    return f"least((3L * length({text}) + 10) div 8 - length({text}), 0) + octet_length({text})"


def unpack_struct(
    struct_col: str, names: Sequence[str], *, without: Sequence[str] = ()
) -> list[Column]:
    """Return the fields `names` of `struct_col` as columns, skipping those whose lowercase name is in `without`.

    Operators pack the caller's row into one struct to avoid name collisions with their own columns.
    """
    return [
        col(struct_col)[name].alias(name)
        for name in names
        if name.lower() not in without
    ]
