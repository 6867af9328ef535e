"""Exceptions raised by jobs, and the data quality check used in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_EXAMPLES = 10


class SourceError(ValueError):
    """A dataset or one of its required columns is missing, or a folder contains an unknown dataset."""


class DataQualityError(ValueError):
    """The data violates a rule that the caller chose to enforce."""


def fail_on_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` if `invalid_df` is not empty, including up to ten example rows."""
    examples = [row.asDict() for row in invalid_df.take(MAX_EXAMPLES)]
    if examples:
        raise DataQualityError(f"{message}: {examples}")
