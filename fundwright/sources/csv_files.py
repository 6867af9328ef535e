"""Read CSV with a header row losslessly, preserving whitespace, quotes, line breaks and null versus ''.

A table is either a single file or a directory of part files, named like `02_nav_history.csv`. Files may also
have a `.gz` or `.bz2` extension.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc
from pyspark.sql.types import StructType

from fundwright.errors import SourceError
from fundwright.functions.sql import exprs, quote_identifier
from fundwright.operators.joins import lookup
from fundwright.operators.ranking import with_preceding_total
from fundwright.runtime import checkpoint, checkpoint_with_stats
from fundwright.sources import csv_records
from fundwright.sources.csv_cells import parse_csv_records
from fundwright.sources.csv_export import DIALECT
from fundwright.sources.csv_records import ControlTotals, RowsWithTotals, Header
from fundwright.sources.exports import current_tables
from fundwright.sources.filesystem import COMPRESSED_EXTENSIONS
from fundwright.sources.schemas import EXTRACTS, FILE_ORDER, MALFORMED, Dataset

# Use a null sentinel that never occurs in text, so only unquoted empty fields are null and "" stays an empty string.
_READ_OPTIONS = {**DIALECT, "nullValue": chr(0xFFFF), "multiLine": True}


@dataclass(frozen=True)
class CsvTextTable(RowsWithTotals):
    """A CSV table read as strings. `sample(n)` returns up to `n` rows without parsing the remaining records."""

    sample: Callable[[int], DataFrame]


def numbered_file_name(dataset_name: str) -> str:
    """Return the file name, with its numeric prefix, for one of the ten extracts."""
    return f"{list(EXTRACTS).index(dataset_name) + 1:02d}_{dataset_name}.csv"


def find_csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the paths of the CSV tables directly in `folder`, keyed by file stem without its numeric prefix."""
    tables: dict[str, str] = {}
    for file_name, path in current_tables(spark, folder).items():
        uncompressed_name = (
            file_name.rpartition(".")[0]
            if file_name.endswith(COMPRESSED_EXTENSIONS)
            else file_name
        )
        match = re.fullmatch(r"(?:\d+[_-]*)?(.+)\.csv", uncompressed_name.lower())
        if not match:
            continue
        if match[1] in tables:
            raise SourceError(f"{folder} holds more than one file for {match[1]}")
        tables[match[1]] = path
    return tables


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read an exported table with the given `schema`. Each file is read by a single task, as it was written."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, **options).csv(path)


def read_csv_text(
    spark: SparkSession,
    path: str,
    header: Header,
    *,
    numbered: bool = False,
    same_headers: bool = False,
    empty_is_null: bool = False,
) -> CsvTextTable:
    """Read a raw CSV table with all columns as strings, adding `ingest_seq` if `numbered` is set.

    Empty or duplicate column names are suffixed with their position. Records with invalid quoting, invalid encoding
    or the wrong field count keep their raw text in the `MALFORMED` column. See `csv_records` for the grammar.
    """
    if not header.names:
        empty_df = spark.range(0).selectExpr(f"string(NULL) AS {MALFORMED}")
        return CsvTextTable(empty_df, ControlTotals(), empty_df.limit)
    lowercase_names = [name.lower() for name in header.names]

    def alias_column(index: int, name: str) -> str:
        unique_name = (
            name
            if name and lowercase_names.index(name.lower()) == index
            else f"{name}#{index}"
        )
        return f"cell_{index} AS {quote_identifier(unique_name)}"

    def parse_records(records_df: DataFrame) -> DataFrame:
        return parse_csv_records(
            records_df, len(lowercase_names), empty_is_null=empty_is_null
        ).selectExpr(
            *(alias_column(index, name) for index, name in enumerate(header.names)),
            f"malformed AS {MALFORMED}",
            *([FILE_ORDER] if numbered else []),
        )

    raw_records = csv_records.read_records(
        spark, path, header, ordered=numbered, same_headers=same_headers
    )
    records_df = (
        _with_ingest_seq(checkpoint(raw_records.rows)) if numbered else raw_records.rows
    )
    return CsvTextTable(
        parse_records(records_df),
        raw_records.census,
        lambda num_rows: parse_records(records_df.limit(num_rows)),
    )


def read_raw_csv(
    spark: SparkSession, path: str, dataset: Dataset, *, empty_is_null: bool = False
) -> RowsWithTotals:
    """Read a raw extract into its declared schema, adding `ingest_seq` to ordered datasets that lack it.

    The fields of a malformed record may be misaligned, so all of them except its sequence number are set to null.
    """
    header = csv_records.read_header(spark, path)
    if len(set(header.names)) < len(header.names):
        raise SourceError(f"{dataset.name} repeats a column name: {header.names}")
    dataset.locate(header.names)
    needs_ingest_seq = dataset.ordered and FILE_ORDER not in header.names
    table = read_csv_text(
        spark,
        path,
        header,
        numbered=needs_ingest_seq,
        same_headers=True,
        empty_is_null=empty_is_null,
    )

    def null_if_malformed(name: str) -> str:
        column = quote_identifier(name)
        return (
            column
            if name in (FILE_ORDER, MALFORMED)
            else f"IF({MALFORMED} IS NULL, {column}, NULL) AS {column}"
        )

    return RowsWithTotals(
        dataset.conform(
            table.rows.selectExpr(*map(null_if_malformed, table.rows.columns))
        ),
        table.census,
    )


def _with_ingest_seq(records_df: DataFrame) -> DataFrame:
    """Add a sequence number ordered by file name, then by position in the file.

    Spark reads each split sequentially but schedules splits in any order, so the checkpointed ids
    are consecutive only within a split. Each is offset by the record count of all preceding splits.
    """
    split_keys = ["file", "block"]
    split_stats = checkpoint_with_stats(
        records_df.groupBy(*split_keys).agg(
            *exprs("min(id) AS first_id", "count(*) AS size")
        )
    )
    sort_order = [asc(column) for column in split_keys]
    offsets_df = with_preceding_total(
        split_stats.frame, "earlier", sort_order, weight="size", rows=split_stats.rows
    )
    joined_df = lookup(
        records_df, checkpoint_with_stats(offsets_df), split_keys, spread_by="id"
    )
    return joined_df.selectExpr(
        "record", f"earlier + id - first_id + 1 AS {FILE_ORDER}"
    )
