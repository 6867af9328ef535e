"""Parse CSV records into columns in Arrow batches, using the grammar defined in `csv_records`.

Arrow's CSV reader is fast but lenient, so it only receives records that a regex has validated as well-formed.
The rest are parsed row by row.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fundwright.sources.csv_records import FIELD_PATTERN

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"\x00]|"")*"|[^",\r\n\x00]*)'


def parse_csv_records(
    records_df: DataFrame, num_columns: int, *, empty_is_null: bool
) -> DataFrame:
    """Replace the `record` column with `num_columns` columns (`cell_0`, `cell_1`, ...) and `malformed`.

    `malformed` is null for valid records and holds the raw text otherwise. Records that are not valid UTF-8
    are decoded as Latin-1 there, which preserves every byte.
    """
    names = [*(f"cell_{i}" for i in range(num_columns)), "malformed"]
    passthrough_df = records_df.drop("record")
    output_dtypes = [*((name, "string") for name in names), *passthrough_df.dtypes]
    return records_df.selectExpr(
        "binary(record) AS record", *passthrough_df.columns
    ).mapInArrow(
        partial(_parse_batches, names=names, empty_is_null=empty_is_null),
        ", ".join(map(" ".join, output_dtypes)),
    )


def _parse_batches(
    batches: Iterable[pa.RecordBatch], names: list[str], empty_is_null: bool
) -> Iterator[pa.RecordBatch]:
    num_columns = len(names) - 1
    for batch in batches:
        records = batch["record"].cast(pa.binary())
        is_well_formed = _well_formed_mask(records, num_columns)
        parsed = _parse_well_formed(
            records.filter(is_well_formed), names[:-1], empty_is_null
        )
        parsed = parsed.append_column(names[-1], pa.nulls(len(parsed), pa.string()))
        if is_well_formed.false_count:
            needs_fallback = pc.invert(is_well_formed)
            fallback_rows = [
                _parse_record(record, num_columns, empty_is_null)
                for record in records.filter(needs_fallback).to_pylist()
            ]
            fallback_table = pa.table(
                [pa.array(column, pa.string()) for column in zip(*fallback_rows)], names
            )
            original_indices = pa.concat_arrays(
                [pc.indices_nonzero(is_well_formed), pc.indices_nonzero(needs_fallback)]
            )
            parsed = pa.concat_tables([parsed, fallback_table]).take(
                pc.sort_indices(original_indices)
            )
        yield from pa.table(
            [*parsed.columns, *batch.columns[1:]], [*names, *batch.schema.names[1:]]
        ).to_batches()


def _well_formed_mask(records: pa.Array, num_columns: int) -> pa.Array:
    is_well_formed = pc.match_substring_regex(
        records, rf"\A{','.join([_WELL_FORMED_FIELD_PATTERN] * num_columns)}\z"
    )
    try:
        records.cast(pa.string())
    except pa.ArrowInvalid:
        return pc.and_not(
            is_well_formed, pc.match_substring_regex(records, r"[\x80-\xff]")
        )
    return is_well_formed


def _parse_well_formed(
    records: pa.Array, names: list[str], empty_is_null: bool
) -> pa.Table:
    lines = pa.concat_arrays(
        [pa.array([",".join(names).encode()]), records, pa.array([b""])]
    )
    csv_buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), b"\n"
    )[0].as_buffer()
    return csv.read_csv(
        pa.BufferReader(csv_buffer),
        csv.ReadOptions(use_threads=False, block_size=csv_buffer.size + 1),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=empty_is_null,
            check_utf8=False,
        ),
    )


def _parse_record(
    record: bytes, num_columns: int, empty_is_null: bool
) -> list[str | None]:
    decoded = record.decode(errors="replace")
    fields = re.findall(FIELD_PATTERN, decoded + ",")
    values = [
        field[1:-1].replace('""', '"') if field.startswith('"') else field or None
        for field in fields[:num_columns]
    ]
    if empty_is_null:
        values = [value or None for value in values]
    values += [None] * (num_columns - len(values))
    if decoded.encode() != record:
        return [*values, record.decode("latin-1")]
    return [*values, decoded if len(fields) != num_columns or '"' in fields else None]
