"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundwright.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from fundwright.sources.schemas import DATASETS, FILE_ORDER

LARGE_DATA_SETTINGS = {
    ROWS_PER_TASK: "3",
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_options):
    raise SimulatedCrash


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(number)


def _to_arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(","))
    return pa.schema(
        [(name, _ARROW_TYPES[type_name.lower()]) for name, type_name in columns]
    )


def frame(spark: SparkSession, ddl: str, values: Iterable[Sequence]) -> DataFrame:
    schema = _to_arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in values], schema)
    )


def raw_table(dataset: str, records: Iterable[dict]) -> pa.Table:
    """Build a raw Arrow table from partial records, assigning an increasing `FILE_ORDER` where none is set."""
    sequenced_records = [
        {FILE_ORDER: 7 * n, **record} for n, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        sequenced_records, _to_arrow_schema(DATASETS[dataset].ddl)
    )


def raw(spark: SparkSession, dataset: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(raw_table(dataset, records))


def nav_frame(
    spark: SparkSession, prices: Iterable[tuple[int, date, float]]
) -> DataFrame:
    return frame(spark, "amfi_code BIGINT, nav_date DATE, nav DOUBLE", prices)


def returns_frame(
    spark: SparkSession, by_scheme: dict[int, Sequence[float]]
) -> DataFrame:
    values = [
        (code, day(n), 1.0, value)
        for code, series in by_scheme.items()
        for n, value in enumerate(series, 1)
    ]
    return frame(
        spark,
        "amfi_code BIGINT, nav_date DATE, nav DOUBLE, daily_return DOUBLE",
        values,
    )


def transactions_frame(spark: SparkSession, values: Iterable[Sequence]) -> DataFrame:
    """Build a cleaned transactions DataFrame from (investor, date, scheme, type, amount) tuples."""
    ddl = """ingest_seq BIGINT, investor_id STRING, transaction_date DATE, amfi_code BIGINT,
             transaction_type STRING, amount_inr BIGINT, payment_mode STRING, age_group STRING"""
    return frame(spark, ddl, [(n, *row) for n, row in enumerate(values)])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
