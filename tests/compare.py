"""Compare Spark results with the SQL definitions, which DuckDB runs over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from fundwright.plans.definitions import sql_definition
from fundwright.sources.schemas import DATASETS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB, with each raw dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition `name` against the datasets in `data_dir`."""
    return run_sql(sql_definition(name), data_dir)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, rounded: dict[str, int] | None = None
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats must match to about nine significant digits."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null on different rows"
            atol = 1.001 * 10 ** -rounded[name] if name in (rounded or {}) else 1e-11
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            idx = next(
                n
                for n, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(idx, 1).to_pylist()} != {expected.slice(idx, 1).to_pylist()}"
            )
