"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, raw_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in `raw_dir`."""
    with duckdb.connect() as connection:
        for path in Path(raw_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )

    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_rows, expected_rows = (
            {tuple(row.values()) for row in table.select(exact_columns).to_pylist()}
            for table in (actual, expected)
        )
        raise AssertionError(
            f"{len(actual)} rows, expected {len(expected)}, with columns {exact_columns}\n"
            f"unexpected: {sorted(actual_rows - expected_rows, key=str)[:3]}\nmissing: {sorted(expected_rows - actual_rows, key=str)[:3]}"
        )
    for name in set(actual.column_names) - set(exact_columns):
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
