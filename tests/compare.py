"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as dictionaries, with timestamps as timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    tuples = [
        tuple(record[name] for name in columns or record) for record in records(result)
    ]
    return sorted(tuples, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, including duplicate counts."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row} ({len(actual_rows)}, {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_value(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding error does not reorder rows."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_keys, [math.inf if math.isnan(value) else value for value in floats]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
