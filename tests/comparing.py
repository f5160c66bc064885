"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table, sort_columns: list[str]) -> list[dict]:
    rows = [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # Monetary amounts are differences of sums in the millions, so they need a looser tolerance.
    is_money = column.endswith(("pnl", "cash", "market_value"))
    return math.isclose(
        actual, expected, rel_tol=1e-10, abs_tol=1e-5 if is_money else 1e-10
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    row_pairs = zip(
        _sorted_rows(actual, sort_columns),
        _sorted_rows(expected, sort_columns),
        strict=False,
    )
    for actual_row, expected_row in row_pairs:
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(name, actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(found, expected): {mismatches} in {actual_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
