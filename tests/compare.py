"""Helpers for comparing results against DuckDB queries or explicit expected rows."""

import math
from pathlib import Path

import duckdb

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
        ] == expected_schema
        assert_rows(df, expected.fetchall())


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order. Each input is a DataFrame or a list of tuples."""
    left, right = (
        sorted(map(tuple, _rows(data)), key=_sort_key) for data in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"


def _rows(data):
    return data.collect() if hasattr(data, "collect") else data


def _sort_key(row):
    """Sort by non-float fields first so that floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
