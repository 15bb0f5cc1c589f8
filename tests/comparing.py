"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa

from wickline.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _equal(
            got, wanted
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL query's output."""
    expected = connection.sql(sql)
    assert (
        result.column_names == expected.columns
    ), f"got columns {result.column_names}, expected {expected.columns}"
    assert_same_rows(
        connection.cursor().from_arrow(result).fetchall(), expected.fetchall()
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors do not change the row order."""

    def null_safe_key(value) -> tuple:
        if value is None:
            return (0,)
        return (
            1,
            tuple(map(null_safe_key, value)) if isinstance(value, tuple) else value,
        )

    non_float_values = tuple(
        None if isinstance(value, float) else value for value in row
    )
    return null_safe_key(non_float_values), null_safe_key(row)


def _equal(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_equal, got, wanted))
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return both_floats and math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
