"""Helpers for comparing Spark results with reference results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    """Convert structs, maps and arrays to tuples and timestamps to UTC so Spark and DuckDB values are comparable."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_value(item)) for key, item in sorted(value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [value for value in row if not isinstance(value, float | tuple)]
    return repr(exact_values), repr(
        [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(
            (
                _normalize_value(tuple(row))
                for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found    {actual_row}\nexpected {expected_row}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert actual.columns == columns, f"found {actual.columns}, expected {columns}"
    assert_same_rows(actual, rows)
