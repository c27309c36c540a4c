"""Order-insensitive row assertions with a floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from riskloom.sources.tables import SCHEMAS, table_path


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (3, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0 if value is None else 1, 0)
    return (2, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_equal(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL over the tables in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{table_path(folder, name)}'")
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same column names and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(result, expected.fetchall())
