"""Assertions for comparing Spark results with DuckDB results or other expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "vaccinations",
    "cases",
    "indicators",
    "countries",
    "csv_lines",
    "stored_docs",
    "case_updates",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB can wrongly infer that a column has no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the DuckDB query's columns (in order) and rows (any order)."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} != {expected.columns}"
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ between\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
