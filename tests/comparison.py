"""Helpers for comparing a query's Spark result with its DuckDB reference SQL."""

import importlib
import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickmark.catalog import QUERIES

FREE_TEXT_COLUMNS = (
    "detail",
    "example_detail",
    "recommendation",
    "sampling_method",
    "location",
)


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its package's `sql` module, or None if it has none."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), query_name.upper(), None)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = tuple(
        repr(value) for value in row if not isinstance(value, float | Decimal)
    )
    return exact_values, tuple(
        value for value in row if isinstance(value, float | Decimal)
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result. Free text only has to be non-empty."""
    columns, expected = run_sql(sql, data_dir)
    assert [
        name for name in result_df.columns if name not in FREE_TEXT_COLUMNS
    ] == columns
    rows = result_df.collect()
    assert all(row[name] for row in rows for name in FREE_TEXT_COLUMNS if name in row)
    assert_same_rows(([row[name] for name in columns] for row in rows), expected)
