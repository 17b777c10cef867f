"""Assertion helpers for comparing a DataFrame with a DuckDB query result or another DataFrame."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(
    actual_df: DataFrame, tables_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the query result is non-empty and that ``actual_df`` has the same schema and rows."""
    expected = run_sql(tables_dir, query)
    assert expected.num_rows, "two empty results would prove nothing"
    assert_tables_equal(actual_df.toArrow(), expected, ordered)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, allowing a small floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for left, right in zip(
        _normalize_rows(actual, ordered), _normalize_rows(expected, ordered)
    ):
        assert all(map(_is_close, left, right)), f"{left} != {right}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{f.name} {'timestamp' if pa.types.is_timestamp(f.type) else f.type}"
        for f in table.schema
    ]


def _normalize_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return (
        rows
        if ordered
        else sorted(
            rows, key=lambda row: [_sort_key(row[index]) for index in sort_columns]
        )
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, datetime):
        value = value.timestamp()
    return (value is None, repr(value) if isinstance(value, list | dict) else value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return _sort_key(left) == _sort_key(right)
