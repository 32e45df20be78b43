"""Compare results as multisets of rows and compute expected rows from a job's SQL definition."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import build_query


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_rows(df)]


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = collect_rows(df)
    assert len({row[key_column] for row in rows}) == len(rows)
    return {row[key_column]: row[value_column] for row in rows}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_reference_query(name: str, extracts_dir: str) -> list[dict]:
    """Run the named SQL definition against the extracts in a directory and return its rows."""
    return run_duckdb_query(build_query(name), extracts_dir)


def run_duckdb_query(query: str, extracts_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(extracts_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that rows match as multisets, allowing for floating-point error from summation order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    float_values = [value for value in values if isinstance(value, float)]
    exact_values = [value for value in values if not isinstance(value, float)]
    return [
        repr(value.normalize() if isinstance(value, Decimal) else value)
        for value in exact_values
    ], float_values
