"""Helpers for comparing results with DuckDB or pure Python reference output."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame


def query_duckdb(
    data_dir: str, statement: str, columns: Iterable[str] = ("*",)
) -> list[tuple]:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(
            f"SELECT {', '.join(columns)} FROM ({statement})"
        ).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == tuple(
            (
                pytest.approx(value, rel=tolerance, abs=tolerance)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot misalign the comparison."""

    def sort_key(row: tuple) -> tuple[list[str], list[Any]]:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(normalized, key=sort_key)
