"""Helpers to compare tables regardless of row order, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the whitespace-separated ``columns`` of a DataFrame match the expected rows."""
    assert_same_rows(collect_sorted_rows(df, *columns.split()), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source``."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, which must be non-empty."""
    actual = df.toArrow()
    expected = run_sql(source, sql)
    assert len(expected) > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
