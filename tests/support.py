"""Helpers for running queries and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def shuffled_joins(spark: SparkSession, broadcast_limit: int = -1) -> Iterator[None]:
    """Force the shuffle joins used at scale, and lower the hot-key threshold to a few rows."""
    overrides = {
        "spark.skyledger.broadcastLimitBytes": str(broadcast_limit),
        "spark.skyledger.hotKeyRows": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    mismatch = find_row_mismatch(map(tuple, df.collect()), expected)
    assert mismatch is None, mismatch


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    mismatch = find_sql_mismatch(df.toArrow(), sql, data_dir)
    assert mismatch is None, mismatch


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def find_sql_mismatch(actual: pa.Table, sql: str, data_dir: str | Path) -> str | None:
    """Describe how a table differs from the SQL result in schema or rows, or return None if they match."""
    expected = run_sql(sql, data_dir)
    if _column_types(actual) != _column_types(expected):
        return f"columns {_column_types(actual)}, expected {_column_types(expected)}"
    return find_row_mismatch(_iter_tuples(actual), _iter_tuples(expected))


def find_row_mismatch(actual: Iterable[tuple], expected: Iterable[tuple]) -> str | None:
    """Describe the first difference between two multisets of rows, if any. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row and not all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            return f"{actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    return (
        None
        if len(actual) == len(expected)
        else f"{len(actual)} rows, expected {len(expected)}"
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _iter_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
