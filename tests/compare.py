"""Assertion helpers for comparing Spark results with DuckDB results or plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
        )
    return connection


def _null_safe_sort_key(value):
    if isinstance(value, float):
        return (1, float(f"{value:.6f}"))
    return (0, 0) if value is None else (1, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order. Float tolerance is 1e-9."""
    collected = (
        side.collect() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=lambda row: tuple(map(_null_safe_sort_key, row)))
        for side in collected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` has the same columns, types and rows as running ``sql`` on the tables in ``data_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
