"""Helpers for comparing Spark results with expected rows and reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tilltune.plain_sql import with_shared_relations
from tilltune.sources.schemas import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may use the library's shared SQL relations."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_relations(sql)).fetchall()


def assert_close_counts(estimates: Sequence[int], exact_counts: Sequence[int]) -> None:
    """Assert that each estimate is within 5% of the exact count, or within 2 of it."""
    assert list(estimates) == pytest.approx(list(exact_counts), rel=0.05, abs=2)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        ), (actual.dtypes, expected_types)
        assert_rows_equal(actual, expected.fetchall())


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
