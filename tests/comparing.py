"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.sources.schemas import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to ten significant digits."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(_normalize_value, collected_rows))


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (surplus or missing), (
        f"{surplus.total()} surplus rows, such as {list(surplus)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the query's schema (column names, types and order) and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(name).lower().replace(" ", "") for name in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_DUCKDB_TO_SPARK_TYPES.get(name, name) for name in duckdb_types),
            )
        )
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())
