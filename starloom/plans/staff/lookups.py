"""Name-to-id lookups, available as DataFrame joins and as SQL functions.

Names match exactly or, with ``ignore_case``, regardless of case and trailing spaces. Nulls never
match. Duplicate names resolve to the highest id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import name_match_keys
from starloom.operators.joins import lookup

# The views exclude null names. As in ``lookup``, ``<=>`` lets Spark split a skewed join key.
_SQL_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION find_department_id(wanted_name STRING) RETURNS BIGINT
    RETURN SELECT max(department_id) FROM lookup_departments WHERE department_name <=> wanted_name
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION find_employee_id(wanted_first STRING, wanted_last STRING)
    RETURNS BIGINT
    RETURN SELECT max(employee_id) FROM lookup_employees
           WHERE first_name <=> wanted_first AND last_name <=> wanted_last
    """,
)


def max_id_per_name(
    df: DataFrame, name_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the highest id for each name."""
    return df.groupBy(*name_columns).agg(F.max(id_column).alias(id_column))


def with_department_id(
    df: DataFrame, departments: DataFrame, name_column: str, ignore_case: bool = False
) -> DataFrame:
    """Add ``department_id`` by looking up ``name_column``; null if there is no match."""
    return _with_id(
        df, departments, {name_column: "department_name"}, "department_id", ignore_case
    )


def with_employee_id(
    df: DataFrame,
    employees: DataFrame,
    first_name: str,
    last_name: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Add ``employee_id`` by looking up the two given name columns; null if there is no match."""
    column_map = {first_name: "first_name", last_name: "last_name"}
    return _with_id(df, employees, column_map, "employee_id", ignore_case)


def register_lookups(departments: DataFrame, employees: DataFrame) -> None:
    """Register ``find_department_id(name)`` and ``find_employee_id(first, last)`` as SQL functions.

    Spark inlines both and runs each call as one aggregation and one join, not row by row.
    """
    departments.dropna(subset="department_name").createOrReplaceTempView(
        "lookup_departments"
    )
    employees.dropna(subset=["first_name", "last_name"]).createOrReplaceTempView(
        "lookup_employees"
    )
    for statement in _SQL_FUNCTIONS:
        employees.sparkSession.sql(statement)


def _with_id(
    df: DataFrame,
    lookup_df: DataFrame,
    column_map: Mapping[str, str],
    id_column: str,
    ignore_case: bool,
) -> DataFrame:
    left_keys = name_match_keys(column_map, ignore_case)
    right_keys = name_match_keys(column_map.values(), ignore_case)
    ids_by_name = max_id_per_name(
        lookup_df.withColumns(right_keys), list(right_keys), id_column
    )
    return lookup(df.withColumns(left_keys), ids_by_name, list(left_keys)).drop(
        *left_keys
    )
