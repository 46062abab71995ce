"""Clustering of the fleet tables, so lookups can use data skipping instead of indexes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.plans.fleet.schema import LOOKUP_COLUMNS
from starloom.sources.warehouse import Warehouse


def cluster_for_lookups(
    warehouse: Warehouse, lookup_cols: Mapping[str, str] = LOOKUP_COLUMNS
) -> None:
    """Atomically rewrite the tables so each file covers a narrow range of the lookup column.

    Ties are sorted by id, so a skewed value is split across several files.
    """
    with warehouse.load() as transaction:
        transaction.replace_all(
            {
                table: warehouse.read(table).orderBy(column, "id")
                for table, column in lookup_cols.items()
            }
        )


def lookup_rows(
    warehouse: Warehouse, table: str, column: str, value: object
) -> DataFrame:
    """Return rows where ``column`` equals ``value``. Parquet skips non-matching files and pages."""
    return warehouse.read(table).filter(col(column) == value)
