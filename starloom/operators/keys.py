"""Gapless, deterministic surrogate keys that replace database sequences and identity columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from starloom.functions.dates import date_literal
from starloom.operators.windows import with_row_number
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse


def highest_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, whether generated or supplied, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], offset: int
) -> DataFrame:
    """Fill null keys with sequential values starting at ``offset + 1``, preserving existing keys."""
    numbered_df = with_row_number(
        df.filter(isnull(key)).drop(key), order_by, key, offset
    )
    return df.filter(isnotnull(key)).unionByName(numbered_df)


def register_names(
    warehouse: Warehouse,
    table: str,
    business_keys_df: DataFrame,
    key: str,
    run_date: date,
) -> None:
    """Append new business keys to a key mapping table, assigning surrogate keys in ascending order.

    All columns of ``business_keys_df`` form the business key; rows with any null are skipped.
    Assignments are permanent, and ``assigned_on`` records when each was made.
    """
    with scratch_scope(warehouse.spark), warehouse.load() as txn:
        new_df, max_key = business_keys_df.dropna().distinct(), 0
        if warehouse.has(table):
            key_map_df = warehouse.read(table)
            new_df, max_key = new_df.join(
                key_map_df, business_keys_df.columns, "left_anti"
            ), highest_key(key_map_df, key)
        keyed_df = with_row_number(new_df, business_keys_df.columns, key, max_key)
        txn.append(table, keyed_df.withColumn("assigned_on", date_literal(run_date)))
