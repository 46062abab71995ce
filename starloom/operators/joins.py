"""Skew-resistant joins against tables with unique keys, spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

_ROWS_PER_PART = 200_000
# Sorting this many rows, each with a few short strings, takes about 100 MB.
_ROWS_PER_TASK = 500_000
# Any key beyond this limit has under 1% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100
SALT_COLUMN = "_part"


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, adding its non-key columns.

    ``on`` lists the shared join keys, or maps key columns in ``df`` to those in ``table``.

    Adaptive query execution (AQE) splits a skewed key only when both sides of the join come
    directly from a shuffle, and a table just grouped by the key is not shuffled again. Null-safe
    equality hashes differently from a grouping, so it is always used to keep skew handling
    possible. Null keys are filtered out of the table unless ``nulls_match`` is set.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    if not nulls_match:
        table = table.filter(
            " AND ".join(f"`{name}` IS NOT NULL" for name in key_mapping.values())
        )
    key_aliases = {name: f"_lookup_{name}" for name in key_mapping.values()}
    join_conditions = [
        col(left).eqNullSafe(col(key_aliases[right]))
        for left, right in key_mapping.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salt_buckets_per_key(df: DataFrame, key: str) -> Column | None:
    """Return an expression for the salt bucket count per key, or ``None`` if no key is skewed.

    AQE splits a partition only when it is both large and several times the median size.
    Null counts as a key value, since an outer join shuffles those rows too.
    """
    key_counts_df = df.groupBy(key).count().filter(col("count") > _ROWS_PER_PART)
    hot_keys = key_counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS)
    cases = [
        when(col(key).eqNullSafe(value), count // _ROWS_PER_PART + 1)
        for value, count in hot_keys
    ]
    return coalesce(*cases, lit(1)) if cases else None


def add_join_salt(
    df: DataFrame, table: DataFrame, num_buckets: Column, spread: str
) -> tuple[DataFrame, DataFrame]:
    """Add :data:`SALT_COLUMN` to both sides of a join.

    Rows in ``df`` are salted by a hash of ``spread``; rows in ``table`` are replicated per bucket.
    """
    return (
        df.withColumn(SALT_COLUMN, pmod(F.hash(spread), num_buckets)),
        table.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))),
    )


def repartition_for_join(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by the join keys if the session has too few shuffle partitions for ``row_count``.

    AQE coalesces small partitions but does not split uniformly large ones, which spill when sorted.
    """
    num_partitions = row_count // _ROWS_PER_TASK + 1
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(num_partitions, *keys)


def join_parent_columns(
    df: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    key: str,
    **columns: Column | str,
) -> DataFrame:
    """Left join a parent table on a foreign key, adding the given columns under new names.

    Chain calls to flatten a snowflake schema, or join one parent twice as a role-playing dimension.
    """
    lookup_df = parent.select(col(key).alias(foreign_key), *alias_columns(columns))
    return df.join(lookup_df, foreign_key, "left")


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Build a select list that aliases each column or expression to its key in the mapping."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` value for each key.

    Uses an aggregation instead of a window, so hot keys are partially reduced before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_col)]
    top_row = max_by(struct(order_col, *other_cols), order_col).alias("_winner")
    return df.groupBy(*keys).agg(top_row).select(*keys, "_winner.*").select(df.columns)


def upsert(target: DataFrame, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``updates_df``, insert new keys and keep the rest."""
    unchanged_df = lookup(
        target, updates_df.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged_df.unionByName(updates_df)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df
