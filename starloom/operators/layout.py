"""Table write strategies: compaction, merging by key, clustering for lookups and global sorting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starloom.operators.joins import upsert
from starloom.operators.windows import with_row_number
from starloom.sources.warehouse import (
    LoadTransaction,
    Warehouse,
    StagedWrite,
    is_archived,
    partition_value,
)

# Compact once this many small folders have accumulated.
_COMPACTION_THRESHOLD = 8


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a partitioned write: one file per small partition, several per skewed one."""
    return df.hint("rebalance", partition_col)


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends."""
    with warehouse.load() as txn:
        df = warehouse.read(table)
        partition_col = warehouse.partition_column(table)
        txn.replace(
            table,
            (
                rebalance_for_write(df, partition_col)
                if partition_col
                else df.hint("rebalance")
            ),
            partition_col,
        )


def append_compacting(
    txn: LoadTransaction, table: str, df: DataFrame, partition_by: str | None = None
) -> StagedWrite:
    """Append a small batch, compacting earlier batches in the same transaction when needed.

    This keeps the number of folders per partition small, however long a stream runs.
    """
    warehouse = txn.warehouse
    if partition_by:
        folder_counts = Counter(map(partition_value, warehouse.folders(table)))
        if partitions_to_compact := [
            value
            for value, count in folder_counts.items()
            if count >= _COMPACTION_THRESHOLD
        ]:
            compacted_df = rebalance_for_write(
                warehouse.read_partitions(table, partitions_to_compact), partition_by
            )
            txn.replace_partitions(table, compacted_df, partition_by)
    elif (
        sum(not is_archived(folder) for folder in warehouse.folders(table))
        >= _COMPACTION_THRESHOLD
    ):
        txn.archive(table, warehouse.read_active(table).hint("rebalance"))
        return txn.replace_active(table, df)
    return txn.append(table, df, partition_by)


def merge_into(
    warehouse: Warehouse, table: str, updates_df: DataFrame, keys: Sequence[str]
) -> None:
    """Atomically upsert a batch with one row per key. On failure, the table is unchanged."""
    with warehouse.load() as txn:
        stored_df = warehouse.read(table, if_absent=updates_df.schema)
        txn.replace(
            table,
            upsert(stored_df, updates_df, keys),
            warehouse.partition_column(table),
        )


def write_clustered(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    cluster_cols: Sequence[str],
    spread: Column,
) -> DataFrame:
    """Write rows sorted by ``cluster_cols`` in place of an index, and return the stored table.

    Each file covers a narrow range, so lookups can skip files using Parquet statistics. Ties are
    sorted by ``spread``, so a hot key is split across several evenly sized files. ``spread`` must
    be deterministic across task retries.
    """
    return warehouse.store(table, df.orderBy(*cluster_cols, spread))


def write_sorted(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_col: str,
) -> DataFrame:
    """Write rows with a 1-based row number, globally sorted across files in file name order.

    ``order_by`` must uniquely identify each row.
    """
    return warehouse.store(
        table, with_row_number(df, order_by, row_number_col).orderBy(row_number_col)
    )
