"""Maintain product dimension history from a stream of full snapshots in date order.

A micro-batch may end partway through a snapshot, and applying a partial snapshot would expire every
product missing from it. Rows are therefore staged on arrival, and a snapshot is applied only once a
later one starts arriving or the producer declares it complete.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.errors import StaleRunDate
from starloom.operators.dimensions import last_run_date, refresh_dimension
from starloom.plans.sales.extracts import PRODUCT_STAGE
from starloom.plans.sales.star import PRODUCT
from starloom.sources.tables import SourceTables, filter_by_snapshot_date
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.batches import into_warehouse


def maintain_products(
    items: DataFrame, source: SourceTables, warehouse: Warehouse
) -> DataStreamWriter:
    """Stage stock items enriched with colours from ``source``, and apply each complete snapshot."""

    def stage_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        extracted_df = PRODUCT_STAGE.extract(
            source.with_table(PRODUCT_STAGE.source_table, batch_df)
        )
        snapshot_dates = txn.append(
            PRODUCT_STAGE.table, extracted_df, "snapshot_date"
        ).partitions
        last_applied = last_run_date(warehouse, PRODUCT)
        if (
            snapshot_dates
            and last_applied
            and date.fromisoformat(snapshot_dates[0]) <= last_applied
        ):
            raise StaleRunDate(
                f"rows of {snapshot_dates[0]} arrived after {last_applied} was applied"
            )

    return into_warehouse(
        items,
        warehouse,
        PRODUCT.table,
        stage_batch,
        afterwards=lambda: apply_staged_snapshots(warehouse, latest_is_whole=False),
    )


def apply_staged_snapshots(warehouse: Warehouse, latest_is_whole: bool) -> None:
    """Apply pending staged snapshots to the product dimension, oldest first."""
    staged_dates = [
        date.fromisoformat(value) for value in warehouse.partitions(PRODUCT_STAGE.table)
    ]
    last_applied = last_run_date(warehouse, PRODUCT)
    for snapshot_date in staged_dates if latest_is_whole else staged_dates[:-1]:
        if last_applied is None or snapshot_date > last_applied:
            snapshot_df = filter_by_snapshot_date(
                warehouse.read(PRODUCT_STAGE.table), snapshot_date
            )
            refresh_dimension(warehouse, PRODUCT, snapshot_df, snapshot_date)
