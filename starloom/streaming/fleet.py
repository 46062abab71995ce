"""Streaming record-level validation of the fleet feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.concurrency import run_concurrently
from starloom.operators.constraints.checks import find_record_level_violations
from starloom.operators.constraints.records import explode_to_cells, read_feed
from starloom.operators.layout import append_compacting
from starloom.plans.fleet.schema import FLEET
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.batches import into_warehouse

ACCEPTED_RECORDS = "accepted_records"
QUARANTINED_RECORDS = "quarantined_records"
DAILY_OUTCOMES = "daily_outcomes"


def validate_records(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Accept or quarantine each record, and maintain counts by date, entity and status.

    Duplicate keys and foreign key violations are not detected, as those checks need the full feed.
    """
    group_cols = ["entry_date", "entity", "status"]

    def apply_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        violations = materialize(
            find_record_level_violations(
                explode_to_cells(read_feed(batch_df), FLEET)
            ).drop("entity")
        )
        increments = batch_df.join(violations, "record_id", "left").selectExpr(
            "date(entered_at) AS entry_date",
            "entity",
            "coalesce(status, 'accepted') AS status",
            "1L AS record_count",
        )
        existing_counts = warehouse.read(DAILY_OUTCOMES, if_absent=increments.schema)
        total_count = F.sum("record_count").alias("record_count")
        accepted_df = batch_df.join(violations, "record_id", "left_anti")
        run_concurrently(
            warehouse.spark,
            lambda: append_compacting(txn, ACCEPTED_RECORDS, accepted_df),
            lambda: append_compacting(
                txn, QUARANTINED_RECORDS, batch_df.join(violations, "record_id")
            ),
            lambda: txn.replace(
                DAILY_OUTCOMES,
                existing_counts.union(increments).groupBy(group_cols).agg(total_count),
            ),
        )

    return into_warehouse(feed, warehouse, DAILY_OUTCOMES, apply_batch)
