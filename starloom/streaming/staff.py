"""Streaming job that applies department and hire requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.plans.staff.onboarding import apply_requests
from starloom.plans.staff.schema import REQUEST_OUTCOMES
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import into_warehouse


def onboard(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply a stream of requests in ``request_id`` order to the stored staff tables.

    Each micro-batch starts from the state committed by earlier batches, so the result does not
    depend on batch boundaries.
    """
    return into_warehouse(requests, warehouse, REQUEST_OUTCOMES, apply_requests)
