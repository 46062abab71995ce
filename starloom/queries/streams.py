"""Queries that run the streaming jobs by replaying full source tables in micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales.star import (
    FACTS,
    ORDER_LOOKUP_COLUMNS,
    PRODUCT,
    with_dimension_attributes,
)
from starloom.plans.staff.jobs import load_unvalidated
from starloom.plans.staff.schema import REQUEST_OUTCOMES
from starloom.queries.mart import create_empty_mart
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import fleet, orders, products, staff
from starloom.streaming.replay import replay_as_streams

_PRODUCT_COLUMNS = """
    product_key bigint, item_name string, color_name string, brand string, item_size string,
    start_date date, end_date date"""


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines into the fact table and return the facts with dimension attributes."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    replay_as_streams(
        mart.source,
        {"order_lines": "entered_at"},
        partial(orders.load_facts, mart=mart),
    )
    return with_dimension_attributes(
        mart.read(FACTS), mart, ORDER_LOOKUP_COLUMNS
    ).select(
        "order_line_id",
        "date_key",
        "customer_name",
        "city_name",
        "item_name",
        "logon_name",
        "supplier_name",
        "quantity",
        "total_before_tax",
        "total_after_tax",
    )


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders and return the stored order counts per day and salesperson."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(orders.count_daily_orders, warehouse=warehouse)
    replay_as_streams(source, {"order_headers": "entered_at"}, job)
    return warehouse.read(orders.DAILY_ORDERS)


def stream_match_lines_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines entered within a day of their order, using a stream-stream join."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(orders.match_lines_to_orders, warehouse=warehouse)
    replay_as_streams(
        source, {"order_lines": "entered_at", "order_headers": "entered_at"}, job
    )
    return warehouse.read(orders.MATCHED_LINES)


def stream_scd2_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stock item snapshots and return the SCD Type 2 product dimension."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(products.maintain_products, source=source, warehouse=warehouse)
    replay_as_streams(source, {"stock_item_snapshots": "snapshot_date"}, job)
    products.apply_staged_snapshots(warehouse, latest_is_whole=True)
    return warehouse.read(PRODUCT.table, if_absent=_PRODUCT_COLUMNS)


def stream_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed department and hire requests in arrival order and return their outcomes."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_unvalidated(source, warehouse)
    replay_as_streams(
        source,
        {"staff_requests": "request_id"},
        partial(staff.onboard, warehouse=warehouse),
    )
    return warehouse.read(REQUEST_OUTCOMES)


def stream_fleet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all streamed fleet records and return the stored counts per day, entity and outcome."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    job = partial(fleet.validate_records, warehouse=warehouse)
    replay_as_streams(source, {"fleet_records": "record_id"}, job)
    return warehouse.read(fleet.DAILY_OUTCOMES)
