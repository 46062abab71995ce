"""Staging extracts and pre-load data quality checks for the sales source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales import audits, extracts, orders
from starloom.sources.namespaces import register_parquet_views, temporary_namespace
from starloom.sources.schemas import SALES_SCHEMAS
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse


def flatten_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city and snapshot, with its state and country."""
    return extracts.flatten_geography(
        SourceTables.from_folder(spark, data_dir).read("place_snapshots")
    )


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers from all snapshots with their category, delivery address and postal address."""
    return _extract_and_stage(spark, data_dir, extracts.CUSTOMER_STAGE)


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products from all snapshots with their brand, size and colour."""
    return _extract_and_stage(spark, data_dir, extracts.PRODUCT_STAGE)


def extract_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage salespeople from all snapshots with their names and contact details."""
    return _extract_and_stage(spark, data_dir, extracts.SALESPERSON_STAGE)


def extract_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage suppliers from all snapshots with their contact details and category."""
    return _extract_and_stage(spark, data_dir, extracts.SUPPLIER_STAGE)


def extract_orders(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Stage orders in a date range (all dates by default), with names from the latest snapshots."""
    source = SourceTables.from_folder(spark, data_dir)
    name_lookups = orders.build_name_lookups(
        source, orders.latest_snapshot_dates(source)
    )
    orders_df = orders.extract_orders(
        orders.OrderFeed.of(source).between(start_date, end_date), name_lookups
    )
    return extracts.write_stage(
        Warehouse.temporary(spark), orders.ORDER_STAGE, orders_df
    ).rows


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales source table, reading it by qualified name from a namespace."""
    with temporary_namespace(spark) as namespace:
        register_parquet_views(spark, data_dir, SALES_SCHEMAS, namespace)
        return audits.profile_tables(
            SourceTables.from_namespace(spark, namespace), SALES_SCHEMAS
        )


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each day's order extract, marking empty days as failed.

    For those days, :func:`extract_orders` raises error 50001 and leaves the staging table unchanged.
    """
    feed = orders.OrderFeed.of(SourceTables.from_folder(spark, data_dir))
    return audits.extract_size_per_day(feed, Warehouse.temporary(spark))


def check_stage_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source strings that exceed the length limits of the mart's staging columns."""
    return audits.find_overlong_values(SourceTables.from_folder(spark, data_dir))


def audit_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys that would cause missing names in the extracts."""
    return audits.count_foreign_key_violations(
        SourceTables.from_folder(spark, data_dir)
    )


def _extract_and_stage(
    spark: SparkSession, data_dir: str, stage: extracts.Stage
) -> DataFrame:
    extracted_df = stage.extract(SourceTables.from_folder(spark, data_dir))
    return extracts.write_stage(
        Warehouse.temporary(spark), stage.table, extracted_df
    ).rows
