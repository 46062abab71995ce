"""Queries for slowly changing dimensions, surrogate keys and snapshot history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.calendar import CALENDAR_TABLE, date_span, extend_calendar
from starloom.operators.dimensions import Dimension, refresh_dimension
from starloom.operators.keys import register_names
from starloom.plans.sales import history
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    PRODUCT,
    SALESPERSON,
    SUPPLIER,
    extract_dimension_updates,
    get_stage,
)
from starloom.sources.tables import SourceTables, filter_by_snapshot_date
from starloom.sources.warehouse import Warehouse


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar table for the full range of order dates."""
    headers = SourceTables.from_folder(spark, data_dir).read("order_headers")
    warehouse = Warehouse.temporary(spark)
    extend_calendar(warehouse, *date_span(headers, "order_date"))
    return warehouse.read(CALENDAR_TABLE)


def scd1_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 city dimension from all snapshots of customer delivery cities."""
    return replay_snapshots(SourceTables.from_folder(spark, data_dir), CITY)[-1]


def scd1_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 salesperson dimension from all snapshots."""
    return replay_snapshots(SourceTables.from_folder(spark, data_dir), SALESPERSON)[-1]


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from all snapshots."""
    return replay_snapshots(SourceTables.from_folder(spark, data_dir), CUSTOMER)[-1]


def scd2_customers_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, ignoring case and trailing spaces in names."""
    return replay_snapshots(
        SourceTables.from_folder(spark, data_dir), replace(CUSTOMER, folds_names=True)
    )[-1]


def scd2_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension from all snapshots."""
    return replay_snapshots(SourceTables.from_folder(spark, data_dir), PRODUCT)[-1]


def scd2_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 supplier dimension from all snapshots."""
    return replay_snapshots(SourceTables.from_folder(spark, data_dir), SUPPLIER)[-1]


def scd2_same_day_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supplier history with the latest snapshot as a same-day correction to the prior run."""
    source = SourceTables.from_folder(spark, data_dir)
    days = source.snapshot_dates("supplier_snapshots")
    run_dates = {days[-1]: days[-2]} if len(days) > 1 else {}
    return replay_snapshots(source, SUPPLIER, run_dates)[-1]


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to customer names, one snapshot at a time."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for day in source.snapshot_dates("customer_snapshots") or [date.today()]:
        names = source.snapshot("customer_snapshots", day).select("customer_name")
        register_names(warehouse, "customer_keys", names, "customer_key", day)
    return warehouse.read("customer_keys")


def filter_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows that changed since the previous snapshot, with the changed columns."""
    tracked_columns = (
        "customer_name",
        "category_id",
        "delivery_city_id",
        "postal_city_id",
    )
    return history.detect_changed_rows(
        SourceTables.from_folder(spark, data_dir), "customer_snapshots", tracked_columns
    )


def collated_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business names that differ only in case or trailing spaces."""
    return history.name_variants(SourceTables.from_folder(spark, data_dir))


def member_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning, retained and churned members for each snapshot."""
    return history.member_churn(SourceTables.from_folder(spark, data_dir))


def customer_category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between each pair of categories, by date."""
    return history.category_moves(
        history.customer_versions(SourceTables.from_folder(spark, data_dir))
    )


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer as of the order date, and to their current category."""
    return history.orders_point_in_time(SourceTables.from_folder(spark, data_dir))


def replay_snapshots(
    source: SourceTables,
    dimension: Dimension,
    run_dates: Mapping[date, date] | None = None,
) -> list[DataFrame]:
    """Apply each snapshot to an initially empty dimension and return its state after each run.

    The run date is the snapshot date unless overridden in ``run_dates``.
    """
    warehouse = Warehouse.temporary(source.spark)
    updates, days = run_concurrently(
        source.spark,
        lambda: warehouse.store(
            "offers", extract_dimension_updates(source, dimension), "snapshot_date"
        ),
        lambda: source.snapshot_dates(get_stage(dimension).source_table),
    )
    states = []
    for day in days or [date.today()]:
        run_date = (run_dates or {}).get(day, day)
        refresh_dimension(
            warehouse, dimension, filter_by_snapshot_date(updates, day), run_date
        )
        states.append(warehouse.read(dimension.table))
    return states
