"""Queries that run individual load steps and report what each one changed."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starloom.concurrency import map_concurrently
from starloom.errors import EmptyExtract
from starloom.operators.dimensions import Dimension
from starloom.operators.joins import join_parent_columns
from starloom.plans.sales import audits, extracts, facts
from starloom.plans.sales.orders import OrderFeed, extract_lines
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    FACTS,
    PRODUCT,
    REJECTS,
    SALESPERSON,
    SUPPLIER,
)
from starloom.plans.staff import jobs, onboarding
from starloom.plans.staff.schema import EMPLOYEES
from starloom.queries.dimensions import replay_snapshots
from starloom.queries.mart import create_empty_mart, create_loaded_mart
from starloom.sources.tables import SourceTables, create_literal_df
from starloom.sources.warehouse import Warehouse


def stage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows each dimension extract writes across all snapshots."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def stage_and_count(stage: extracts.Stage) -> tuple[str, int]:
        result = extracts.write_stage(warehouse, stage.table, stage.extract(source))
        return stage.table, result.row_count

    row_counts = map_concurrently(spark, stage_and_count, extracts.MEMBER_STAGES)
    return create_literal_df(
        spark, row_counts, "table_name string, rows_written bigint"
    )


def mirrored_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the suppliers table for each snapshot, so deleted suppliers are removed."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for snapshot_date in source.snapshot_dates("supplier_snapshots") or [None]:
        warehouse.store(
            "suppliers", source.snapshot("supplier_snapshots", snapshot_date)
        )
    return warehouse.read("suppliers")


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions inserted or updated by the latest snapshot load."""
    return _latest_changes(spark, data_dir, CUSTOMER)


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions inserted or updated by the latest snapshot load."""
    return _latest_changes(spark, data_dir, PRODUCT)


def supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier versions inserted or updated by the latest snapshot load."""
    return _latest_changes(spark, data_dir, SUPPLIER)


def salesperson_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salespeople inserted or updated by the latest snapshot load."""
    return _latest_changes(spark, data_dir, SALESPERSON)


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities inserted or updated by the latest snapshot load."""
    return _latest_changes(spark, data_dir, CITY)


def prepared_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with totals and surrogate keys from the stored dimensions, without writing them."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    return facts.select_facts(
        facts.price_and_validate(
            extract_lines(OrderFeed.of(mart.source), mart.key_maps())
        )
    )


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an initial load."""
    return create_loaded_mart(spark, data_dir).read(FACTS)


def mart_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's row count and usage by the facts after an initial load."""
    return audits.star_usage(create_loaded_mart(spark, data_dir))


def rejects_after_adding_days(
    spark: SparkSession, data_dir: str, last_loaded: date = date(2013, 1, 1)
) -> DataFrame:
    """Load through ``last_loaded``, then the remaining days, and count rejects by date and reason."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    for start_date, end_date in (
        (None, last_loaded),
        (last_loaded + timedelta(1), None),
    ):
        with suppress(EmptyExtract):
            mart.load_days(start_date, end_date)
    return (
        mart.read(REJECTS)
        .groupBy("order_date", "reason")
        .agg(count("*").alias("row_count"))
    )


def supplied_and_drawn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employee ids after running a validated load and applying the hire requests.

    Generated ids start after the highest loaded id.
    """
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.load_validated(source, warehouse)
    with warehouse.load() as load:
        onboarding.apply_requests(
            load, source.read("staff_requests").filter(onboarding.IS_HIRE)
        )
    return warehouse.read(EMPLOYEES).select(
        "employee_id", "manager_id", "request_id", "added_as"
    )


def _latest_changes(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    *earlier_dfs, current_df = replay_snapshots(
        SourceTables.from_folder(spark, data_dir), dimension
    )
    previous_df = earlier_dfs[-1] if earlier_dfs else current_df.limit(0)
    key = dimension.key
    changes_df = join_parent_columns(
        current_df.subtract(previous_df), key, previous_df, key, action=lit("updated")
    )
    return changes_df.fillna("inserted", "action")
