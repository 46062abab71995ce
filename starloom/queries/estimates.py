"""Sketch-based estimates and models trained on order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales import category_effect, estimates, forecast
from starloom.plans.sales.live import LiveStar
from starloom.plans.sales.orders import OrderFeed
from starloom.sources.scratch import materialize
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse

PROFILED_KEYS = {
    "order_headers": ("order_id",),
    "order_lines": ("order_line_id",),
    "customer_snapshots": ("customer_id", "customer_name"),
    "stock_item_snapshots": ("item_id", "item_name"),
    "supplier_snapshots": ("supplier_id", "supplier_name"),
    "people_snapshots": ("person_id", "logon_name"),
}


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per item, monthly and overall, from stored mergeable sketches."""
    warehouse = Warehouse.temporary(spark)
    estimates.refresh_buyer_sketches(
        warehouse, OrderFeed.of(SourceTables.from_folder(spark, data_dir))
    )
    return estimates.estimate_distinct_buyers(warehouse.read(estimates.BUYER_SKETCHES))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th and 99th percentiles of line value per customer category."""
    star = LiveStar(SourceTables.from_folder(spark, data_dir))
    return estimates.estimate_category_quantiles(star, (25, 50, 75, 90, 99))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items, customers and salespeople that appear in at least 1% of input rows."""
    feed = OrderFeed.of(SourceTables.from_folder(spark, data_dir))
    items = estimates.find_heavy_hitters(feed.lines, ["item_id"])
    return items.union(
        estimates.find_heavy_hitters(feed.headers, ["customer_id", "salesperson_id"])
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of source ids and business names, for sizing a load."""
    return estimates.profile_keys(
        SourceTables.from_folder(spark, data_dir), PROFILED_KEYS
    )


def supplier_category_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted quantity for each supplier and customer category."""
    category_pairs = materialize(
        category_effect.aggregate_category_pairs(
            SourceTables.from_folder(spark, data_dir)
        )
    )
    fitted = category_effect.fit_effects(category_pairs)
    effects = Warehouse.temporary(spark).store(category_effect.CATEGORY_EFFECTS, fitted)
    return category_effect.with_predicted_quantity(category_pairs, effects)


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's demand forecast on the last two weeks, training on earlier orders."""
    feed = OrderFeed.of(SourceTables.from_folder(spark, data_dir))
    return forecast.backtest(feed, Warehouse.temporary(spark))
