"""Simple queries on the sales source tables, each built around a single operator."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    weekday,
    when,
)

from starloom.functions import dates
from starloom.operators.calendar import CALENDAR_TABLE
from starloom.operators.dimensions import extract_members
from starloom.operators.joins import join_parent_columns, lookup
from starloom.operators.windows import with_group_totals
from starloom.plans.sales import extracts, history, order_report
from starloom.plans.sales.live import LiveStar, facts_with_customer
from starloom.plans.sales.orders import BUSINESS_NAMES, CITY_NAMES
from starloom.plans.sales.star import (
    CITY,
    FACTS,
    ORDER_LOOKUP_COLUMNS,
    with_dimension_attributes,
    extract_dimension_updates,
)
from starloom.sources.scratch import materialize
from starloom.sources.tables import SourceTables


def orders_of_day(
    spark: SparkSession, data_dir: str, day: date = date(2013, 1, 1)
) -> DataFrame:
    """Return the orders included in the daily extract for ``day``."""
    orders = _read_orders(spark, data_dir, "customer_id", "salesperson_id")
    return orders.filter(col("order_date") == dates.date_literal(day))


def order_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders by whether they were entered by the order date, in time for that night's load."""
    timeliness = (
        when(isnull("order_date"), "undated")
        .when(col("entered_at").cast("date") > col("order_date"), "late")
        .otherwise("on_time")
    )
    return _read_orders(spark, data_dir, "entered_at").select(
        "order_id", timeliness.alias("timeliness")
    )


def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date key, which also determines its fact table partition."""
    return _read_orders(spark, data_dir).withColumn(
        "date_key", dates.date_key("order_date")
    )


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, day and quarter of each order."""
    return _read_orders(spark, data_dir).withColumns(dates.date_parts("order_date"))


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each order's reporting month."""
    return _read_orders(spark, data_dir).withColumns(dates.month_bounds("order_date"))


def order_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name and weekday name of each order."""
    return _read_orders(spark, data_dir).withColumns(dates.date_names("order_date"))


def order_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start (Monday) and end (Sunday) of each order's week."""
    week_start = date_sub("order_date", weekday("order_date"))
    week_bounds = {"week_start": week_start, "week_end": date_add(week_start, 6)}
    return _read_orders(spark, data_dir).withColumns(week_bounds)


def order_ages(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return each order's age in days as of ``run_date``, which defaults to today."""
    as_of_date = dates.date_literal(run_date or date.today())
    return _read_orders(spark, data_dir).withColumn(
        "age_days", datediff(as_of_date, "order_date")
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customers who have never placed an order."""
    source = SourceTables.from_folder(spark, data_dir)
    order_customer_ids = source.read("order_headers").select("customer_id").distinct()
    return source.snapshot("customer_snapshots").join(
        order_customer_ids, "customer_id", "left_anti"
    )


def ordered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock items that appear on at least one order line."""
    source = SourceTables.from_folder(spark, data_dir)
    ordered_item_ids = source.read("order_lines").select("item_id").distinct()
    return source.snapshot("stock_item_snapshots").join(
        ordered_item_ids, "item_id", "left_semi"
    )


def item_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current stock item with its supplier and supplier category, where known."""
    source = SourceTables.from_folder(spark, data_dir)
    items, suppliers = map(
        source.snapshot, ("stock_item_snapshots", "supplier_snapshots")
    )
    supplier_columns = {"supplier_name": "supplier_name", "category_id": "category_id"}
    df = join_parent_columns(
        items, "supplier_id", suppliers, "supplier_id", **supplier_columns
    )
    df = extracts.with_code_name(source, df, "category_id", "supplier_category")
    return df.select("item_id", "item_name", "supplier_name", "supplier_category")


def cross_border_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in each snapshot whose delivery and postal countries differ."""
    customers = extracts.extract_customers(SourceTables.from_folder(spark, data_dir))
    country_columns = ("delivery_country_name", "postal_country_name")
    cross_border_df = customers.filter("delivery_country_name != postal_country_name")
    return cross_border_df.select(
        "snapshot_date", "customer_id", "customer_name", *country_columns
    )


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who share a name within a snapshot. The mart treats them as one customer."""
    customers = SourceTables.from_folder(spark, data_dir).read("customer_snapshots")
    named_customers = customers.filter(isnotnull("customer_name"))
    counts_df = with_group_totals(
        named_customers, ["snapshot_date", "customer_name"], namesakes=count("*")
    )
    return counts_df.filter("namesakes > 1")


def served_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source cities used for customer deliveries, matching on city, state and country name."""
    source = SourceTables.from_folder(spark, data_dir)
    delivery_cities = extract_members(
        extract_dimension_updates(source, CITY), CITY, ["snapshot_date"]
    )
    join_keys = ["snapshot_date", *CITY_NAMES]
    cities = extracts.flatten_geography(source.read("place_snapshots"))
    return lookup(
        cities, delivery_cities.select(*join_keys, lit(True).alias("served")), join_keys
    ).fillna(False)


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer, product and supplier names from all snapshots, keeping duplicates."""
    return history.union_member_names(SourceTables.from_folder(spark, data_dir))


def customer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past or current customer's first-seen date and current version start, if any."""
    versions = materialize(
        history.customer_versions(SourceTables.from_folder(spark, data_dir))
    )
    first_seen_df = versions.groupBy("customer_name").agg(
        F.min("start_date").alias("known_since")
    )
    periods = versions.selectExpr("customer_name AS name", "start_date", "end_date")
    joined_df = first_seen_df.join(
        periods, expr("customer_name = name AND end_date IS NULL"), "left"
    )
    return joined_df.selectExpr(
        "customer_name", "known_since", "start_date AS current_since"
    )


def described_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales an initial load would write, denormalized with all six dimensions."""
    star = LiveStar(SourceTables.from_folder(spark, data_dir))
    enriched_facts = with_dimension_attributes(
        star.read(FACTS), star, ORDER_LOOKUP_COLUMNS
    )
    sales = lookup(enriched_facts, broadcast(star.read(CALENDAR_TABLE)), ["date_key"])
    return sales.select(
        "order_line_id", "date_value", *BUSINESS_NAMES, "total_after_tax"
    )


def sales_ranked_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales within each customer category by after-tax total, then by date."""
    return order_report.with_category_rank(
        _sales_with_customer_column(spark, data_dir, "category_name")
    )


def sales_with_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its customer's running mean after-tax total up to the sale date."""
    return order_report.with_running_mean(
        _sales_with_customer_column(spark, data_dir, "customer_name")
    )


def _read_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    headers = SourceTables.from_folder(spark, data_dir).read("order_headers")
    return headers.select("order_id", "order_date", *columns).distinct()


def _sales_with_customer_column(
    spark: SparkSession, data_dir: str, customer_column: str
) -> DataFrame:
    star = LiveStar(SourceTables.from_folder(spark, data_dir))
    sales = facts_with_customer(star, customer_column)
    return materialize(
        sales.select("order_line_id", customer_column, "date_key", "total_after_tax")
    )
