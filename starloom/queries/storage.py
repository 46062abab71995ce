"""Table write strategies: append, upsert, clustered write and sorted write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
)

from starloom.functions.dates import date_literal, month_start
from starloom.functions.money import sum_or_zero
from starloom.operators import layout
from starloom.operators.calendar import distinct_days
from starloom.sources.tables import SourceTables, create_literal_df
from starloom.sources.warehouse import Warehouse


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order lines by entry month, reporting rows written and table totals after each batch."""
    lines = SourceTables.from_folder(spark, data_dir).read("order_lines")
    warehouse = Warehouse.temporary(spark)
    batch_metrics = []
    for month in distinct_days(lines, month_start("entered_at")):
        start, end = (
            add_months(date_literal(month), n).cast("timestamp_ntz") for n in (0, 1)
        )
        batch = lines.filter((col("entered_at") >= start) & (col("entered_at") < end))
        with warehouse.load() as load:
            write_result = load.append("order_lines", batch)
        table_totals = warehouse.read("order_lines").agg(
            count("*"), sum_or_zero("quantity", "bigint")
        )
        batch_metrics.append((month, write_result.row_count, *table_totals.first()))
    schema = "batch_month date, rows_written bigint, rows_after bigint, quantity_after bigint"
    return create_literal_df(spark, batch_metrics, schema)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stock item snapshots in order and return the latest record for each item."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for snapshot_date in source.snapshot_dates("stock_item_snapshots") or [None]:
        batch = source.snapshot("stock_item_snapshots", snapshot_date)
        layout.merge_into(warehouse, "stock_items", batch, ["item_id"])
    return warehouse.read("stock_items")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines clustered for lookups by item and order, then aggregate the table by item."""
    lines = SourceTables.from_folder(spark, data_dir).read("order_lines")
    warehouse = Warehouse.temporary(spark)
    # The row index within the source file distinguishes even exact duplicates.
    row_index = col("_metadata.row_index")
    clustered_df = layout.write_clustered(
        warehouse, "order_lines", lines, ["item_id", "order_id"], row_index
    )
    return clustered_df.groupBy("item_id").agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders with row numbers, sorted by date, descending customer and ID. Nulls sort lowest."""
    headers = SourceTables.from_folder(spark, data_dir).read("order_headers")
    orders = headers.select("order_id", "order_date", "customer_id").distinct()
    order_by = [
        asc_nulls_first("order_date"),
        desc_nulls_last("customer_id"),
        "order_id",
    ]
    warehouse = Warehouse.temporary(spark)
    return layout.write_sorted(warehouse, "orders", orders, order_by, "row_position")
