"""Pre-load data quality checks on the sales source and post-load reconciliation of the mart."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.concurrency import map_concurrently
from starloom.errors import EmptyExtract
from starloom.functions.conditions import any_of
from starloom.functions.dates import date_key
from starloom.functions.money import AMOUNT_SUM_TYPE, sum_or_zero
from starloom.functions.text import stored_length
from starloom.operators.calendar import distinct_days, generate_date_range
from starloom.operators.joins import union_all
from starloom.plans.sales.extracts import (
    ADDRESS_WIDTHS,
    MEMBER_STAGES,
    PLACE_WIDTHS,
    write_stage,
)
from starloom.plans.sales.orders import ORDER_STAGE, OrderFeed, extract_order_ids
from starloom.plans.sales.star import FACTS, KEY_OF_TABLE
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import TableProvider, Warehouse

# Column widths by source table. Addresses are reported once per place, not once per customer.
_SOURCE_WIDTHS = {
    stage.source_table: {
        column: width
        for column, width in stage.widths.items()
        if column not in ADDRESS_WIDTHS
    }
    for stage in MEMBER_STAGES
} | {"place_snapshots": PLACE_WIDTHS}

# The foreign keys that the extracts join on, as {table: {column: parent table}}.
SOURCE_FOREIGN_KEYS = {
    "order_lines": {"order_id": "order_headers", "item_id": "stock_item_snapshots"},
    "order_headers": {
        "customer_id": "customer_snapshots",
        "salesperson_id": "people_snapshots",
    },
    "customer_snapshots": {
        "category_id": "code_lists",
        "delivery_city_id": "place_snapshots",
        "postal_city_id": "place_snapshots",
    },
    "stock_item_snapshots": {
        "color_id": "code_lists",
        "supplier_id": "supplier_snapshots",
    },
    "supplier_snapshots": {"category_id": "code_lists"},
}


def profile_tables(source: SourceTables, tables: Iterable[str]) -> DataFrame:
    """Return exact counts of each table's rows, distinct rows, distinct ids and rows with nulls."""

    def profile_table(table: str) -> DataFrame:
        df = source.read(table)
        row_counts_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
        incomplete_count = when(any_of(map(isnull, df.columns)), col("copies"))
        return row_counts_df.agg(
            lit(table).alias("table_name"),
            sum_or_zero("copies", "bigint").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
            sum_or_zero(incomplete_count, "bigint").alias("incomplete_rows"),
        )

    return union_all(map_concurrently(source.spark, profile_table, tables))


def find_overlong_values(source: SourceTables) -> DataFrame:
    """Find strings in any snapshot that exceed the width of their staging column."""
    extracts = {stage.source_table: stage.extract for stage in MEMBER_STAGES}

    def check_lengths(table: str) -> DataFrame:
        df = extracts[table](source) if table in extracts else source.read(table)
        lengths_df = df.select(
            lit(table).alias("table_name"),
            "snapshot_date",
            col(source.read(table).columns[0]).alias("row_id"),
            inline(_text_lengths(_SOURCE_WIDTHS[table])),
        )
        return lengths_df.filter("text_length > max_length")

    return union_all(map_concurrently(source.spark, check_lengths, _SOURCE_WIDTHS))


def count_foreign_key_violations(source: SourceTables) -> DataFrame:
    """Count the null and orphaned references for each foreign key in the source.

    Snapshot tables use their latest snapshot. Child rows are pre-aggregated by key before the join
    to the parent table.
    """
    parents = {
        parent
        for foreign_keys in SOURCE_FOREIGN_KEYS.values()
        for parent in foreign_keys.values()
    }
    tables = sorted(parents | SOURCE_FOREIGN_KEYS.keys())

    def read_current(table: str) -> DataFrame:
        df = source.read(table)
        if "snapshot_date" in df.columns:
            return source.snapshot(table)
        return df.select(df.columns[0], *SOURCE_FOREIGN_KEYS.get(table, ())).distinct()

    table_dfs = dict(zip(tables, map_concurrently(source.spark, read_current, tables)))

    def audit_foreign_key(table: str, column: str, parent: str) -> DataFrame:
        key_counts_df = (
            table_dfs[table]
            .groupBy(col(column).alias("id"))
            .agg(count("*").alias("rows"))
        )
        parent_keys_df = table_dfs[parent].selectExpr(
            f"{table_dfs[parent].columns[0]} AS parent_id"
        )
        is_orphan = isnotnull("id") & isnull("parent_id")
        return key_counts_df.join(parent_keys_df, expr("id = parent_id"), "left").agg(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            sum_or_zero("rows", "bigint").alias("row_count"),
            sum_or_zero(when(isnull("id"), col("rows")), "bigint").alias("null_count"),
            sum_or_zero(when(is_orphan, col("rows")), "bigint").alias("orphan_count"),
            count_if(is_orphan).alias("orphan_ids"),
        )

    foreign_keys = SOURCE_FOREIGN_KEYS.items()
    return union_all(
        [
            audit_foreign_key(table, *key)
            for table, columns in foreign_keys
            for key in columns.items()
        ]
    )


def extract_size_per_day(feed: OrderFeed, warehouse: Warehouse) -> DataFrame:
    """Return the staged row count or extract error code for each day in the feed's date range.

    The full range is staged once. The first day with no rows is then extracted on its own, and its
    error code is reported for every empty day. Counts come from the staging table as it stands
    after that failure.
    """

    def try_stage(batch: OrderFeed) -> int | None:
        try:
            write_stage(warehouse, ORDER_STAGE, extract_order_ids(batch))
        except EmptyExtract as error:
            return error.code
        return None

    def read_staged() -> DataFrame:
        return warehouse.read(ORDER_STAGE, if_absent=extract_order_ids(feed).schema)

    error_code = try_stage(feed)
    days = distinct_days(read_staged(), "order_date")
    gap_starts = [
        day + timedelta(1)
        for day, next_day in pairwise(days)
        if (next_day - day).days > 1
    ]
    if gap_starts:
        error_code = try_stage(feed.on_days(gap_starts[:1]))

    daily_counts_df = (
        read_staged()
        .groupBy("order_date")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("staged_rows"),
        )
    )
    date_spine_df = generate_date_range(
        warehouse.spark, min(days, default=None), max(days, default=None), "order_date"
    )
    is_failed = col("staged_rows") == 0
    status_cols = {
        "status": when(is_failed, "failed").otherwise("ok"),
        "error_code": when(is_failed, error_code).cast("int"),
    }
    return (
        date_spine_df.join(daily_counts_df, "order_date", "left")
        .fillna(0)
        .withColumns(status_cols)
    )


def reconcile(feed: OrderFeed, star: TableProvider) -> DataFrame:
    """Reconcile row counts and amounts between source lines and the fact table by order date.

    Lines of unknown and undated orders are listed under a null date.
    """
    lines = feed.lines.groupBy(
        "order_line_id", "order_id", "quantity", "unit_price"
    ).count()
    source_totals_df = (
        lines.join(feed.distinct_orders("order_date"), "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.sum("count").alias("delivered_rows"),
            count("*").alias("source_lines"),
            sum_or_zero(expr("quantity * unit_price"), AMOUNT_SUM_TYPE).alias(
                "source_amount"
            ),
        )
    )
    fact_totals_df = (
        star.read(FACTS)
        .groupBy("date_key")
        .agg(count("*").alias("facts"), F.sum("total_before_tax").alias("amount"))
    )
    fact_lines = coalesce("facts", lit(0))
    fact_amount = coalesce("amount", lit(0)).cast(AMOUNT_SUM_TYPE)
    return source_totals_df.join(
        fact_totals_df, date_key("order_date") == col("date_key"), "left"
    ).select(
        "order_date",
        "delivered_rows",
        "source_lines",
        fact_lines.alias("fact_lines"),
        (col("source_lines") - fact_lines).alias("missing_lines"),
        "source_amount",
        fact_amount.alias("fact_amount"),
        (col("source_amount") - fact_amount)
        .cast(AMOUNT_SUM_TYPE)
        .alias("missing_amount"),
    )


def star_usage(star: TableProvider) -> DataFrame:
    """Count the total and used rows of each table in the star schema.

    A dimension row is used if a fact references it, and a fact if all its foreign keys resolve.
    """
    facts = resolved_df = star.read(FACTS)
    usage_dfs = []
    for table, key in KEY_OF_TABLE.items():
        dim_keys_df = star.read(table).select(key)
        used_keys_df = facts.select(key).distinct().withColumn("used", lit(True))
        usage_dfs.append(
            _count_usage(
                table, dim_keys_df.join(used_keys_df, key, "left"), col("used")
            )
        )
        resolved_df = resolved_df.join(
            dim_keys_df.withColumn(table, lit(True)), key, "left"
        )
    return union_all(
        [
            *usage_dfs,
            _count_usage(FACTS, resolved_df, ~any_of(map(isnull, KEY_OF_TABLE))),
        ]
    )


def _count_usage(table: str, df: DataFrame, is_used: Column) -> DataFrame:
    return df.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        count_if(is_used).alias("used_count"),
    )


def _text_lengths(widths: Mapping[str, int]) -> Column:
    return array(
        [
            struct(
                lit(column).alias("column_name"),
                stored_length(column).alias("text_length"),
                lit(width).alias("max_length"),
            )
            for column, width in widths.items()
        ]
    )
