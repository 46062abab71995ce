"""Streaming jobs for the order feed, which contains duplicate, late and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.functions.dates import key_of_day
from starloom.operators.calendar import distinct_days, extend_calendar
from starloom.operators.joins import union_all
from starloom.operators.layout import append_compacting, rebalance_for_write
from starloom.operators.pruning import BatchIds
from starloom.plans.sales import facts
from starloom.plans.sales.key_maps import to_single_day_ranges
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.orders import BUSINESS_NAMES, OrderFeed, extract_lines
from starloom.plans.sales.star import FACT_SCHEMA, FACTS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import LoadTransaction, Warehouse
from starloom.streaming.batches import into_warehouse
from starloom.streaming.memory import BucketedStateTable, deduplicate_new_records

REJECTED_LINES = "refused_lines"
COUNTED_ORDERS = "counted_orders"
DAILY_ORDERS = "daily_orders"
ARRIVED_ORDERS = "arrived_orders"
ARRIVED_LINES = "arrived_lines"
MATCHED_LINES = "stage_matched_lines"


def load_facts(lines: DataFrame, mart: Mart) -> DataStreamWriter:
    """Append each incoming order line to the fact table or the rejects table exactly once.

    The mart's dimensions must already be loaded, and its source must contain the order headers.
    Deduplication reads only the fact partitions for the batch's order dates.
    """
    warehouse = mart.warehouse

    def apply_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        all_headers = mart.source.read("order_headers")
        headers = materialize(BatchIds(batch_df, "order_id").narrow(all_headers))
        order_dates = distinct_days(headers, "order_date")
        rejected_state = BucketedStateTable(txn, REJECTED_LINES, "order_line_id")
        existing_facts = warehouse.read_partitions(
            FACTS, map(key_of_day, order_dates), if_absent=FACT_SCHEMA
        )
        loaded_lines = BatchIds(batch_df, "order_line_id").narrow(existing_facts)
        feed = OrderFeed(
            headers,
            deduplicate_new_records(
                batch_df, "order_line_id", loaded_lines, rejected_state.recall(batch_df)
            ),
        )

        staged_lines = extract_lines(
            feed, mart.runs.serving(to_single_day_ranges(order_dates)), keep_strays=True
        )
        validated_lines = materialize(
            facts.price_and_validate(staged_lines).drop(*BUSINESS_NAMES)
        )
        extend_calendar(
            warehouse, min(order_dates, default=None), max(order_dates, default=None)
        )
        new_facts = facts.repartition_and_sort(facts.select_facts(validated_lines))
        run_concurrently(
            warehouse.spark,
            lambda: append_compacting(txn, FACTS, new_facts, "date_key"),
            lambda: rejected_state.add(facts.select_rejects(validated_lines)),
        )
        txn.marks |= mart.runs.claim(to_single_day_ranges(order_dates))

    return into_warehouse(lines, warehouse, FACTS, apply_batch)


def count_daily_orders(headers: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the order count, late order count and maximum delay by order date and salesperson.

    Each batch overwrites only the date partitions for which it has new orders.
    """
    group_cols = ["order_date", "salesperson_id"]

    def apply_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        order_state = BucketedStateTable(txn, COUNTED_ORDERS, "order_id")
        new_orders = order_state.add(
            deduplicate_new_records(batch_df, "order_id", order_state.recall(batch_df))
        )
        increments = new_orders.selectExpr(
            *group_cols,
            "1L AS order_count",
            "bigint(delay > 0) AS late_count",
            "delay AS max_delay_days",
        )
        order_dates = distinct_days(new_orders, "order_date")
        existing_counts = warehouse.read_partitions(
            DAILY_ORDERS, order_dates, if_absent=increments.schema
        )
        updated_counts = (
            increments.unionByName(existing_counts)
            .groupBy(group_cols)
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("late_count").alias("late_count"),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        txn.replace_partitions(
            DAILY_ORDERS,
            rebalance_for_write(updated_counts, "order_date"),
            "order_date",
        )

    delay_days = datediff(col("entered_at").cast("date"), "order_date").alias("delay")
    dated_orders = headers.filter(isnotnull("order_date")).select(
        "order_id", *group_cols, delay_days
    )
    return into_warehouse(dated_orders, warehouse, DAILY_ORDERS, apply_batch)


def match_lines_to_orders(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse, within_hours: int = 24
) -> DataStreamWriter:
    """Join lines to their orders and stage the pairs entered at most ``within_hours`` apart.

    A pair is staged in the batch where its second side arrives. A line that arrives before its
    order is buffered in full; for all other lines, only the IDs are stored for deduplication.
    """
    combined_stream = union_all(
        [
            lines.select(
                "order_line_id", "order_id", "item_id", "quantity", "entered_at"
            ),
            headers.selectExpr(
                "order_id", "order_date", "customer_id", "entered_at AS ordered_at"
            ),
        ]
    ).filter(isnotnull("order_id"))
    within_interval = f"abs(entered_at - ordered_at) <= INTERVAL {within_hours} HOURS"
    line_cols = ("item_id", "quantity", "entered_at")
    order_cols = ("order_date", "customer_id", "ordered_at")

    def apply_batch(txn: LoadTransaction, batch_df: DataFrame) -> None:
        order_state = BucketedStateTable(txn, ARRIVED_ORDERS, "order_id")
        line_state = BucketedStateTable(txn, ARRIVED_LINES, "order_id")
        existing_orders, existing_lines = map_concurrently(
            warehouse.spark,
            lambda state: state.recall(batch_df),
            [order_state, line_state],
        )
        is_line = isnotnull("order_line_id")
        batch_orders = batch_df.filter(~is_line).select("order_id", *order_cols)
        new_orders = order_state.add(
            deduplicate_new_records(batch_orders, "order_id", existing_orders)
        )
        known_orders = (
            new_orders
            if existing_orders is None
            else new_orders.unionByName(existing_orders)
        )
        new_lines = deduplicate_new_records(
            batch_df.filter(is_line).drop(*order_cols), "order_line_id", existing_lines
        )

        joined_df = materialize(new_lines.join(known_orders, "order_id", "left"))
        buffered_cols = [
            when(isnull("ordered_at"), col(name)).alias(name) for name in line_cols
        ]
        state_updates = joined_df.select("order_line_id", "order_id", *buffered_cols)
        if existing_lines is not None:
            joined_df = joined_df.unionByName(
                existing_lines.join(new_orders, "order_id")
            )
        matched_df = joined_df.filter(within_interval).select(
            "order_line_id",
            "order_id",
            "order_date",
            "customer_id",
            "item_id",
            "quantity",
        )
        run_concurrently(
            warehouse.spark,
            lambda: line_state.add(state_updates),
            lambda: append_compacting(txn, MATCHED_LINES, matched_df),
        )

    return into_warehouse(combined_stream, warehouse, MATCHED_LINES, apply_batch)
