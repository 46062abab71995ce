"""Order value reports built from the order feed alone, so they include rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from starloom.functions.dates import month_start
from starloom.functions.money import AMOUNT_SUM_TYPE, safe_ratio, sum_or_zero
from starloom.operators.calendar import date_span, generate_date_range
from starloom.operators.joins import lookup
from starloom.operators.windows import add_known, with_window_measures, sum_before
from starloom.plans.sales.orders import OrderFeed
from starloom.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def daily_sales_trend(feed: OrderFeed) -> DataFrame:
    """Return order value per calendar day, with month-to-date and trailing 7-day totals."""
    daily = (
        _lines_with_value(feed, "order_date")
        .groupBy("order_date")
        .agg(count("*").alias("lines"), F.sum("value").alias("value"))
    )
    # Explode each day into the seven dates it contributes to, avoiding an unpartitioned window.
    week_ahead = sequence("order_date", date_add("order_date", _DAYS_PER_WEEK - 1))
    exploded = daily.withColumn("date_value", explode(week_ahead))
    days = generate_date_range(
        daily.sparkSession, *date_span(feed.headers, "order_date"), "date_value"
    )
    is_order_date = col("order_date") == col("date_value")
    totals = (
        days.join(exploded, "date_value", "left")
        .groupBy("date_value")
        .agg(
            sum_or_zero(when(is_order_date, col("lines")), "bigint").alias(
                "line_count"
            ),
            sum_or_zero(when(is_order_date, col("value")), AMOUNT_SUM_TYPE).alias(
                "amount"
            ),
            sum_or_zero("value", AMOUNT_SUM_TYPE).alias("trailing_week"),
        )
    )
    month_window = Window.partitionBy(month_start("date_value")).orderBy("date_value")
    month_to_date = F.sum("amount").over(month_window).alias("month_to_date")
    return totals.select(
        "date_value", "line_count", "amount", month_to_date, "trailing_week"
    )


def customer_revenue_concentration(feed: OrderFeed) -> DataFrame:
    """Rank customers by descending revenue, with cumulative revenue and share including ties."""
    by_customer = _lines_with_value(feed, "customer_id").groupBy("customer_id")
    customers = materialize(
        by_customer.agg(F.sum("value").cast(AMOUNT_SUM_TYPE).alias("revenue"))
    )
    revenue_groups = customers.groupBy("revenue").agg(
        count("*").alias("tied"), F.sum("revenue").alias("tied_revenue")
    )
    cumulative = with_window_measures(
        revenue_groups,
        [],
        [desc("revenue")],
        richer=sum_before("tied"),
        richer_revenue=sum_before("tied_revenue"),
    )
    running_total = add_known(col("richer_revenue"), col("tied_revenue")).cast(
        AMOUNT_SUM_TYPE
    )
    rankings = cumulative.select(
        "revenue",
        add_known(col("richer"), lit(1)).alias("revenue_rank"),
        running_total.alias("running_revenue"),
        safe_ratio(running_total, customers.agg(F.sum("revenue")).scalar()).alias(
            "running_share"
        ),
    )
    return lookup(customers, rankings, ["revenue"])


def _lines_with_value(feed: OrderFeed, header_column: str) -> DataFrame:
    """Return one order header column and the pre-tax ``value`` per line, dropping nulls."""
    lines = feed.lines_with_orders(["quantity", "unit_price"], [header_column])
    value = col("quantity") * col("unit_price")
    return lines.dropna().select(header_column, value.alias("value"))
