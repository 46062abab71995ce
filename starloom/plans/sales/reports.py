"""Summary reports over a persisted or live star schema.

Facts are pre-aggregated by surrogate key before a dimension join wherever that reduces the row
count. They are then grouped by name, since a member with history has several surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    grouping,
    lag,
    lit,
    struct,
    when,
)

from starloom.functions.dates import month_start_from_key
from starloom.functions.money import AMOUNT_SUM_TYPE, safe_ratio
from starloom.operators.calendar import CALENDAR_TABLE
from starloom.operators.windows import filter_top_ranked, with_rank
from starloom.plans.sales.live import facts_with_customer
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    FACTS,
    PRODUCT,
    SALESPERSON,
    SUPPLIER,
    with_dimension_attributes,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableProvider


def daily_totals(star: TableProvider) -> DataFrame:
    """Return the fact count and summed measures for each day that has facts."""
    totals = (
        star.read(FACTS)
        .groupBy("date_key")
        .agg(
            count("*").alias("fact_count"),
            F.sum("quantity").alias("quantity"),
            _sum_amount("total_before_tax"),
            _sum_amount("total_after_tax"),
        )
    )
    return (
        star.read(CALENDAR_TABLE)
        .select("date_key", "date_value", "day_name")
        .join(totals, "date_key")
    )


def sales_rollup_geography(star: TableProvider) -> DataFrame:
    """Roll up monthly sales by delivery city, state and country, with a grand total per month."""
    geo_columns = ["country_name", "state_name", "city_name"]
    totals = _aggregate_totals(
        _with_month(star.read(FACTS)), "month_start", CITY.key, CUSTOMER.key
    )
    enriched = with_dimension_attributes(
        totals, star, {CUSTOMER: ["customer_name"], CITY: geo_columns}
    )
    levels = [
        ["month_start", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    # A distinct count would shuffle every customer once per level. Flagging their first row in each
    # location takes one shuffle, and the flags are additive like the other measures.
    window = Window.partitionBy("month_start", "customer_name").orderBy(*geo_columns)
    first_row_flags = {
        f"_first_in_{level[-1]}": ~lag(struct(level))
        .over(window)
        .eqNullSafe(struct(level))
        for level in levels
    }
    customer_counts = [
        count(when(col(flag), col("customer_name"))) for flag in first_row_flags
    ]
    rolled_up = (
        enriched.withColumns(first_row_flags)
        .groupingSets(levels, "month_start", *geo_columns)
        .agg(
            _by_rollup_level(*map(lit, ("all", "country", "state", "city"))).alias(
                "geo_level"
            ),
            F.sum("fact_count").alias("fact_count"),
            _by_rollup_level(*customer_counts).alias("customer_count"),
            F.sum("quantity").alias("quantity"),
            _sum_amount("total_before_tax"),
            _sum_amount("total_after_tax"),
        )
    )
    leading_columns = ["month_start", "geo_level"]
    return rolled_up.select(
        *leading_columns,
        *(name for name in rolled_up.columns if name not in leading_columns),
    )


def sales_by_supplier_category(star: TableProvider) -> DataFrame:
    """Return each supplier category's sales and share of sales within each customer category."""
    facts = facts_with_customer(star, "category_name AS customer_category")
    totals = _aggregate_totals(facts, "customer_category", SUPPLIER.key)
    attributes = {SUPPLIER: ["supplier_name", "category_name AS supplier_category"]}
    enriched = with_dimension_attributes(totals, star, attributes)
    category_sales = enriched.groupBy("supplier_category", "customer_category").agg(
        F.sum("fact_count").alias("fact_count"),
        count_distinct("supplier_name").alias("supplier_count"),
        F.sum("quantity").alias("quantity"),
        _sum_amount("total_after_tax"),
    )
    category_total = F.sum("total_after_tax").over(
        Window.partitionBy("customer_category")
    )
    return category_sales.withColumn(
        "sales_share", safe_ratio(col("total_after_tax"), category_total)
    )


def top_products_per_category(star: TableProvider, top: int = 10) -> DataFrame:
    """Return the top products by pre-tax revenue per month and customer category, keeping ties."""
    facts = _with_month(facts_with_customer(star, "category_name"))
    totals = _aggregate_totals(facts, "month_start", "category_name", PRODUCT.key)
    enriched = with_dimension_attributes(totals, star, {PRODUCT: ["item_name"]})
    product_sales = enriched.groupBy("month_start", "category_name", "item_name").agg(
        _sum_amount("total_before_tax", "revenue"), F.sum("quantity").alias("quantity")
    )
    group_columns = ["month_start", "category_name"]
    return filter_top_ranked(
        materialize(product_sales), group_columns, "revenue", "product_rank", top
    )


def salesperson_monthly_ranking(star: TableProvider) -> DataFrame:
    """Rank logons by monthly after-tax revenue, adding prior-month revenue and a running total."""
    totals = _aggregate_totals(
        _with_month(star.read(FACTS)), "month_start", SALESPERSON.key
    )
    enriched = with_dimension_attributes(totals, star, {SALESPERSON: ["logon_name"]})
    monthly_sales = enriched.groupBy("logon_name", "month_start").agg(
        F.sum("fact_count").alias("fact_count"),
        _sum_amount("total_after_tax", "revenue"),
    )
    ranked = with_rank(
        materialize(monthly_sales),
        ["month_start"],
        ["revenue"],
        "month_rank",
        descending=True,
    )
    window = Window.partitionBy("logon_name").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return ranked.withColumns(
        {
            "previous_revenue": when(is_consecutive_month, lag("revenue").over(window)),
            "running_revenue": F.sum("revenue").over(window).cast(AMOUNT_SUM_TYPE),
        }
    )


def _by_rollup_level(
    overall: Column, country: Column, state: Column, city: Column
) -> Column:
    return (
        when(grouping("city_name") == 0, city)
        .when(grouping("state_name") == 0, state)
        .when(grouping("country_name") == 0, country)
        .otherwise(overall)
    )


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month_start", month_start_from_key("date_key"))


def _aggregate_totals(facts: DataFrame, *keys: str) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("quantity", "total_before_tax", "total_after_tax")
    ]
    return facts.groupBy(*keys).agg(count("*").alias("fact_count"), *sums)


def _sum_amount(column: str, alias: str | None = None) -> Column:
    return F.sum(column).cast(AMOUNT_SUM_TYPE).alias(alias or column)
