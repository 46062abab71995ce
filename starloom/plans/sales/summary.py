"""An incrementally refreshed summary table of sales by month, product and customer category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from starloom.functions.dates import parse_date_key, month_start_from_key
from starloom.functions.money import AMOUNT_SUM_TYPE
from starloom.operators.derived import DerivedTable
from starloom.operators.layout import rebalance_for_write
from starloom.plans.sales.star import (
    CUSTOMER,
    FACT_SCHEMA,
    FACTS,
    PRODUCT,
    REJECTS,
    join_dimensions,
    with_first_key,
)
from starloom.sources.warehouse import Warehouse

MONTHLY_SALES = "monthly_sales"
SUMMARY_GROUP = ("month_start", "item_name", "category_name")


def refresh_monthly_sales(warehouse: Warehouse) -> list[date]:
    """Recompute and return the months with any day loaded since the last refresh.

    Distinct customer counts are not additive, so a month is always rebuilt from all of its facts.
    """

    def aggregate_months(months: list[str]) -> DataFrame:
        date_keys = [
            key for key in warehouse.partitions(FACTS) if _month_of(key) in months
        ]
        facts = warehouse.read_partitions(FACTS, date_keys, if_absent=FACT_SCHEMA)
        products = with_first_key(warehouse, PRODUCT, "product")
        customers = with_first_key(warehouse, CUSTOMER, "customer")
        tables_by_key = {
            PRODUCT.key: products.select(PRODUCT.key, "product"),
            CUSTOMER.key: customers.select(CUSTOMER.key, "customer", "category_name"),
        }
        enriched = join_dimensions(facts, tables_by_key).withColumn(
            "month_start", month_start_from_key("date_key")
        )
        totals = enriched.groupBy("month_start", "product", "category_name").agg(
            count("*").alias("fact_count"),
            count_distinct("customer").alias("customer_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_after_tax").cast(AMOUNT_SUM_TYPE).alias("total_after_tax"),
        )
        product_names = products.select(col(PRODUCT.key).alias("product"), "item_name")
        named_totals = join_dimensions(totals, {"product": product_names})
        measures = named_totals.drop("product", *SUMMARY_GROUP).columns
        return rebalance_for_write(
            named_totals.select(*SUMMARY_GROUP, *measures), "month_start"
        )

    summary = DerivedTable(
        warehouse, MONTHLY_SALES, "month_start", (FACTS, REJECTS), _month_of
    )
    return [date.fromisoformat(month) for month in summary.refresh(aggregate_months)]


def _month_of(date_key: str) -> str:
    return parse_date_key(int(date_key)).replace(day=1).isoformat()
