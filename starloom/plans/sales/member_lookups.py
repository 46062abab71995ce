"""Look up facts by customer, product, supplier, salesperson, city or day without a full scan.

The fact table is partitioned by day and sorted by customer within each partition. Every other
dimension has a copy sorted by its key, so Parquet statistics prune a lookup to a few pages per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.concurrency import map_concurrently
from starloom.functions.dates import date_from_key, key_of_day
from starloom.functions.money import AMOUNT_SUM_TYPE
from starloom.operators.derived import DerivedTable
from starloom.operators.dimensions import Dimension
from starloom.operators.joins import union_all
from starloom.operators.pruning import BatchIds
from starloom.plans.sales.facts import sort_within_days
from starloom.plans.sales.star import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SCHEMA,
    FACTS,
    ORDER_LOOKUP_COLUMNS,
    with_dimension_attributes,
)
from starloom.sources.warehouse import Warehouse


class MemberLookups:
    """Fact lookups on a persisted mart. They are always current, and fast for refreshed days."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._copies = {
            dimension: DerivedTable(
                warehouse, f"{FACTS}_by_{dimension.key}", "date_key", [FACTS]
            )
            for dimension in DIMENSIONS
            if dimension is not CUSTOMER
        }

    def refresh(self) -> None:
        """Update each sorted copy with the partitions loaded since the last refresh."""

        def refresh_copy(dimension: Dimension) -> None:
            self._copies[dimension].refresh(
                lambda date_keys: sort_within_days(
                    self._of(FACTS, date_keys), dimension
                )
            )

        map_concurrently(self._warehouse.spark, refresh_copy, self._copies)

    def facts_of(self, dimension: Dimension, **filters: str) -> DataFrame:
        """Return the facts for all dimension member versions matching the given column values."""
        members = self._warehouse.read(dimension.table)
        for column, value in filters.items():
            members = members.filter(col(column) == value)
        return BatchIds(members, dimension.key).narrow(self.sorted_by(dimension))

    def facts_on(self, order_date: date) -> DataFrame:
        """Return the facts for one order date."""
        return self._of(FACTS, [key_of_day(order_date)])

    def sorted_by(self, dimension: Dimension) -> DataFrame:
        """Read all facts from the dimension's sorted copy, using the fact table for stale days."""
        date_keys = self._warehouse.partitions(FACTS)
        if dimension not in self._copies:
            return self._of(FACTS, date_keys)
        sorted_copy = self._copies[dimension]
        stale_keys = sorted_copy.stale_partitions()
        fresh_keys = [key for key in date_keys if key not in stale_keys]
        return self._of(sorted_copy.table, fresh_keys).unionByName(
            self._of(FACTS, stale_keys)
        )

    def member_totals(self) -> DataFrame:
        """Aggregate the lookup results for each dimension member and each date that has facts."""
        daily_totals = _aggregate_by_key(self.sorted_by(CUSTOMER), "date_key")
        date_label = date_from_key("date_key").cast("string")
        totals_by_kind = [
            daily_totals.withColumns(
                {"member_kind": lit("date"), "member_name": date_label}
            )
        ]
        for dimension, columns in ORDER_LOOKUP_COLUMNS.items():
            totals = _aggregate_by_key(self.sorted_by(dimension), dimension.key)
            enriched = with_dimension_attributes(
                totals, self._warehouse, {dimension: columns}
            )
            kind = lit(dimension.table.removeprefix("dim_"))
            totals_by_kind.append(
                enriched.withColumns(
                    {"member_kind": kind, "member_name": col(columns[0])}
                )
            )
        group_columns = ("member_kind", "member_name", "state_name", "country_name")
        return (
            union_all(totals_by_kind)
            .groupBy(*group_columns)
            .agg(
                F.sum("facts").alias("fact_count"),
                F.min(date_from_key("first_day")).alias("first_date"),
                F.max(date_from_key("last_day")).alias("last_date"),
                F.sum("quantity").alias("quantity"),
                F.sum("total").cast(AMOUNT_SUM_TYPE).alias("total_after_tax"),
            )
        )

    def _of(self, table: str, date_keys: list) -> DataFrame:
        return self._warehouse.read_partitions(table, date_keys, if_absent=FACT_SCHEMA)


def _aggregate_by_key(facts: DataFrame, key: str) -> DataFrame:
    return facts.groupBy(key).agg(
        count("*").alias("facts"),
        F.min("date_key").alias("first_day"),
        F.max("date_key").alias("last_day"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_after_tax").alias("total"),
    )
