"""The star schema an initial load would produce, computed from the source and never persisted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from starloom.functions.conditions import any_of
from starloom.operators.calendar import CALENDAR_TABLE, build_calendar, date_span
from starloom.operators.dimensions import Dimension, extract_members
from starloom.operators.joins import lookup, deduplicate_by_key
from starloom.plans.sales import facts
from starloom.plans.sales.orders import (
    BUSINESS_NAMES,
    OrderFeed,
    OrderLookups,
    build_name_lookups,
    extract_lines,
    extract_orders,
    latest_snapshot_dates,
)
from starloom.plans.sales.star import (
    CUSTOMER,
    DIMENSIONS,
    FACTS,
    MEMBER_KEYS,
    ORDER_LOOKUP_COLUMNS,
    REJECTS,
    SALESPERSON,
    with_dimension_attributes,
    extract_dimension_updates,
    get_stage,
)
from starloom.sources.tables import SourceTables, filter_by_snapshot_date
from starloom.sources.warehouse import TableProvider

_DIMENSION_OF_TABLE = {dimension.table: dimension for dimension in DIMENSIONS}


class LiveStar:
    """The mart's tables as lazy DataFrames, for ad hoc reports or previewing a load.

    No surrogate keys are generated: each member uses the natural key that orders match on.
    """

    def __init__(self, source: SourceTables) -> None:
        self._source = source
        self._feed = OrderFeed.of(source)
        self._dates = latest_snapshot_dates(source)

    def read(self, table: str) -> DataFrame:
        """Return the facts, the rejects, the calendar or a dimension by table name."""
        if table == FACTS:
            return self.read_facts()
        if table == REJECTS:
            return facts.select_rejects(
                facts.price_and_validate(extract_orders(self._feed, self._lookups()))
            )
        if table == CALENDAR_TABLE:
            return build_calendar(
                self._source.spark, *date_span(self._feed.headers, "order_date")
            )
        return self._members(_DIMENSION_OF_TABLE[table])

    def read_facts(self, *customer_cols: str) -> DataFrame:
        """Return the facts with any requested customer dimension columns.

        The columns are joined to the customer lookup first, to avoid shuffling the facts for them.
        """
        lookups = self._lookups()
        # The keys duplicate the names, which would count twice against the broadcast budget.
        customers, items, people = (
            df.drop(*BUSINESS_NAMES)
            for df in (lookups.customers, lookups.items, lookups.people)
        )
        if customer_cols:
            customers = with_dimension_attributes(
                customers, self, {CUSTOMER: customer_cols}
            )
        extra_cols = customers.drop("customer_id", *MEMBER_KEYS).columns
        lines = extract_lines(self._feed, OrderLookups(customers, items, people))
        return facts.select_facts(facts.price_and_validate(lines), *extra_cols)

    def _members(self, dimension: Dimension) -> DataFrame:
        latest = self._dates[get_stage(dimension)]
        updates = filter_by_snapshot_date(
            extract_dimension_updates(self._source, dimension), latest
        )
        if dimension is SALESPERSON:
            updates = deduplicate_by_key(
                updates, ORDER_LOOKUP_COLUMNS[dimension], dimension.precedence
            )
        members = extract_members(updates, dimension)
        return members.select(
            _name_as_key(dimension).alias(dimension.key), *dimension.columns
        )

    def _lookups(self) -> OrderLookups:
        def add_key(df: DataFrame, dimension: Dimension) -> DataFrame:
            if dimension is not SALESPERSON:
                return df.withColumn(dimension.key, _name_as_key(dimension))
            join_keys = ORDER_LOOKUP_COLUMNS[dimension]
            return lookup(
                df,
                self._members(dimension).select(dimension.key, *join_keys),
                join_keys,
            )

        return facts.add_keys(build_name_lookups(self._source, self._dates), add_key)


def facts_with_customer(star: TableProvider, *columns: str) -> DataFrame:
    """Return stored or live facts with customer columns, like :func:`with_dimension_attributes`."""
    if isinstance(star, LiveStar):
        return star.read_facts(*columns)
    return with_dimension_attributes(star.read(FACTS), star, {CUSTOMER: columns})


def _name_as_key(dimension: Dimension) -> Column:
    key_cols = ORDER_LOOKUP_COLUMNS[dimension]
    if len(key_cols) == 1:
        return col(key_cols[0])
    return when(~any_of(map(isnull, key_cols)), struct(*key_cols))
