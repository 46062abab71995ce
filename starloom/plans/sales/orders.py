"""Deduplicate the order feed, filter it by date and enrich it with business names for staging."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    rank,
    row_number,
)

from starloom.concurrency import map_concurrently
from starloom.functions.dates import date_literal, is_in_dates, timestamp_literal
from starloom.operators.broadcasts import select_broadcast_tables
from starloom.operators.calendar import distinct_days
from starloom.operators.joins import (
    SALT_COLUMN,
    join_parent_columns,
    repartition_for_join,
    add_join_salt,
    salt_buckets_per_key,
    union_all,
)
from starloom.operators.pruning import BatchIds
from starloom.plans.sales import extracts
from starloom.sources.tables import SourceTables, filter_by_snapshot_date

ORDER_STAGE = "stage_orders"
MEASURES = ("quantity", "unit_price", "tax_rate")
CITY_NAMES = ("city_name", "state_name", "country_name")
BUSINESS_NAMES = (
    "customer_name",
    *CITY_NAMES,
    "item_name",
    "logon_name",
    "supplier_name",
)

RUN = "run"

_LINE_COLUMNS = ("order_id", "item_id", *MEASURES)
# Skew threshold: an order with more rows than this is not shuffled into a single task.
_MAX_GATHERED_LINES = 20_000

SnapshotDates = Mapping[extracts.Stage, date | None]


@dataclass(frozen=True)
class OrderFeed:
    """Raw order headers and lines. Delivery is at least once, so rows may have exact duplicates.

    ``pruned_lines``, if given, is a superset of ``lines`` that may include lines of other orders.
    It is cheaper to read and gives the same result once joined to the headers.
    """

    headers: DataFrame
    lines: DataFrame
    pruned_lines: DataFrame | None = None

    @classmethod
    def of(cls, source: SourceTables) -> OrderFeed:
        """Read the full order feed from the source."""
        return cls(*source.read_all("order_headers", "order_lines"))

    def distinct_orders(self, *columns: str) -> DataFrame:
        """Return one row per order, reading only these columns and deduplicating map-side first."""
        return self.headers.select("order_id", *columns).distinct()

    def distinct_lines(self, *columns: str) -> DataFrame:
        """Return one row per line, deduplicated as in :meth:`distinct_orders`."""
        return self.lines.select("order_line_id", *columns).distinct()

    def lines_with_orders(
        self, line_columns: Collection[str], order_columns: Collection[str]
    ) -> DataFrame:
        """Inner join deduplicated lines and orders, selecting the given columns from each."""
        lines = self.distinct_lines("order_id", *line_columns)
        return lines.join(self.distinct_orders(*order_columns), "order_id")

    def between(self, first: date | None, last: date | None) -> OrderFeed:
        """Filter to order dates from ``first`` to ``last`` inclusive; ``None`` is unbounded."""
        if first is None and last is None:
            return self
        return self._of_orders(_ordered_between(first, last))

    def days_between(self, first: date | None, last: date | None) -> list[date]:
        """Return the distinct order dates in a range, with bounds as in :meth:`between`."""
        return distinct_days(
            self.headers.filter(_ordered_between(first, last)), "order_date"
        )

    def of_lines(self, line_ids: DataFrame) -> OrderFeed:
        """Filter lines and headers to the given ``order_line_id`` and ``order_id`` values."""
        return OrderFeed(
            BatchIds(line_ids, "order_id").narrow(self.headers),
            BatchIds(line_ids, "order_line_id").narrow(self.lines),
        )

    def on_days(self, days: Collection[date]) -> OrderFeed:
        """Filter to the given order dates."""
        return self._of_orders(is_in_dates("order_date", days))

    def entered_before(self, cutoff: datetime) -> OrderFeed:
        """Filter to rows entered strictly before ``cutoff``."""
        is_before_cutoff = col("entered_at") < timestamp_literal(cutoff)
        return OrderFeed(
            self.headers.filter(is_before_cutoff), self.lines.filter(is_before_cutoff)
        )

    def end(self) -> datetime:
        """Return the smallest exclusive upper bound on the feed's ``entered_at`` values."""
        timestamps = self.headers.select("entered_at").union(
            self.lines.select("entered_at")
        )
        latest = timestamps.agg(F.max("entered_at")).first()[0]
        return latest + timedelta.resolution if latest else datetime.min

    def days_touched_since(self, cutoff: datetime | None) -> list[date]:
        """Return order dates with rows entered at or after ``cutoff``, or all dates if ``None``."""
        if cutoff is None:
            return distinct_days(self.headers, "order_date")
        is_new = col("entered_at") >= timestamp_literal(cutoff)
        with_new_lines = BatchIds(self.lines.filter(is_new), "order_id").narrow(
            self.headers
        )
        return distinct_days(
            self.headers.filter(is_new).unionByName(with_new_lines), "order_date"
        )

    def tallies(self) -> dict[date, str]:
        """Return each order date's row count and latest entry time, for change detection."""
        columns = ("order_id", "entered_at")
        order_stats = (
            self.headers.select(*columns)
            .union(self.for_joining().lines.select(*columns))
            .groupBy("order_id")
            .agg(count("*").alias("rows"), F.max("entered_at").alias("latest"))
        )
        dated_stats = order_stats.join(
            self.distinct_orders("order_date").dropna(), "order_id"
        )
        day_stats = concat_ws(" ", F.sum("rows"), F.max("latest"))
        return dict(dated_stats.groupBy("order_date").agg(day_stats).collect())

    def for_joining(self) -> OrderFeed:
        """Use ``pruned_lines`` if available; only safe for jobs that drop unmatched lines."""
        return (
            self
            if self.pruned_lines is None
            else OrderFeed(self.headers, self.pruned_lines)
        )

    def _of_orders(self, condition: Column) -> OrderFeed:
        """Filter headers by ``condition``, then lines by order ID, since lines have no date."""
        headers = self.headers.filter(condition)
        order_ids = BatchIds(headers, "order_id")
        return OrderFeed(
            headers,
            order_ids.narrow(self.lines),
            order_ids.prune(self.for_joining().lines),
        )


@dataclass(frozen=True)
class OrderLookups:
    """Lookup tables for the source IDs on an order, each with one row per ID.

    Attributes:
        customers: The customer and their delivery city, keyed by ``customer_id``.
        items: The product and its supplier, keyed by ``item_id``.
        people: The salesperson who took the order, keyed by ``salesperson_id``.
        run_of_order: Optional expression mapping an order's date to the run that applies to it.
            If given, the tables have one row per ID and ``run``.
    """

    customers: DataFrame
    items: DataFrame
    people: DataFrame
    run_of_order: Column | None = None


def latest_snapshot_dates(source: SourceTables) -> SnapshotDates:
    """Return the latest snapshot date of each stage's source table."""
    tables = [stage.source_table for stage in extracts.MEMBER_STAGES]
    return dict(
        zip(
            extracts.MEMBER_STAGES,
            map_concurrently(source.spark, source.latest_date, tables),
        )
    )


def build_name_lookups(
    source: SourceTables, snapshot_dates: SnapshotDates
) -> OrderLookups:
    """Build lookups from source IDs to business names, using the given snapshot of each table.

    Cities and suppliers are denormalized here, so the much larger order feed joins three tables
    instead of seven.
    """

    def read_snapshot(stage: extracts.Stage) -> DataFrame:
        return filter_by_snapshot_date(
            source.read(stage.source_table), snapshot_dates[stage]
        )

    cities = extracts.flatten_geography(source.read("place_snapshots"))
    customers = read_snapshot(extracts.CUSTOMER_STAGE).withColumnRenamed(
        "delivery_city_id", "city_id"
    )
    customers = customers.join(cities, ["snapshot_date", "city_id"], "left")
    people = read_snapshot(extracts.SALESPERSON_STAGE)
    items = read_snapshot(extracts.PRODUCT_STAGE)
    suppliers = read_snapshot(extracts.SUPPLIER_STAGE)
    items = join_parent_columns(
        items, "supplier_id", suppliers, "supplier_id", supplier_name="supplier_name"
    )
    return OrderLookups(
        customers.select("customer_id", "customer_name", *CITY_NAMES),
        items.select("item_id", "item_name", "supplier_name"),
        people.selectExpr("person_id AS salesperson_id", "logon_name"),
    )


def extract_lines(
    feed: OrderFeed, lookups: OrderLookups, keep_strays: bool = False
) -> DataFrame:
    """Return one row per line of a dated order, enriched with all lookup columns.

    With ``keep_strays``, lines of unknown or undated orders are kept with a null ``order_date``.
    """
    if keep_strays:
        return _extract(feed, lookups, "left")
    return _extract(feed.for_joining(), lookups, "inner")


def extract_orders(feed: OrderFeed, lookups: OrderLookups) -> DataFrame:
    """Build the order stage: :func:`extract_lines`, plus one row per dated order without lines."""
    return _extract(feed.for_joining(), lookups, "right")


def extract_order_ids(feed: OrderFeed) -> DataFrame:
    """Return only the IDs and dates of the :func:`extract_orders` rows, skipping the lookups."""
    return _with_placeholder_lines(feed.distinct_lines("order_id"), feed).join(
        feed.distinct_orders("order_date").dropna(), "order_id"
    )


def _extract(feed: OrderFeed, lookups: OrderLookups, how: str) -> DataFrame:
    """Join deduplicated lines to dated orders with join type ``how`` and add the lookup columns."""
    run_columns = {} if lookups.run_of_order is None else {RUN: lookups.run_of_order}
    people, items = lookups.people, lookups.items
    if run_columns:
        # Most items are the same from run to run, so this stays near the size of one run's table.
        items = items.groupBy(items.drop(RUN).columns).agg(
            collect_set(RUN).alias("_runs")
        )
    # Prefer broadcasting items, which avoids shuffling lines; people only join the far fewer orders.
    broadcast_items, broadcast_people = select_broadcast_tables(
        items, people, in_order=True
    )
    orders = (
        feed.distinct_orders("order_date", "customer_id", "salesperson_id")
        .filter(isnotnull("order_id") & isnotnull("order_date"))
        .withColumns(run_columns)
    )
    if broadcast_people:
        orders = orders.join(
            broadcast(people), ["salesperson_id", *run_columns], "left"
        )
    else:
        orders = _join_skewed_lookup(
            orders, people, feed, "salesperson_id", *run_columns
        )
    orders = _join_skewed_lookup(
        orders, lookups.customers, feed, "customer_id", *run_columns
    )
    orders = orders.drop("salesperson_id", "customer_id")

    line_count, max_order_lines = (0, 0) if how == "left" else _line_counts(feed)
    partition_by_order = how != "left" and max_order_lines <= _MAX_GATHERED_LINES
    if partition_by_order:
        lines = feed.lines.select("order_line_id", *_LINE_COLUMNS).filter(
            isnotnull("order_id")
        )
    else:
        lines = feed.distinct_lines(*_LINE_COLUMNS)
    # Shuffle by item while the lines are still narrow, unless the lookup needs the order's run.
    join_items_first = not (broadcast_items or run_columns)
    if join_items_first:
        lines, items = _salt_hot_items(lines, items, feed)
        if partition_by_order:
            lines = _deduplicate_lines(lines, line_count, _item_join_key(items))
        lines = _with_items(lines, items)
    if partition_by_order and join_items_first:
        lines = repartition_for_join(lines, line_count, "order_id")
    elif partition_by_order:
        lines = _deduplicate_lines(lines, line_count, ["order_id"])
    elif how == "right":
        lines = _with_placeholder_lines(lines, feed)
        how = "inner"
    # Use a sort-merge join: the sides are comparable in size, and a broadcast would limit parallelism.
    joined = lines.join(orders.hint("merge"), "order_id", how)
    if broadcast_items:
        joined = _with_items(joined, broadcast(items))
    elif run_columns:
        joined = _with_items(*_salt_hot_items(joined, items, feed))

    leading_columns = [
        "order_id",
        "order_line_id",
        "order_date",
        *MEASURES,
        *BUSINESS_NAMES,
    ]
    output_columns = joined.drop("item_id", "_runs", *run_columns).columns
    return joined.select(
        sorted(
            output_columns,
            key=[*leading_columns, *orders.columns, *items.columns].index,
        )
    )


def _join_skewed_lookup(
    orders: DataFrame, lookup: DataFrame, feed: OrderFeed, key: str, *extra_keys: str
) -> DataFrame:
    """Left join a lookup to the orders, salting hot keys to spread them across tasks."""
    salt_buckets = salt_buckets_per_key(feed.headers, key)
    if salt_buckets is None:
        return orders.join(lookup, [key, *extra_keys], "left")
    orders, lookup = add_join_salt(orders, lookup, salt_buckets, "order_id")
    return orders.join(lookup, [key, *extra_keys, SALT_COLUMN], "left").drop(
        SALT_COLUMN
    )


def _line_counts(feed: OrderFeed) -> tuple[int, int]:
    """Return the total number of line rows with an order ID and the maximum for any one order."""
    counts = feed.lines.select("order_id").dropna().groupBy("order_id").count()
    total, max_per_order = counts.agg(F.sum("count"), F.max("count")).first()
    return total or 0, max_per_order or 0


def _deduplicate_lines(
    lines: DataFrame, line_count: int, join_keys: list[str]
) -> DataFrame:
    """Deduplicate lines using the shuffle and sort that a join on ``join_keys`` already needs."""
    window = Window.partitionBy(join_keys).orderBy(lines.drop(*join_keys).columns)
    is_first = row_number().over(window) == rank().over(window)
    repartitioned = repartition_for_join(lines, line_count, *join_keys)
    return (
        repartitioned.withColumn("_is_first", is_first)
        .filter("_is_first")
        .drop("_is_first")
    )


def _with_placeholder_lines(lines: DataFrame, feed: OrderFeed) -> DataFrame:
    """Add a null placeholder line for each order in the feed that has no lines.

    An outer join from orders to lines would be equivalent, but Spark could not split the skewed
    partition when one order has a large share of the lines.
    """
    order_ids = feed.headers.selectExpr("order_id", "false AS is_line").union(
        feed.lines.selectExpr("order_id", "true AS is_line")
    )
    order_flags = order_ids.groupBy("order_id").agg(
        bool_or("is_line").alias("has_lines")
    )
    placeholders = order_flags.filter("NOT has_lines").select("order_id")
    return union_all([lines, placeholders])


def _salt_hot_items(
    df: DataFrame, items: DataFrame, feed: OrderFeed
) -> tuple[DataFrame, DataFrame]:
    salt_buckets = salt_buckets_per_key(feed.lines, "item_id")
    return (
        (df, items)
        if salt_buckets is None
        else add_join_salt(df, items, salt_buckets, "order_line_id")
    )


def _item_join_key(items: DataFrame) -> list[str]:
    return ["item_id", SALT_COLUMN] if SALT_COLUMN in items.columns else ["item_id"]


def _with_items(df: DataFrame, items: DataFrame) -> DataFrame:
    key_aliases = {key: f"_of_item_{key}" for key in _item_join_key(items)}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if "_runs" in items.columns:
        join_conditions.append(array_contains("_runs", col(RUN)))
    df = df.join(items.withColumnsRenamed(key_aliases), join_conditions, "left")
    return df.drop(SALT_COLUMN, *key_aliases.values())


def _ordered_between(first: date | None, last: date | None) -> Column:
    return col("order_date").between(
        *map(date_literal, (first or date.min, last or date.max))
    )
