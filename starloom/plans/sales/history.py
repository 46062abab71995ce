"""Change detection across snapshots, and point-in-time lookups by order date.

A window partitioned by member or id holds at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_sub,
    explode,
    expr,
    isnotnull,
    lag,
    sequence,
    struct,
    unix_date,
    when,
)

from starloom.functions.conditions import differs
from starloom.functions.dates import date_literal
from starloom.functions.money import sum_or_zero
from starloom.functions.text import fold_name
from starloom.operators.dimensions import current_rows, history_from_snapshots
from starloom.operators.joins import lookup, union_all
from starloom.operators.windows import with_group_totals
from starloom.plans.sales.extracts import extract_customers
from starloom.plans.sales.star import CUSTOMER
from starloom.sources.scratch import materialize
from starloom.sources.tables import SourceTables, create_literal_df

# Member kinds identified by a single name, mapped to their snapshot table and name column.
NAMED_MEMBERS = {
    "customer": ("customer_snapshots", "customer_name"),
    "product": ("stock_item_snapshots", "item_name"),
    "supplier": ("supplier_snapshots", "supplier_name"),
}


def detect_changed_rows(
    source: SourceTables, table: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return rows that differ from the row with the same id in the table's previous snapshot.

    ``seen_without_nulls`` is false where a comparison by ``<>`` would have missed the change.
    """
    df = source.read(table)
    id_col = df.columns[0]
    date_pairs = create_literal_df(
        source.spark,
        pairwise(source.snapshot_dates(table)),
        "previous date, snapshot_date date",
    )
    window = Window.partitionBy(id_col).orderBy("snapshot_date")
    lagged = df.withColumn(
        "before", lag(struct("snapshot_date", *compare_cols)).over(window)
    )
    consecutive = lagged.join(date_pairs, "snapshot_date").filter(
        "before.snapshot_date = previous"
    )

    value_pairs = {name: (col("before")[name], col(name)) for name in compare_cols}
    changed_cols = [when(differs([pair]), name) for name, pair in value_pairs.items()]
    return consecutive.filter(differs(value_pairs.values())).select(
        id_col,
        "snapshot_date",
        concat_ws(",", *changed_cols).alias("changed_columns"),
        differs(value_pairs.values(), null_safe=False).alias("seen_without_nulls"),
    )


def union_member_names(source: SourceTables) -> DataFrame:
    """Union the ``member_kind``, ``name`` and date of every customer, item and supplier row."""
    tables, name_cols = zip(*NAMED_MEMBERS.values())
    return union_all(
        [
            df.selectExpr(
                f"'{kind}' AS member_kind", f"{name_col} AS name", "snapshot_date"
            )
            for kind, df, name_col in zip(
                NAMED_MEMBERS, source.read_all(*tables), name_cols
            )
        ]
    )


def member_churn(source: SourceTables) -> DataFrame:
    """Count new, returning, retained and churned members per member kind and snapshot."""
    # Keep null names until the count, so that a snapshot with no named member still appears.
    members = union_member_names(source).distinct()
    member_window = Window.partitionBy("member_kind", "name").orderBy("snapshot_date")
    counts_by_last_seen = (
        members.withColumn("last_seen", lag("snapshot_date").over(member_window))
        .groupBy("member_kind", "snapshot_date", "last_seen")
        .agg(count("name").alias("members"))
    )
    kind_window = Window.partitionBy("member_kind").orderBy(unix_date("snapshot_date"))
    prev_date = F.max("snapshot_date").over(
        kind_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    count_conditions = {
        "member_count": "true",
        "new_count": "last_seen IS NULL",
        "returned_count": "last_seen < previous",
        "kept_count": "last_seen = previous",
    }
    count_aggs = [
        sum_or_zero(when(expr(condition), col("members")), "bigint").alias(name)
        for name, condition in count_conditions.items()
    ]
    snapshot_counts = (
        counts_by_last_seen.withColumn("previous", prev_date)
        .groupBy("member_kind", "snapshot_date")
        .agg(*count_aggs)
    )
    churned_count = lag("member_count", 1, 0).over(kind_window) - col("kept_count")
    return snapshot_counts.withColumn("vanished_count", churned_count)


def name_variants(source: SourceTables) -> DataFrame:
    """Find member names that differ only in case or trailing spaces."""
    spellings = (
        union_member_names(source)
        .filter(isnotnull("name"))
        .groupBy("member_kind", col("name").alias("spelling"))
        .agg(count("*").alias("row_count"), F.min("snapshot_date").alias("first_seen"))
        .withColumn("folded_name", fold_name("spelling"))
    )
    group_cols = ["member_kind", "folded_name"]
    with_counts = with_group_totals(spellings, group_cols, spelling_count=count("*"))
    return with_counts.filter("spelling_count > 1").select(
        "member_kind",
        "spelling",
        "folded_name",
        "spelling_count",
        "row_count",
        "first_seen",
    )


def customer_versions(source: SourceTables) -> DataFrame:
    """Build the customer dimension's SCD history from all snapshots, without surrogate keys."""
    dates = source.snapshot_dates("customer_snapshots")
    return history_from_snapshots(extract_customers(source), CUSTOMER, dates)


def category_moves(versions: DataFrame) -> DataFrame:
    """Count the customers that moved directly from one category to another on each date."""
    window = Window.partitionBy("customer_name").orderBy("start_date")
    # Skip versions expired on their start date: they cover no days, so they are not transitions.
    transitions = versions.filter("end_date IS NULL OR end_date >= start_date").select(
        col("start_date").alias("move_date"),
        lag("category_name").over(window).alias("from_category"),
        col("category_name").alias("to_category"),
        lag("end_date").over(window).alias("left_on"),
    )
    moves = transitions.filter(
        "move_date = date_add(left_on, 1) AND NOT from_category <=> to_category"
    )
    customer_count = count("*").alias("customer_count")
    return moves.groupBy("move_date", "from_category", "to_category").agg(
        customer_count
    )


def orders_point_in_time(source: SourceTables) -> DataFrame:
    """Join each dated order to the customer version as of its date, and the current category.

    Versions change only on snapshot dates, so they are joined to the customer snapshots first. The
    much larger orders table then needs one equi-join instead of a range join.
    """
    versions = materialize(customer_versions(source))
    history = versions.selectExpr(
        "customer_name AS version_name",
        "start_date AS version_start",
        "end_date AS version_end",
        "category_name AS category_then",
        "delivery_city_name AS delivery_city_then",
    )
    join_condition = expr(
        "customer_name = version_name AND version_start <= snapshot_date"
        " AND (version_end IS NULL OR snapshot_date <= version_end)"
    )
    current_categories = current_rows(versions, CUSTOMER).selectExpr(
        "customer_name", "category_name AS category_now"
    )
    customers = source.read("customer_snapshots").join(history, join_condition, "left")
    customers = lookup(customers, current_categories, ["customer_name"])

    headers = source.read("order_headers").filter(isnotnull("order_date"))
    orders = headers.select("order_id", "order_date", "customer_id").distinct()
    orders = _with_snapshot_date(orders, source.snapshot_dates("customer_snapshots"))
    return lookup(orders, customers, ["customer_id", "snapshot_date"]).select(
        "order_id", "order_date", "customer_name", *history.columns[1:], "category_now"
    )


def _with_snapshot_date(orders: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add the latest snapshot date on or before ``order_date``."""
    periods = create_literal_df(
        orders.sparkSession, pairwise(dates), "snapshot_date date, until date"
    )
    days = explode(sequence("snapshot_date", date_sub("until", 1)))
    date_lookup = periods.select(days.alias("order_date"), "snapshot_date")
    latest = date_literal(max(dates, default=None))
    snapshot_date = when(col("order_date") >= latest, latest).otherwise(
        col("snapshot_date")
    )
    return orders.join(date_lookup, "order_date", "left").withColumn(
        "snapshot_date", snapshot_date
    )
