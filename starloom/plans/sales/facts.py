"""Transform staged order rows into facts, or into rejects with a reason code.

Names are resolved to surrogate keys in the lookups, once per customer, item and person. The order
feed then gets names and keys from the same three joins, and is never shuffled by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode,
    struct,
)

from starloom.errors import IntegrityError
from starloom.functions.conditions import any_of, first_matching_label
from starloom.functions.dates import date_key
from starloom.functions.money import line_totals
from starloom.functions.text import name_match_keys
from starloom.operators.bitmaps import (
    BITS_COLUMN,
    WORD_INDEX_COLUMN,
    build_bitmap,
    bitmap_min_value,
)
from starloom.operators.broadcasts import broadcast_within_budget
from starloom.operators.dimensions import Dimension, current_rows
from starloom.operators.joins import (
    alias_columns,
    lookup,
    deduplicate_by_key,
    union_all,
)
from starloom.operators.layout import rebalance_for_write
from starloom.plans.sales.orders import MEASURES, OrderLookups
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    FACT_SCHEMA,
    KEY_OF_TABLE,
    MEMBER_KEYS,
    ORDER_LOOKUP_COLUMNS,
    PRODUCT,
    SALESPERSON,
    SUPPLIER,
)
from starloom.sources.tables import to_struct_type
from starloom.sources.warehouse import TableProvider, Warehouse


def add_keys(
    name_lookups: OrderLookups, add_key: Callable[[DataFrame, Dimension], DataFrame]
) -> OrderLookups:
    """Apply ``add_key`` to add each dimension's key to the corresponding name lookup."""
    return OrderLookups(
        customers=add_key(add_key(name_lookups.customers, CUSTOMER), CITY),
        items=add_key(add_key(name_lookups.items, PRODUCT), SUPPLIER),
        people=add_key(name_lookups.people, SALESPERSON),
    )


def build_key_lookups(
    name_lookups: OrderLookups,
    warehouse: Warehouse,
    salespeople: DataFrame,
    ignore_case: bool,
) -> OrderLookups:
    """Add the surrogate keys of the current dimension rows to the lookups; null if unmatched.

    Orders match a salesperson by logon only. Only the staged ``salespeople`` are considered, and a
    shared logon resolves to the one with the highest ``person_id``.
    """

    def add_key(df: DataFrame, dimension: Dimension) -> DataFrame:
        members = current_rows(warehouse.read_active(dimension.table), dimension)
        join_keys = name_match_keys(ORDER_LOOKUP_COLUMNS[dimension], ignore_case)
        if dimension is SALESPERSON:
            people = salespeople.select(
                "person_id", *dimension.business_key
            ).withColumns(join_keys)
            deduped = deduplicate_by_key(people, list(join_keys), "person_id")
            members = lookup(
                members, deduped, dimension.business_key, "left_semi", nulls_match=True
            )
        key_lookup = members.select(*alias_columns(join_keys), dimension.key)
        return (
            df.withColumns(join_keys)
            .join(key_lookup, list(join_keys), "left")
            .drop(*join_keys)
        )

    return add_keys(name_lookups, add_key)


def price_and_validate(staged: DataFrame) -> DataFrame:
    """Add line totals and ``reason`` (the first failed check, or null) to keyed staging rows."""
    totals = line_totals(*map(col, MEASURES))
    priced = staged.withColumns({"date_key": date_key("order_date"), **totals})
    required_cols = {
        "order": "order_date",
        "no_lines": "order_line_id",
        "customer": CUSTOMER.key,
        "city": CITY.key,
        "product": PRODUCT.key,
        "salesperson": SALESPERSON.key,
        "supplier": SUPPLIER.key,
    }
    reject_conditions = {
        reason: isnull(column) for reason, column in required_cols.items()
    }
    reject_conditions["measure"] = any_of(map(isnull, totals))
    return priced.withColumn("reason", first_matching_label(reject_conditions))


def select_facts(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid rows, with the fact table's columns plus ``extra_cols``.

    These are the rows with a null ``reason``. Checking each column separately lets Spark push the
    filters below the joins, so keys that a report does not use are never shuffled with the lines.
    """
    required = (
        "order_date",
        "order_line_id",
        *MEMBER_KEYS,
        "total_before_tax",
        "total_after_tax",
    )
    valid_rows = validated.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required)
    )
    return valid_rows.select(*to_struct_type(FACT_SCHEMA).names, *extra_cols)


def select_rejects(validated: DataFrame) -> DataFrame:
    """Select the rows that failed validation. Each staged row is either a fact or a reject."""
    rejects = validated.filter(isnotnull("reason"))
    return rejects.select(
        "order_id", "order_line_id", "order_date", "reason", "date_key"
    )


def with_recovered_keys(staged: DataFrame, recovered: DataFrame) -> DataFrame:
    """Restore the surrogate keys assigned to lines that were recovered by a retry."""
    keys = recovered.select("order_line_id", struct(*MEMBER_KEYS).alias("recovered"))
    (keys,) = broadcast_within_budget(keys)
    joined = staged.join(keys, "order_line_id", "left")
    restored_keys = {key: coalesce(f"recovered.{key}", key) for key in MEMBER_KEYS}
    return joined.withColumns(restored_keys).select(staged.columns)


def repartition_and_sort(
    facts: DataFrame, sort_dimension: Dimension = CUSTOMER
) -> DataFrame:
    """Repartition facts by day for writing, sorted so that a key lookup skips most pages."""
    return sort_within_days(rebalance_for_write(facts, "date_key"), sort_dimension)


def sort_within_days(facts: DataFrame, sort_dimension: Dimension) -> DataFrame:
    """Sort like :func:`repartition_and_sort` without a shuffle, for facts from single-day files."""
    return facts.sortWithinPartitions("date_key", sort_dimension.key)


def require_known_keys(facts: DataFrame, star: TableProvider) -> None:
    """Check referential integrity, raising if a fact references a missing dimension row.

    The facts are scanned once, and their keys are shuffled as bitmaps. Shuffling distinct keys
    would grow faster than the facts, since a larger dimension means fewer duplicate keys per task.
    """
    key_cols = list(KEY_OF_TABLE.values())
    fact_keys = facts.select(posexplode(array(*key_cols)).alias("place", "key"))
    dim_keys = [
        star.read(table).selectExpr(f"{position} AS place", f"bigint({key}) AS key")
        for position, (table, key) in enumerate(KEY_OF_TABLE.items())
    ]
    fact_bitmap, dim_bitmap = (
        build_bitmap(df, col("key"), "place") for df in (fact_keys, union_all(dim_keys))
    )
    joined = fact_bitmap.join(
        dim_bitmap.withColumnRenamed(BITS_COLUMN, "stored"),
        ["place", WORD_INDEX_COLUMN],
        "left",
    )
    diff = joined.selectExpr(
        "place", WORD_INDEX_COLUMN, f"{BITS_COLUMN} & ~coalesce(stored, 0) AS missing"
    )
    orphans = diff.filter("missing IS DISTINCT FROM 0")
    if example := orphans.agg(
        F.min(struct("place", WORD_INDEX_COLUMN, "missing"))
    ).first()[0]:
        position, word_index, bits = example
        raise IntegrityError(
            f"a fact has the unknown {key_cols[position]} {bitmap_min_value(word_index, bits)}"
        )
