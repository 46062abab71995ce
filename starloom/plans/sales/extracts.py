"""Denormalise the source snapshot tables into staging tables for the dimensions.

Every extract covers all snapshots; a filter on ``snapshot_date`` is pushed down to the scans.
Lookups are left joins, so a null or unknown id gives null names and never drops a row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.errors import EmptyExtract
from starloom.operators.joins import alias_columns, join_parent_columns
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse, StagedWrite

log = logging.getLogger(__name__)

GEOGRAPHY = ("city_name", "state_code", "state_name", "country_name", "formal_name")


def flatten_geography(places: DataFrame) -> DataFrame:
    """Flatten the city, state and country hierarchy into one row per city and snapshot."""
    cities = places.filter(col("place_kind") == "city").selectExpr(
        "snapshot_date",
        "place_id AS city_id",
        "place_name AS city_name",
        "parent_id AS state_id",
    )
    states = places.selectExpr(
        "snapshot_date",
        "place_id AS state_id",
        "state_code",
        "place_name AS state_name",
        "parent_id AS country_id",
    )
    countries = places.selectExpr(
        "snapshot_date",
        "place_id AS country_id",
        "place_name AS country_name",
        "formal_name",
    )
    return (
        cities.join(states, ["snapshot_date", "state_id"], "left")
        .join(countries, ["snapshot_date", "country_id"], "left")
        .select("snapshot_date", "city_id", *GEOGRAPHY)
    )


def with_address(customers: DataFrame, geography: DataFrame, role: str) -> DataFrame:
    """Join the geography columns on ``<role>_city_id``, prefixing them with ``<role>_``."""
    prefixed_columns = alias_columns(
        {f"{role}_{name}": name for name in ("city_id", *GEOGRAPHY)}
    )
    cities = geography.select("snapshot_date", *prefixed_columns)
    return customers.join(cities, ["snapshot_date", f"{role}_city_id"], "left")


def with_code_name(
    source: SourceTables, df: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Look up a category or colour id in ``code_lists`` and add its name as ``name_col``."""
    return join_parent_columns(
        df, id_col, source.read("code_lists"), "code_id", **{name_col: "code_name"}
    )


def extract_customers(source: SourceTables) -> DataFrame:
    """Extract customers with their category and their delivery and postal geography."""
    geography = flatten_geography(source.read("place_snapshots"))
    df = with_code_name(
        source, source.read("customer_snapshots"), "category_id", "category_name"
    )
    address_cols = []
    for role in ("delivery", "postal"):
        df = with_address(df, geography, role)
        address_cols += [f"{role}_{name}" for name in GEOGRAPHY]
    return df.select(
        "snapshot_date", "customer_id", "customer_name", "category_name", *address_cols
    )


def extract_deliveries(source: SourceTables) -> DataFrame:
    """Extract customers with only their delivery geography, as needed by the city dimension."""
    geography = flatten_geography(source.read("place_snapshots"))
    df = with_address(source.read("customer_snapshots"), geography, "delivery")
    return df.select(
        "snapshot_date", "customer_id", *(f"delivery_{name}" for name in GEOGRAPHY)
    )


def extract_products(source: SourceTables) -> DataFrame:
    """Extract stock items with their brand, size and optional colour."""
    df = with_code_name(
        source, source.read("stock_item_snapshots"), "color_id", "color_name"
    )
    return df.select(
        "snapshot_date", "item_id", "item_name", "brand", "item_size", "color_name"
    )


def extract_salespeople(source: SourceTables) -> DataFrame:
    """Extract the names and contact details of people flagged as salespeople."""
    salespeople = source.read("people_snapshots").filter("is_salesperson")
    name_cols = ("full_name", "preferred_name", "logon_name")
    return salespeople.select(
        "snapshot_date", "person_id", *name_cols, "phone", "fax", "email"
    )


def extract_suppliers(source: SourceTables) -> DataFrame:
    """Extract suppliers with their contact details and category."""
    df = with_code_name(
        source, source.read("supplier_snapshots"), "category_id", "category_name"
    )
    contact_cols = ("phone", "fax", "website")
    return df.select(
        "snapshot_date", "supplier_id", "supplier_name", *contact_cols, "category_name"
    )


@dataclass(frozen=True, eq=False)
class Stage:
    """A staging table, the source table that sets its snapshot dates, and its extract function.

    ``widths`` are the declared widths of its string columns, in code points.
    """

    table: str
    member_kind: str
    source_table: str
    extract: Callable[[SourceTables], DataFrame]
    widths: Mapping[str, int]

    @property
    def quarantine(self) -> str:
        """The quarantine table for rows that exceed a column width, when widths are enforced."""
        return f"{self.table}_too_long"


PLACE_WIDTHS = {"place_name": 50, "state_code": 5, "formal_name": 60}
ADDRESS_WIDTHS = {
    f"{role}_{name}": PLACE_WIDTHS.get(name, PLACE_WIDTHS["place_name"])
    for role in ("delivery", "postal")
    for name in GEOGRAPHY
}

CUSTOMER_STAGE = Stage(
    "stage_customers",
    "customer",
    "customer_snapshots",
    extract_customers,
    {"customer_name": 100, "category_name": 50, **ADDRESS_WIDTHS},
)
PRODUCT_STAGE = Stage(
    "stage_products",
    "product",
    "stock_item_snapshots",
    extract_products,
    {"item_name": 100, "brand": 50, "item_size": 20, "color_name": 20},
)
SALESPERSON_STAGE = Stage(
    "stage_salespeople",
    "salesperson",
    "people_snapshots",
    extract_salespeople,
    {
        "full_name": 50,
        "preferred_name": 50,
        "logon_name": 50,
        "phone": 20,
        "fax": 20,
        "email": 256,
    },
)
SUPPLIER_STAGE = Stage(
    "stage_suppliers",
    "supplier",
    "supplier_snapshots",
    extract_suppliers,
    {"supplier_name": 50, "phone": 20, "fax": 20, "website": 50, "category_name": 50},
)
MEMBER_STAGES = (CUSTOMER_STAGE, PRODUCT_STAGE, SALESPERSON_STAGE, SUPPLIER_STAGE)


def write_stage(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    markers: Mapping[str, str] | None = None,
) -> StagedWrite:
    """Overwrite a staging table and any markers in one transaction, and log the row count.

    A table with a ``snapshot_date`` is overwritten by partition, any other in full. An empty
    extract raises :class:`EmptyExtract` and leaves the existing table unchanged.
    """
    with warehouse.load() as txn:
        if "snapshot_date" in df.columns:
            staged_write = txn.replace_partitions(table, df, "snapshot_date")
        else:
            staged_write = txn.replace(table, df)
        if staged_write.row_count == 0:
            raise EmptyExtract(table)
        txn.marks |= markers or {}
    log.info("%s: %d rows written", table, staged_write.row_count)
    return staged_write
