"""Star schema table definitions and helpers for joining dimensions to facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starloom.operators.broadcasts import select_broadcast_tables
from starloom.operators.calendar import CALENDAR_TABLE
from starloom.operators.dimensions import Dimension
from starloom.plans.sales import extracts
from starloom.plans.sales.orders import CITY_NAMES
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import TableProvider

CUSTOMER = Dimension(
    table="dim_customer",
    key="customer_key",
    columns=(
        "customer_name",
        "category_name",
        "delivery_city_name",
        "delivery_state_code",
        "delivery_country_name",
        "postal_city_name",
        "postal_state_code",
        "postal_country_name",
    ),
    business_key=("customer_name",),
    precedence="customer_id",
    keeps_history=True,
)
CITY = Dimension(
    table="dim_city",
    key="city_key",
    columns=extracts.GEOGRAPHY,
    business_key=CITY_NAMES,
    precedence="customer_id",
)
PRODUCT = Dimension(
    table="dim_product",
    key="product_key",
    columns=("item_name", "color_name", "brand", "item_size"),
    business_key=("item_name",),
    precedence="item_id",
    keeps_history=True,
)
SALESPERSON = Dimension(
    table="dim_salesperson",
    key="salesperson_key",
    columns=("full_name", "preferred_name", "logon_name", "phone", "fax", "email"),
    business_key=("full_name", "preferred_name", "logon_name"),
    precedence="person_id",
    allows_null_names=True,
)
SUPPLIER = Dimension(
    table="dim_supplier",
    key="supplier_key",
    columns=("supplier_name", "category_name", "phone", "fax", "website"),
    business_key=("supplier_name",),
    precedence="supplier_id",
    keeps_history=True,
)

DIMENSIONS = (CUSTOMER, CITY, PRODUCT, SALESPERSON, SUPPLIER)
MEMBER_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
_STAGE_OF_TABLE = {
    CUSTOMER.table: extracts.CUSTOMER_STAGE,
    CITY.table: extracts.CUSTOMER_STAGE,
    PRODUCT.table: extracts.PRODUCT_STAGE,
    SALESPERSON.table: extracts.SALESPERSON_STAGE,
    SUPPLIER.table: extracts.SUPPLIER_STAGE,
}
KEY_OF_TABLE = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
    CALENDAR_TABLE: "date_key"
}

# The staged order columns used to look up each dimension's surrogate key.
ORDER_LOOKUP_COLUMNS = {
    CUSTOMER: CUSTOMER.business_key,
    CITY: CITY.business_key,
    PRODUCT: PRODUCT.business_key,
    SALESPERSON: ("logon_name",),
    SUPPLIER: SUPPLIER.business_key,
}

FACTS = "fact_orders"
FACT_SCHEMA = """
    order_line_id bigint, customer_key bigint, city_key bigint, product_key bigint,
    salesperson_key bigint, supplier_key bigint, date_key int, quantity int,
    unit_price decimal(18,2), tax_rate decimal(18,3), total_before_tax decimal(18,2),
    total_after_tax decimal(18,2)"""
REJECTS = "rejected_orders"
# Rejected lines loaded as facts on retry, with their dimension keys and last rejection reason.
RECOVERED = "recovered_lines"
LINE_TABLES = {
    FACTS: FACT_SCHEMA,
    REJECTS: "order_id bigint, order_line_id bigint, order_date date, reason string, date_key int",
    RECOVERED: f"""order_line_id bigint, {", ".join(f"{key} bigint" for key in MEMBER_KEYS)},
        reason string, run_date date""",
}


def get_stage(dimension: Dimension) -> extracts.Stage:
    """Return the stage that a dimension is loaded from."""
    return _STAGE_OF_TABLE[dimension.table]


def to_dimension_updates(dimension: Dimension, staged: DataFrame) -> DataFrame:
    """Rename staged columns to match the dimension; cities come from delivery addresses."""
    if dimension is CITY:
        return staged.withColumnsRenamed(
            {f"delivery_{name}": name for name in CITY.columns}
        )
    return staged


def extract_dimension_updates(source: SourceTables, dimension: Dimension) -> DataFrame:
    """Extract a dimension's updates from all source snapshots without persisting a stage."""
    extract = (
        extracts.extract_deliveries
        if dimension is CITY
        else get_stage(dimension).extract
    )
    return to_dimension_updates(dimension, extract(source))


def with_first_key(
    star: TableProvider, dimension: Dimension, output_column: str
) -> DataFrame:
    """Add each member's lowest surrogate key to its versions, to shuffle in place of its name."""
    first_key = F.min(dimension.key).over(Window.partitionBy(*dimension.business_key))
    return star.read(dimension.table).withColumn(output_column, first_key)


def with_dimension_attributes(
    df: DataFrame,
    star: TableProvider,
    attributes: Mapping[Dimension, Sequence[str]],
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join dimensions on their surrogate keys, adding the listed attributes from each.

    Columns accept SQL aliases: ``"phone AS supplier_phone"``. Dimensions grow over time, so each
    one's size is checked before broadcasting; see :func:`join_dimensions`.
    """
    tables_by_key = {
        d.key: star.read(d.table).selectExpr(d.key, *columns)
        for d, columns in attributes.items()
    }
    return join_dimensions(df, tables_by_key, repartition)


def join_dimensions(
    df: DataFrame,
    tables_by_key: Mapping[str, DataFrame],
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each dimension table on its join key, broadcasting those that fit in memory.

    Shuffle joins run first, while the rows are still narrow. ``repartition``, if given, is applied
    next, and the broadcast joins preserve its partitioning.
    """
    columns = df.columns
    for key, table in tables_by_key.items():
        columns = [key, *(name for name in (*columns, *table.columns) if name != key)]
    broadcast_keys = [
        key
        for key, fits in zip(
            tables_by_key, select_broadcast_tables(*tables_by_key.values())
        )
        if fits
    ]
    for key, table in tables_by_key.items():
        if key not in broadcast_keys:
            df = df.join(table, key)
    if repartition:
        df = repartition(df)
    for key in broadcast_keys:
        df = df.join(broadcast(tables_by_key[key]), key)
    return df.select(columns)
