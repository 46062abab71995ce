"""Helpers for building source tables from rows defined in tests."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources.schemas import SCHEMAS
from starloom.sources.tables import to_struct_type

JAN, FEB, MAR = (date(2013, month, 1) for month in (1, 2, 3))


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(to_struct_type(SCHEMAS[table])))


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_struct_type(SCHEMAS[table])
    )


def write_source_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def order(order_id: int, day: int | None, **overrides) -> dict:
    """Build an order header for the given day of January 2013, entered at noon that day."""
    return {
        "order_id": order_id,
        "order_date": day and date(2013, 1, day),
        "customer_id": 1,
        "salesperson_id": 1,
        "entered_at": datetime(2013, 1, day or 1, 12),
    } | overrides


def line(
    line_id: int, order_id: int | None, price: str | None = "10", **overrides
) -> dict:
    """Build an order line that defaults to one untaxed unit of item 1."""
    return {
        "order_line_id": line_id,
        "order_id": order_id,
        "item_id": 1,
        "quantity": 1,
        "unit_price": price and Decimal(price),
        "tax_rate": Decimal(0),
        "entered_at": datetime(2013, 1, 1, 12),
    } | overrides


def shop(*snapshot_dates: date) -> dict[str, list[dict]]:
    """Build synthetic snapshots: two customers in one city, an item, a supplier, a salesperson."""
    dimension_rows = {
        "place_snapshots": [
            {"place_id": 1, "place_kind": "country", "place_name": "Norland"},
            {
                "place_id": 2,
                "place_kind": "state",
                "place_name": "Westmark",
                "parent_id": 1,
            },
            {
                "place_id": 3,
                "place_kind": "city",
                "place_name": "Alder",
                "parent_id": 2,
            },
        ],
        "customer_snapshots": [
            {
                "customer_id": 1,
                "customer_name": "Ada",
                "category_id": 1,
                "delivery_city_id": 3,
            },
            {
                "customer_id": 2,
                "customer_name": "Bo",
                "category_id": 1,
                "delivery_city_id": 3,
            },
        ],
        "stock_item_snapshots": [{"item_id": 1, "item_name": "Lamp", "supplier_id": 1}],
        "supplier_snapshots": [{"supplier_id": 1, "supplier_name": "Glow"}],
        "people_snapshots": [
            {
                "person_id": 1,
                "full_name": "Sam Sel",
                "logon_name": "sam",
                "is_salesperson": True,
            }
        ],
    }
    tables = {
        table: [
            row | {"snapshot_date": day}
            for day in snapshot_dates or [JAN]
            for row in rows
        ]
        for table, rows in dimension_rows.items()
    }
    categories = {1: "Kiosk", 2: "Chain"}
    tables["code_lists"] = [
        {"code_id": code, "list_name": "customer_category", "code_name": name}
        for code, name in categories.items()
    ]
    return tables


def make_fleet_records(*records: tuple[str, dict | str | None]) -> list[dict]:
    """Build fleet records with IDs starting at 1, one per batch, entered on 2013-02-01."""
    return [
        {
            "record_id": record_id,
            "batch_id": record_id,
            "entity": entity,
            "entered_at": datetime(2013, 2, 1, 23, 59),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for record_id, (entity, payload) in enumerate(records, start=1)
    ]
