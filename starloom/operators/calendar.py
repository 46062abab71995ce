"""The calendar dimension: one row per day, keyed by ``yyyymmdd``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from starloom.functions.dates import (
    date_key,
    date_literal,
    date_names,
    date_parts,
    month_bounds,
)
from starloom.operators.joins import alias_columns
from starloom.sources.warehouse import Warehouse

CALENDAR_TABLE = "dim_date"

_SPAN_MARKER = f"{CALENDAR_TABLE}.span"


def date_span(df: DataFrame, column: str) -> tuple[date | None, date | None]:
    """Return the earliest and latest date in a column, or ``(None, None)`` if it has no dates."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def distinct_days(df: DataFrame, column: Column | str) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by date range, not table size."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


def generate_date_range(
    spark: SparkSession, start_date: date | None, end_date: date | None, column: str
) -> DataFrame:
    """Generate one row per day in the inclusive range, or no rows if either bound is ``None``."""
    num_days = (end_date - start_date).days + 1 if start_date and end_date else 0
    day = date_add(date_literal(start_date), col("id").cast("int"))
    # A century is under 40,000 rows, so more partitions would only produce more small files.
    return spark.range(0, num_days, numPartitions=1).select(day.alias(column))


def build_calendar(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Build the calendar dimension for a date range."""
    date_column = "date_value"
    attributes = (
        date_parts(date_column) | month_bounds(date_column) | date_names(date_column)
    )
    dates = generate_date_range(spark, start_date, end_date, date_column)
    return dates.select(
        date_key(date_column).alias("date_key"), date_column, *alias_columns(attributes)
    )


def extend_calendar(
    warehouse: Warehouse, start_date: date | None, end_date: date | None
) -> None:
    """Extend the stored calendar to cover a date range, with no gaps or duplicate dates."""
    stored_span = [
        date.fromisoformat(day) for day in (warehouse.mark(_SPAN_MARKER) or "").split()
    ]
    bounds = [day for day in (*stored_span, start_date, end_date) if day]
    span = [min(bounds), max(bounds)] if bounds else []
    if span == stored_span and warehouse.has(CALENDAR_TABLE):
        return
    with warehouse.load() as load:
        load.replace(
            CALENDAR_TABLE, build_calendar(warehouse.spark, *(span or (None, None)))
        )
        load.marks[_SPAN_MARKER] = " ".join(day.isoformat() for day in span)
