"""Date expressions that are independent of the time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    year,
)


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date for ``None``."""
    return lit(day.isoformat() if day else None).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on the given dates that supports partition pruning."""
    return col(column).isin([date_literal(day) for day in dates])


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer ``yyyymmdd`` key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def key_of_day(day: date) -> int:
    """Return the :func:`date_key` of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def parse_date_key(key: int) -> date:
    """Convert a ``yyyymmdd`` key to a Python date; the inverse of :func:`key_of_day`."""
    return date(key // 10000, key // 100 % 100, key % 100)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def date_from_key(key_col: str) -> Column:
    """Convert a :func:`date_key` column to a date without joining the date dimension."""
    return expr(
        f"make_date({key_col} DIV 10000, {key_col} DIV 100 % 100, {key_col} % 100)"
    )


def month_start_from_key(key_col: str) -> Column:
    """Return the month start of a :func:`date_key` column without joining the date dimension."""
    return expr(f"make_date({key_col} DIV 10000, {key_col} DIV 100 % 100, 1)")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Extract the year, month, day of month and quarter from a date."""
    return {
        "year": year(day).cast("smallint"),
        "month": month(day).cast("tinyint"),
        "day": dayofmonth(day).cast("tinyint"),
        "quarter": quarter(day).cast("tinyint"),
    }


def month_bounds(day: Column | str) -> dict[str, Column]:
    """Return the first and last day of the month containing the date."""
    return {"start_of_month": month_start(day), "end_of_month": last_day(day)}


def date_names(day: Column | str) -> dict[str, Column]:
    """Return the full English month and weekday names."""
    return {
        "month_name": date_format(day, "MMMM"),
        "day_name": date_format(day, "EEEE"),
    }
