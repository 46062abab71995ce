"""Exact decimal arithmetic for prices and pay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    try_divide,
    try_multiply,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(38,2)"
PAY_TYPE = "decimal(19,4)"
PAY_SUM_TYPE = "decimal(38,4)"


def line_totals(
    quantity: Column, unit_price: Column, tax_rate: Column
) -> dict[str, Column]:
    """Compute ``total_before_tax`` and ``total_after_tax`` for a line item.

    ``tax_rate`` is a percentage. The after-tax total is rounded half away from zero to six decimal
    places and then to cents. A total is null if an input is null or it overflows
    :data:`AMOUNT_TYPE`.
    """
    net = quantity * unit_price
    gross = try_multiply(net, 1 + tax_rate * lit(Decimal("0.01")))
    return {
        "total_before_tax": net.try_cast(AMOUNT_TYPE),
        "total_after_tax": gross.try_cast("decimal(38,6)").try_cast(AMOUNT_TYPE),
    }


def sum_or_zero(column: Column | str, data_type: str) -> Column:
    """Sum the non-null values and cast to ``data_type``, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0)).cast(data_type)


def mean_pay(pay: Column | str) -> Column:
    """Return the mean of :data:`PAY_TYPE` values, rounded once, half away from zero.

    ``avg`` rounds to eight decimal places first, and in a large group that double rounding can
    change the fourth decimal place.
    """
    count = nullif(F.count(pay), lit(0))
    scaled_sum = (F.sum(pay) * 10000).cast("decimal(38,0)")
    remainder = scaled_sum % count
    adjustment = (
        when(remainder * 2 >= count, 1).when(remainder * -2 >= count, -1).otherwise(0)
    )
    quotient = ((scaled_sum - remainder) / count).cast("decimal(20,0)")
    return ((quotient + adjustment) * lit(Decimal("0.0001"))).cast(PAY_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` truncated toward zero, as a bigint."""
    return call_function("div", dividend, divisor)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
