"""Forecast daily demand per item from weekly seasonality.

An item's weekday mean is noisy unless it sells often. The model shrinks it towards a pooled
estimate: the item's share of total demand times the mean total demand on that weekday. The more
order lines an item has, the more weight its own mean gets.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from starloom.functions.dates import date_literal
from starloom.operators.calendar import date_span
from starloom.operators.joins import lookup
from starloom.plans.sales.orders import OrderFeed
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

DEMAND_MODEL = "demand_model"

# At this many training lines, the item-level and pooled estimates have equal weight.
_SHRINKAGE_PRIOR_LINES = 200
_WEEKDAYS = range(7)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def days_per_weekday(self) -> list[int]:
        """Count the occurrences of each weekday in the period, starting with Monday."""
        offsets = range((self.last - self.first).days + 1)
        counts = Counter((self.first.weekday() + offset) % 7 for offset in offsets)
        return [counts[weekday] for weekday in _WEEKDAYS]


def daily_demand(feed: OrderFeed) -> DataFrame:
    """Aggregate unit ``demand`` and ``lines`` per item and day with sales, excluding returns."""
    lines = feed.lines_with_orders(["item_id", "quantity"], ["order_date"])
    sales = lines.filter(
        "quantity > 0 AND item_id IS NOT NULL AND order_date IS NOT NULL"
    )
    return sales.groupBy("item_id", col("order_date").alias("date_value")).agg(
        F.sum("quantity").alias("demand"), count("*").alias("lines")
    )


def fit_demand(demand: DataFrame, train_period: Period) -> DataFrame:
    """Fit a baseline mean and a forecast per weekday for each item with demand in the period."""
    bounds = (date_literal(train_period.first), date_literal(train_period.last))
    train_df = demand.filter(col("date_value").between(*bounds))
    train_df = train_df.withColumn("weekday", F.weekday("date_value"))

    weekday_sums = [
        F.sum(when(col("weekday") == day, col("demand"))) for day in _WEEKDAYS
    ]
    item_totals = train_df.groupBy("item_id").agg(
        F.sum("demand").alias("of_item"),
        F.sum("lines").alias("lines"),
        array(weekday_sums).alias("week"),
    )
    features = item_totals.select("*", posexplode("week").alias("weekday", "own"))
    weekday_totals = train_df.groupBy("weekday").agg(
        F.sum("demand").alias("of_weekday")
    )
    features = lookup(features, weekday_totals, ["weekday"]).fillna(
        0, ["own", "of_weekday"]
    )

    day_count = greatest(lit(train_period.days_per_weekday())[col("weekday")], lit(1))
    pooled_demand = (
        col("of_item") / train_df.agg(F.sum("demand")).scalar() * col("of_weekday")
    )
    weight = col("lines") / (col("lines") + _SHRINKAGE_PRIOR_LINES)
    return features.select(
        "item_id",
        "weekday",
        (col("own") / day_count).alias("baseline"),
        ((weight * col("own") + (1 - weight) * pooled_demand) / day_count).alias(
            "forecast"
        ),
    )


def forecast_demand(model: DataFrame, period: Period) -> DataFrame:
    """Return the model's ``baseline`` and ``forecast`` for each item and day in the period."""
    days = sequence(date_literal(period.first), date_literal(period.last))
    matching = F.filter(days, lambda day: F.weekday(day) == col("weekday"))
    return model.select(
        "item_id", explode(matching).alias("date_value"), "baseline", "forecast"
    )


def backtest(feed: OrderFeed, warehouse: Warehouse, test_days: int = 14) -> DataFrame:
    """Hold out the last ``test_days``, fit and store the model, and join forecasts to actuals."""
    min_date, max_date = (
        day or date.today() for day in date_span(feed.headers, "order_date")
    )
    test_period = Period(max_date - timedelta(test_days - 1), max_date)
    demand = materialize(daily_demand(feed))
    model = fit_demand(demand, Period(min_date, test_period.first - timedelta(1)))
    forecasts = forecast_demand(warehouse.store(DEMAND_MODEL, model), test_period)

    test_df = demand.filter(col("date_value") >= date_literal(test_period.first))
    actual = coalesce("demand", lit(0)).alias("actual")
    joined = forecasts.join(test_df, ["item_id", "date_value"], "left")
    return joined.select("item_id", "date_value", actual, "baseline", "forecast")
