"""Estimate the effect of supplier category on order quantity, controlling for customer category.

The model is ``ln(quantity) = intercept + supplier effect + customer effect``, fitted by least
squares. All lines in a category pair (a cell) get the same prediction, so Spark aggregates them to
a count and a mean per cell, and the weighted fit on the cells equals the fit on the lines. The
cells stay distributed: only a few values per category are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, ln

from starloom.concurrency import map_concurrently
from starloom.plans.sales.extracts import with_code_name
from starloom.plans.sales.orders import OrderFeed
from starloom.sources.tables import SourceTables, create_literal_df

CATEGORY_EFFECTS = "category_effects"

_FACTORS = ("supplier_category", "customer_category")
_INTERCEPT = "constant"
# The fit has converged when no category's mean residual exceeds this in absolute value.
_TOLERANCE = 1e-12


def aggregate_category_pairs(source: SourceTables) -> DataFrame:
    """Return the count and mean log quantity of positive-quantity lines per category pair."""
    tables = ("customer_snapshots", "stock_item_snapshots", "supplier_snapshots")
    customers, items, suppliers = map_concurrently(
        source.spark, source.snapshot, tables
    )
    customers = with_code_name(source, customers, "category_id", "customer_category")
    suppliers = with_code_name(source, suppliers, "category_id", "supplier_category")
    items = items.join(suppliers, "supplier_id").select("item_id", "supplier_category")

    feed = OrderFeed.of(source)
    orders = feed.distinct_orders("customer_id").join(customers, "customer_id")
    lines = (
        feed.distinct_lines("order_id", "item_id", "quantity")
        .join(orders.select("order_id", "customer_category"), "order_id")
        .join(items, "item_id")
        .filter(
            "quantity > 0 AND supplier_category IS NOT NULL AND customer_category IS NOT NULL"
        )
    )
    return lines.groupBy(*_FACTORS).agg(
        count("*").alias("line_count"), avg(ln("quantity")).alias("mean_log_quantity")
    )


def fit_effects(cells_df: DataFrame) -> DataFrame:
    """Fit the model by conjugate gradients and return the ``effect`` per ``factor`` and ``level``.

    Each iteration reads ``cells_df`` once. Preconditioning by line count keeps rare categories
    accurate alongside ones with billions of lines. Disconnected groups of categories need no
    special handling.
    """
    weighted_log_quantity = col("line_count") * col("mean_log_quantity")
    terms, (line_counts, totals) = _sums_per_term(
        cells_df, col("line_count"), weighted_log_quantity
    )
    intercept = totals.sum() / max(line_counts.sum(), 1)
    effects = np.zeros(len(terms))
    residuals = totals - intercept * line_counts
    direction = residuals / line_counts
    while np.abs(residuals / line_counts).max(initial=0) > _TOLERANCE:
        df = _with_factor_sums(cells_df, terms, effect=effects, move=direction)
        cell_residual, delta = col("mean_log_quantity") - intercept - col(
            "effect"
        ), col("move")
        weighted_cols = (
            col("line_count") * value
            for value in (cell_residual, delta, cell_residual * delta, delta * delta)
        )
        _, (prev_residuals, residual_change, slope, curvature) = _sums_per_term(
            df, *weighted_cols
        )
        step_size = slope.sum() / curvature.sum()
        effects += step_size * direction
        residuals = prev_residuals - step_size * residual_change
        beta = (
            residuals
            @ ((residuals - prev_residuals) / line_counts)
            / (prev_residuals @ (prev_residuals / line_counts))
        )
        direction = residuals / line_counts + max(beta, 0) * direction

    effect_rows = [(*term, effect) for term, effect in zip(terms, effects.tolist())]
    schema = "factor string, level string, effect double"
    return create_literal_df(
        cells_df.sparkSession,
        [(_INTERCEPT, None, float(intercept)), *effect_rows],
        schema,
    )


def with_predicted_quantity(cells_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add the quantity that the fitted effects predict for each category pair."""
    log_prediction = (
        effects_df.filter(col("factor") == _INTERCEPT).select("effect").scalar()
    )
    df = cells_df
    for factor in _FACTORS:
        levels_df = effects_df.filter(col("factor") == factor)
        df = df.join(
            levels_df.selectExpr(f"level AS {factor}", f"effect AS of_{factor}"), factor
        )
        log_prediction += col(f"of_{factor}")
    return df.select(*cells_df.columns, exp(log_prediction).alias("typical_quantity"))


def _sums_per_term(
    cells_df: DataFrame, *values: Column
) -> tuple[list[tuple[str, str]], np.ndarray]:
    """Return the sorted (factor, level) terms and the sum of each value over each term's cells."""
    stack_args = ", ".join(f"'{factor}', {factor}" for factor in _FACTORS)
    stacked_df = cells_df.selectExpr(
        "*", f"stack({len(_FACTORS)}, {stack_args}) AS (factor, level)"
    )
    rows = sorted(
        stacked_df.groupBy("factor", "level").agg(*map(F.sum, values)).collect()
    )
    sums = np.array([row[2:] for row in rows], float).reshape(-1, len(values))
    return [row[:2] for row in rows], sums.T


def _with_factor_sums(
    cells_df: DataFrame, terms: list[tuple[str, str]], **term_vectors: np.ndarray
) -> DataFrame:
    """Add one column per vector, summing its entries for each cell's factor levels."""
    df = cells_df.withColumns(dict.fromkeys(term_vectors, lit(0.0)))
    term_values = np.column_stack(list(term_vectors.values())).tolist()
    for factor in _FACTORS:
        level_rows = [
            (level, values)
            for (name, level), values in zip(terms, term_values)
            if name == factor
        ]
        levels_df = create_literal_df(
            cells_df.sparkSession, level_rows, f"{factor} string, own array<double>"
        )
        updated_cols = {
            name: col(name) + col("own")[index]
            for index, name in enumerate(term_vectors)
        }
        df = df.join(levels_df, factor).withColumns(updated_cols).drop("own")
    return df
