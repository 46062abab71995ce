"""Test sketches against exact counts, and models against a brute-force fit and holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pytest

from starloom.plans.sales.category_effect import fit_effects, with_predicted_quantity
from starloom.plans.sales.estimates import (
    BUYER_SKETCHES,
    refresh_buyer_sketches,
    estimate_distinct_buyers,
)
from starloom.plans.sales.orders import OrderFeed
from starloom.queries import estimates, estimates_sql
from starloom.sources.tables import SourceTables, create_literal_df
from tests.building import line, order, write_source_tables
from tests.comparing import assert_same_rows, fetch_sql_rows

CELLS_SCHEMA = """
    supplier_category string, customer_category string, line_count long, mean_log_quantity double"""


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows: list[tuple]) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in rows}


def test_distinct_buyers(spark, data_dir):
    exact = index_by_first_two_columns(
        fetch_sql_rows(data_dir, estimates_sql.EXACT_BUYERS)
    )
    estimated = index_by_first_two_columns(
        estimates.approx_distinct_buyers(spark, data_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key][0] == line_count for key, (line_count, _) in exact.items()
    )
    errors = [
        (abs(estimated[key][1] - buyers), buyers) for key, (_, buyers) in exact.items()
    ]
    assert all(error <= max(0.15 * buyers, 5) for error, buyers in errors)
    assert np.mean([error <= max(0.05 * buyers, 2) for error, buyers in errors]) >= 0.99


def test_sketch_refresh_counts_late_lines_once_and_skips_unchanged_months(
    spark, sample_dir, warehouse
):
    feed = OrderFeed.of(SourceTables.from_folder(spark, sample_dir))
    refresh_buyer_sketches(warehouse, feed, until=datetime(2013, 3, 1))
    (december_folder,) = (
        f for f in warehouse.folders(BUYER_SKETCHES) if f.endswith("2012-12-01")
    )
    for until in (datetime(2013, 3, 1), None):
        refresh_buyer_sketches(warehouse, feed, until)
    merged_df = estimate_distinct_buyers(warehouse.read(BUYER_SKETCHES)).drop("buyers")
    assert_same_rows(
        merged_df,
        [row[:3] for row in fetch_sql_rows(sample_dir, estimates_sql.EXACT_BUYERS)],
    )
    assert december_folder in warehouse.folders(BUYER_SKETCHES)


def test_category_quantiles(spark, data_dir):
    totals = dict(fetch_sql_rows(data_dir, estimates_sql.SORTED_CATEGORY_TOTALS))
    rows = (
        estimates.approx_category_quantiles(spark, data_dir)
        .orderBy("percentile")
        .collect()
    )
    assert len(rows) == 5 * len(totals)
    for category, values in totals.items():
        category_rows, size = [
            row for row in rows if row.category_name == category
        ], len(values)
        assert [row.percentile for row in category_rows] == [25, 50, 75, 90, 99]
        assert category_rows == sorted(category_rows, key=lambda row: row.estimate)
        for row in category_rows:
            assert row.fact_count == size and row.estimate in values
            assert (
                bisect_left(values, row.estimate)
                <= (row.percentile / 100 + 0.002) * size + 1
            )
            assert (
                bisect_right(values, row.estimate)
                >= (row.percentile / 100 - 0.002) * size - 1
            )


def test_hot_keys(spark, data_dir):
    exact = index_by_first_two_columns(
        fetch_sql_rows(data_dir, estimates_sql.EXACT_KEY_COUNTS)
    )
    estimated = index_by_first_two_columns(
        estimates.approx_hot_keys(spark, data_dir).collect()
    )
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert total == exact[key][1] and exact[key][0] >= 0.005 * total
        assert abs(estimate - exact[key][0]) <= 0.002 * total


def test_key_profile(spark, data_dir):
    rows = estimates.approx_key_profile(spark, data_dir).collect()
    assert len(rows) == 10
    for table, column, row_count, null_count, estimate in rows:
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((total, non_null_count, distinct_count),) = fetch_sql_rows(
            data_dir, counts_sql
        )
        assert (row_count, null_count) == (total, total - non_null_count)
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_category_effects_match_row_level_least_squares(spark, data_dir):
    order_lines = fetch_sql_rows(data_dir, estimates_sql.CATEGORISED_QUANTITIES)
    suppliers, customers, quantities = map(np.array, zip(*order_lines))
    design = np.hstack(
        [factor[:, None] == np.unique(factor) for factor in (suppliers, customers)]
    )
    log_quantities = np.log(quantities)
    predicted = design @ np.linalg.lstsq(design.astype(float), log_quantities)[0]

    rows = estimates.supplier_category_effect(spark, data_dir).collect()
    assert sum(row.line_count for row in rows) == len(order_lines)
    for row in rows:
        mask = (suppliers == row.supplier_category) & (
            customers == row.customer_category
        )
        assert row.line_count == mask.sum()
        assert row.mean_log_quantity == pytest.approx(
            log_quantities[mask].mean(), rel=1e-9
        )
        assert row.typical_quantity == pytest.approx(
            np.exp(predicted[mask][0]), rel=1e-9
        )


def test_disconnected_and_rare_categories_are_fitted_exactly(spark):
    observed = [("a", "x", 10**11, 1.0), ("a", "y", 1, 2.0), ("b", "z", 3, 5.0)]
    cells_df = create_literal_df(spark, observed, CELLS_SCHEMA)
    for row in with_predicted_quantity(cells_df, fit_effects(cells_df)).collect():
        assert row.typical_quantity == pytest.approx(
            np.exp(row.mean_log_quantity), rel=1e-8
        )


def test_high_cardinality_fit_matches_dense_least_squares(spark):
    rng, size = np.random.default_rng(0), 1001
    pairs = np.array(
        [(a, b) for a in range(size) for b in {a, *rng.integers(size, size=12)}]
    )
    counts = rng.integers(1, 9, len(pairs))
    means = rng.random(len(pairs))
    design = np.hstack([np.eye(size)[levels] for levels in pairs.T])
    weighted = design.T * counts
    predicted = design @ np.linalg.lstsq(weighted @ design, weighted @ means)[0]

    name_pairs = [tuple(map(str, pair)) for pair in pairs]
    cells_df = create_literal_df(
        spark, zip(*zip(*name_pairs), counts.tolist(), means.tolist()), CELLS_SCHEMA
    )
    fitted_rows = with_predicted_quantity(cells_df, fit_effects(cells_df)).collect()
    actual = {row[:2]: row.typical_quantity for row in fitted_rows}
    assert [actual[pair] for pair in name_pairs] == pytest.approx(
        np.exp(predicted), rel=1e-9
    )


def test_forecast_holdout_error_is_within_tolerance_of_baseline(spark, data_dir):
    forecast_df = estimates.item_demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast"),
        fetch_sql_rows(data_dir, estimates_sql.HELD_OUT_DEMAND),
    )
    actual, baseline, predicted = np.array(
        [row[2:] for row in forecast_df.collect()], float
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 1.1 * ((baseline - actual) ** 2).sum()


def test_holdout_data_does_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(holdout_quantity: int) -> list:
        days = range(1, 31)
        order_lines = [
            line(
                day,
                day,
                item_id=day % 3,
                quantity=day if day <= 16 else holdout_quantity,
            )
            for day in days
        ]
        folder = tmp_path / str(holdout_quantity)
        data_dir = write_source_tables(
            folder, order_headers=[order(d, d) for d in days], order_lines=order_lines
        )
        return estimates.item_demand_forecast(spark, data_dir).drop("actual").collect()

    zero_holdout_forecast = run_forecast(0)
    assert len(zero_holdout_forecast) == 3 * 14
    assert_same_rows(run_forecast(1000), zero_holdout_forecast)
