"""Queries that run each sales mart load scenario and read back the stored results."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from starloom.errors import EmptyExtract, LoadStopped
from starloom.functions import money
from starloom.functions.dates import (
    date_key,
    date_literal,
    date_from_key,
    is_in_dates,
    key_of_day,
)
from starloom.operators.broadcasts import broadcast_within_budget
from starloom.operators.joins import alias_columns, lookup, union_all
from starloom.plans.sales import audits, reports, summary, widths
from starloom.plans.sales.live import LiveStar
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.member_lookups import MemberLookups
from starloom.plans.sales.orders import BUSINESS_NAMES, MEASURES, OrderFeed
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    FACTS,
    MEMBER_KEYS,
    ORDER_LOOKUP_COLUMNS,
    PRODUCT,
    RECOVERED,
    REJECTS,
    SALESPERSON,
    SUPPLIER,
    with_dimension_attributes,
)
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Four single-day loads, two range loads for all earlier and later dates, then a rerun of one day.
DAY_LOADS = (
    *((date(2013, 1, day), date(2013, 1, day)) for day in (1, 2, 3, 4)),
    (None, date(2012, 12, 31)),
    (date(2013, 1, 5), None),
    (date(2013, 1, 2), date(2013, 1, 2)),
)

_VERSION_DETAILS = {
    CUSTOMER: ("customer_name", "category_name", "start_date AS customer_start"),
    PRODUCT: ("item_name", "color_name", "start_date AS product_start"),
    SUPPLIER: (
        "supplier_name",
        "category_name AS supplier_category",
        "start_date AS supplier_start",
    ),
    CITY: ("city_name",),
    SALESPERSON: ("logon_name",),
}
_VERSION_NAMES = {
    CUSTOMER: ("customer_name", "start_date AS customer_start"),
    PRODUCT: ("item_name", "start_date AS product_start"),
    SUPPLIER: ("supplier_name", "start_date AS supplier_start"),
    CITY: ("city_name",),
    SALESPERSON: ("logon_name",),
}
_VERSION_COLUMNS = (
    "customer_name",
    "customer_start",
    "item_name",
    "product_start",
    "supplier_name",
    "supplier_start",
    "city_name",
    "logon_name",
    "total_after_tax",
)


def create_empty_mart(spark: SparkSession, data_dir: str, **options: bool) -> Mart:
    """Create an empty, temporary mart that exists for the lifetime of this application."""
    return Mart.at(spark, data_dir, new_scratch_path(spark, "mart"), **options)


def create_loaded_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Create a mart with :func:`create_empty_mart` and run its initial load."""
    mart = create_empty_mart(spark, data_dir)
    mart.first_load()
    return mart


def mart_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts from an initial load, with names joined from the dimensions."""
    mart = create_loaded_mart(spark, data_dir)
    key_cols = (*MEMBER_KEYS, "date_key")
    total_cols = ("total_before_tax", "total_after_tax")
    enriched_df = with_dimension_attributes(
        mart.read(FACTS), mart, ORDER_LOOKUP_COLUMNS
    )
    return enriched_df.select(
        "order_line_id", *key_cols, *BUSINESS_NAMES, *MEASURES, *total_cols
    )


def mart_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loads in :data:`DAY_LOADS` and return daily totals. Reloading a day is idempotent."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    for start_date, end_date in DAY_LOADS:
        try:
            mart.load_days(start_date, end_date)
        except EmptyExtract as error:
            log.warning(
                "the load from %s to %s failed: %s", start_date, end_date, error
            )
    return reports.daily_totals(mart)


def mart_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per snapshot and return each fact with the dimension versions current in its run."""
    mart = create_empty_mart(spark, data_dir)
    for period in _run_periods(mart):
        mart.run_period(*period)
    return _facts_with_versions(mart)


def mart_load_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per snapshot with case-insensitive business key matching and return all facts."""
    mart = create_empty_mart(spark, data_dir, ignore_case=True)
    for period in _run_periods(mart):
        mart.run_period(*period)
    facts_df = with_dimension_attributes(mart.read(FACTS), mart, _VERSION_NAMES)
    return facts_df.select("order_line_id", "date_key", *_VERSION_COLUMNS)


def mart_catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with the run that first loaded it.

    Each run reads only the rows entered by the end of its period. A late-arriving line still
    gets the dimension versions of its own period.
    """
    mart = create_empty_mart(spark, data_dir)
    run_dfs = []
    for run_date, start_date, end_date in _run_periods(mart):
        cutoff = end_date and datetime.combine(end_date + timedelta(1), time.min)
        loaded_dates = mart.run_period_and_catch_up(
            run_date, start_date, end_date, cutoff
        )
        written_df = mart.read(FACTS).filter(
            col("date_key").isin(*map(key_of_day, loaded_dates))
        )
        run_dfs.append(
            written_df.select("order_line_id", date_literal(run_date).alias("run"))
        )

    first_runs_df = (
        union_all(run_dfs)
        .groupBy("order_line_id")
        .agg(F.min("run").alias("loaded_run"))
    )
    period_run = mart.runs.run_date_of(date_from_key("date_key")).alias("period_run")
    facts_df = with_dimension_attributes(
        mart.read(FACTS).join(first_runs_df, "order_line_id"), mart, _VERSION_NAMES
    )
    return facts_df.select(
        "order_line_id", "date_key", period_run, "loaded_run", *_VERSION_COLUMNS
    )


def mart_retry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's load outcome when every run also retries previously rejected lines."""
    mart = create_empty_mart(spark, data_dir)
    for period in _run_periods(mart):
        mart.run_period(*period, retry_rejects=True)

    recovered_df = mart.read(RECOVERED).select("order_line_id", "reason", "run_date")
    (recovered_df,) = broadcast_within_budget(recovered_df)
    first_run = mart.runs.run_date_of(date_from_key("date_key"))
    facts_df = mart.read(FACTS).join(recovered_df, "order_line_id", "left")
    facts_df = with_dimension_attributes(facts_df, mart, _VERSION_NAMES)
    facts_df = facts_df.withColumn("loaded_run", coalesce("run_date", first_run))
    lines_df = union_all(
        [facts_df, mart.read(REJECTS).filter(isnotnull("order_line_id"))]
    )
    outcome_cols = (first_run.alias("first_run"), "loaded_run", "reason")
    return lines_df.select(
        "order_line_id", "date_key", *outcome_cols, *_VERSION_COLUMNS
    )


def mart_enforce_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each staged row and line when an initial load enforces length limits."""
    mart = create_empty_mart(spark, data_dir, enforce_widths=True)
    mart.first_load()
    return widths.width_outcomes(mart)


def mart_member_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per dimension member, using the facts sorted for each dimension's lookups."""
    lookups = MemberLookups(create_loaded_mart(spark, data_dir).warehouse)
    lookups.refresh()
    return lookups.member_totals()


def mart_monthly_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2013, 4, 1)
) -> DataFrame:
    """Compare the stored monthly sales before and after loading late-arriving rows."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    mart.catch_up(until=cutoff)
    summary.refresh_monthly_sales(mart.warehouse)
    before_df = mart.read(summary.MONTHLY_SALES).selectExpr(
        *summary.SUMMARY_GROUP,
        "fact_count AS facts_before",
        "total_after_tax AS total_before",
    )
    mart.catch_up()
    refreshed_months = summary.refresh_monthly_sales(mart.warehouse)
    comparison_df = lookup(
        mart.read(summary.MONTHLY_SALES),
        before_df,
        summary.SUMMARY_GROUP,
        nulls_match=True,
    )
    return comparison_df.fillna(0).withColumn(
        "refreshed", is_in_dates("month_start", refreshed_months)
    )


def mart_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's row count and usage after an initial load is interrupted twice.

    The first interruption occurs with some dimensions stored, the second with the facts written
    but not published. Each attempt uses a new mart instance and relies only on the persisted state.
    """
    mart_path = new_scratch_path(spark, "mart")
    for stop_table in (PRODUCT.table, FACTS):
        failing_warehouse = Warehouse(
            spark, mart_path, lambda tables, target=stop_table: target in tables
        )
        with suppress(LoadStopped):
            Mart(
                SourceTables.from_folder(spark, data_dir), failing_warehouse
            ).first_load()
    mart = Mart.at(spark, data_dir, mart_path)
    mart.first_load()
    return audits.star_usage(mart)


def mart_reload_late_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2013, 4, 1)
) -> DataFrame:
    """Compare daily fact counts and totals before and after loading rows entered since the cutoff."""
    mart = create_empty_mart(spark, data_dir)
    mart.refresh_dimensions()
    mart.catch_up(until=cutoff)
    facts_by_phase = {"before": mart.read(FACTS)}
    reloaded_dates = mart.catch_up()
    facts_by_phase["after"] = mart.read(FACTS)

    daily_df = (
        mart.source.read("order_headers").select("order_date").dropna().distinct()
    )
    daily_df = daily_df.withColumn("date_key", date_key("order_date"))
    for phase, facts_df in facts_by_phase.items():
        totals_df = facts_df.groupBy("date_key").agg(
            count("*").alias(f"facts_{phase}"),
            F.sum("total_after_tax")
            .cast(money.AMOUNT_SUM_TYPE)
            .alias(f"total_{phase}"),
        )
        daily_df = daily_df.join(totals_df, "date_key", "left")
    metric_cols = ("facts_before", "facts_after", "total_before", "total_after")
    was_reloaded = is_in_dates("order_date", reloaded_dates).alias("reloaded")
    return daily_df.select("order_date", was_reloaded, *metric_cols).fillna(0)


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order rows that an initial load would reject, with the reason for each."""
    rejects_df = (
        LiveStar(SourceTables.from_folder(spark, data_dir))
        .read(REJECTS)
        .drop("date_key")
    )
    return Warehouse.temporary(spark).store(REJECTS, rejects_df)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source order lines against the facts of an initial load, by day."""
    source = SourceTables.from_folder(spark, data_dir)
    return audits.reconcile(OrderFeed.of(source), LiveStar(source))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each order line's total before and after tax, exact to the cent."""
    lines_df = SourceTables.from_folder(spark, data_dir).read("order_lines")
    total_cols = alias_columns(money.line_totals(*map(col, MEASURES)))
    return (
        lines_df.select("order_line_id", *MEASURES)
        .distinct()
        .select("order_line_id", *total_cols)
    )


def _run_periods(mart: Mart) -> list[tuple[date, date | None, date | None]]:
    """Return ``(run_date, start_date, end_date)`` for each customer snapshot.

    Each period ends the day before the next snapshot. The first start date and the last end date
    are ``None`` (unbounded).
    """
    run_dates = mart.source.snapshot_dates("customer_snapshots") or [date.today()]
    end_dates = [next_run_date - timedelta(1) for next_run_date in run_dates[1:]]
    return list(zip(run_dates, [None, *run_dates[1:]], [*end_dates, None]))


def _facts_with_versions(mart: Mart) -> DataFrame:
    facts_df = mart.read(FACTS)
    enriched_df = with_dimension_attributes(facts_df, mart, _VERSION_DETAILS)
    attribute_cols = [
        name for name in enriched_df.columns if name not in facts_df.columns
    ]
    return enriched_df.select(
        "order_line_id", "date_key", *attribute_cols, "total_after_tax"
    )
