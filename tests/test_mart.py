"""Test which data the mart's load jobs write, preserve and reject."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from itertools import count

import pytest
from pyspark.sql.functions import lit, month

from starloom.errors import EmptyExtract, IntegrityError, LoadStopped, StarloomError
from starloom.operators.calendar import CALENDAR_TABLE
from starloom.plans.sales import audits, reports
from starloom.plans.sales.extracts import CUSTOMER_STAGE, MEMBER_STAGES
from starloom.plans.sales.live import LiveStar
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.orders import ORDER_STAGE, OrderFeed
from starloom.plans.sales.star import (
    CITY,
    CUSTOMER,
    FACTS,
    PRODUCT,
    REJECTS,
    SALESPERSON,
    with_dimension_attributes,
)
from starloom.plans.sales.summary import MONTHLY_SALES, refresh_monthly_sales
from starloom.plans.sales.widths import width_outcomes
from starloom.queries.mart import create_loaded_mart
from starloom.sources.files import HadoopFolder
from starloom.sources.scratch import get_application_folder
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from tests.building import FEB, JAN, line, order, shop, write_source_tables
from tests.comparing import assert_same_rows

SECOND, THIRD = date(2013, 1, 2), date(2013, 1, 3)
TWO_DAY_ORDERS = {
    "order_headers": [order(1, 1), order(2, 3)],
    "order_lines": [line(1, 1), line(2, 2)],
}


@pytest.fixture
def mart_over(spark, tmp_path, warehouse):
    """Return a factory that reopens the same stored mart with the given source tables."""
    source_ids = count()

    def open_mart(stop_at: str | None = None, **tables: list[dict]) -> Mart:
        folder = write_source_tables(
            tmp_path / f"source{next(source_ids)}", **shop() | tables
        )
        mart_warehouse = Warehouse(
            spark, warehouse.root, lambda published: stop_at in published
        )
        return Mart(SourceTables.from_folder(spark, folder), mart_warehouse)

    return open_mart


def read_order_line_ids(mart: Mart) -> list[int]:
    return sorted(row.order_line_id for row in mart.read(FACTS).collect())


def get_partition_folders(mart: Mart, date_key: int) -> list[str]:
    return [
        folder
        for folder in mart.warehouse.folders(FACTS)
        if folder.endswith(f"={date_key}")
    ]


def test_first_load_writes_staging_star_and_reject_tables(mart_over):
    mart = mart_over(
        order_headers=[
            order(1, 1),
            order(1, 1),
            order(2, 3, customer_id=2),
            order(3, 4),
        ],
        order_lines=[
            line(1, 1),
            line(1, 1),
            line(2, 2),
            line(3, 2, item_id=9),
            line(4, 2, None),
        ],
    )
    mart.first_load()
    assert all(mart.warehouse.has(stage.table) for stage in MEMBER_STAGES)
    assert read_order_line_ids(mart) == [1, 2]
    assert mart.warehouse.partitions(FACTS) == ["20130101", "20130103"]
    assert [
        mart.read(table).count() for table in (CITY.table, CALENDAR_TABLE, ORDER_STAGE)
    ] == [1, 4, 5]
    rejects_df = mart.read(REJECTS).select("order_line_id", "reason")
    assert_same_rows(rejects_df, [(None, "no_lines"), (3, "product"), (4, "measure")])


def test_each_table_is_read_at_its_own_latest_snapshot(mart_over):
    renamed_supplier = {
        "snapshot_date": FEB,
        "supplier_id": 1,
        "supplier_name": "Gleam",
    }
    mart = mart_over(
        supplier_snapshots=[*shop()["supplier_snapshots"], renamed_supplier],
        **TWO_DAY_ORDERS,
    )
    mart.first_load()
    assert read_order_line_ids(mart) == [1, 2]
    suppliers_df = mart.read("dim_supplier").select("supplier_name", "start_date")
    assert_same_rows(suppliers_df, [("Gleam", FEB)])


def test_duplicate_logon_resolves_to_highest_salesperson_id(mart_over):
    (salesperson,) = shop()["people_snapshots"]
    same_logon_people = [
        salesperson | {"person_id": 2, "full_name": "Abe Two"},
        salesperson
        | {"person_id": 3, "full_name": "Zoe Three", "is_salesperson": False},
    ]
    mart = mart_over(
        people_snapshots=[salesperson, *same_logon_people], **TWO_DAY_ORDERS
    )
    mart.first_load()
    enriched_df = with_dimension_attributes(
        mart.read(FACTS), mart, {SALESPERSON: ["full_name"]}
    )
    assert [row.full_name for row in enriched_df.collect()] == ["Abe Two"] * 2


def test_reloading_day_overwrites_only_its_partition(mart_over, no_broadcasts):
    mart = mart_over(**TWO_DAY_ORDERS)
    mart.first_load()
    original_folders = get_partition_folders(mart, 20130103), mart.warehouse.folders(
        CUSTOMER.table
    )
    mart.load_days(JAN, JAN)
    assert read_order_line_ids(mart) == [1, 2]

    null_price_mart = mart_over(
        **TWO_DAY_ORDERS | {"order_lines": [line(1, 1, price=None)]}
    )
    null_price_mart.load_days(JAN, SECOND)
    assert read_order_line_ids(mart) == [2]
    assert_same_rows(mart.read(REJECTS).select("order_line_id"), [(1,)])
    assert (
        get_partition_folders(mart, 20130103),
        mart.warehouse.folders(CUSTOMER.table),
    ) == original_folders


def test_empty_day_raises_with_error_code_and_preserves_staging(mart_over):
    mart = mart_over(**TWO_DAY_ORDERS)
    mart.first_load()
    stage_folders = mart.warehouse.folders(ORDER_STAGE)
    with pytest.raises(EmptyExtract, match="50001") as exc_info:
        mart.load_days(SECOND, SECOND)
    assert exc_info.value.code == 50001
    assert mart.warehouse.folders(ORDER_STAGE) == stage_folders
    assert read_order_line_ids(mart) == [1, 2]


def test_empty_staging_table_leaves_dimensions_unchanged(mart_over):
    mart = mart_over(
        **shop(JAN, FEB) | {"supplier_snapshots": shop()["supplier_snapshots"]}
    )
    mart.refresh_dimensions(JAN)
    customer_folders = mart.warehouse.folders(CUSTOMER.table)
    with pytest.raises(EmptyExtract, match="stage_suppliers"):
        mart.refresh_dimensions(FEB)
    assert mart.warehouse.folders(CUSTOMER.table) == customer_folders
    mart.refresh_dimensions(JAN)
    assert (
        mart.read(CUSTOMER_STAGE.table).filter(month("snapshot_date") == 1).count() == 2
    )


def test_fact_keeps_dimension_version_current_at_load_time(mart_over):
    tables = shop(JAN, FEB)
    tables["customer_snapshots"][2]["category_id"] = 2
    mart = mart_over(**tables, **TWO_DAY_ORDERS)
    mart.run_period(JAN, None, JAN)
    mart.run_period(FEB, THIRD, None)
    enriched_df = with_dimension_attributes(
        mart.read(FACTS), mart, {CUSTOMER: ["category_name"]}
    )
    expected = [(1, "Kiosk"), (2, "Chain")]
    assert_same_rows(enriched_df.select("order_line_id", "category_name"), expected)


def test_reloads_preserve_facts_and_use_historical_versions_for_late_lines(
    mart_over, no_broadcasts
):
    tables = shop(JAN, FEB)
    tables["customer_snapshots"][2]["category_id"] = 2
    del tables["customer_snapshots"][3]
    february_entry = {"entered_at": datetime(2013, 2, 5)}
    on_time = {
        "order_headers": [order(1, 1), order(2, 1, customer_id=2)],
        "order_lines": [line(1, 1), line(2, 2)],
    }
    mart = mart_over(**tables, **on_time)
    mart.run_period(JAN, None, date(2013, 1, 31))
    original_facts = mart.read(FACTS).collect()

    late_orders = [
        order(3, 9, **february_entry),
        order(4, 1, order_date=FEB, **february_entry),
    ]
    mart = mart_over(
        **tables,
        order_headers=on_time["order_headers"] + late_orders,
        order_lines=on_time["order_lines"]
        + [line(n + 10, n, **february_entry) for n in (1, 3, 4)],
    )
    mart.refresh_dimensions(FEB)
    expected = [(1, "Kiosk"), (2, "Kiosk"), (11, "Kiosk"), (13, "Kiosk"), (14, "Chain")]
    for reload in (mart.catch_up, mart.load_days):
        reload()
        assert_same_rows(mart.read(FACTS).filter("order_line_id < 10"), original_facts)
        enriched_df = with_dimension_attributes(
            mart.read(FACTS), mart, {CUSTOMER: ["category_name"]}
        )
        assert_same_rows(enriched_df.select("order_line_id", "category_name"), expected)


def test_recovered_reject_is_stored_once_and_survives_reload(mart_over):
    tables = shop(JAN, FEB) | {
        "order_headers": [order(1, 1, customer_id=2), order(2, 1)]
    }
    tables["order_lines"] = [line(1, 1), line(2, 1, item_id=9)]
    del tables["customer_snapshots"][1]
    mart = mart_over(**tables)
    mart.run_period(JAN, None, None)
    with pytest.raises(LoadStopped):
        mart_over(stop_at=FACTS, **tables).retry_rejects(FEB)
    assert read_order_line_ids(mart) == []

    for job in (mart.retry_rejects, mart.load_days, mart.retry_rejects):
        job()
        assert read_order_line_ids(mart) == [1]
    rejects_df = mart.read(REJECTS).select("order_line_id", "reason")
    assert_same_rows(rejects_df, [(None, "no_lines"), (2, "product")])


def test_case_insensitive_match_preserves_customer_version_and_orders(mart_over):
    tables = shop(JAN, FEB) | TWO_DAY_ORDERS
    tables["customer_snapshots"][2]["customer_name"] = "ADA "
    case_sensitive_mart = mart_over(**tables)
    mart = Mart(
        case_sensitive_mart.source, case_sensitive_mart.warehouse, ignore_case=True
    )
    mart.refresh_dimensions(JAN)
    mart.run_period(FEB, None, None)
    enriched_df = with_dimension_attributes(
        mart.read(FACTS), mart, {CUSTOMER: ["customer_name", "start_date"]}
    )
    assert_same_rows(
        enriched_df.select("customer_name", "start_date"), [("Ada", JAN)] * 2
    )
    with pytest.raises(StarloomError, match="ignore_case=True"):
        case_sensitive_mart.refresh_dimensions(FEB)


def test_load_succeeds_when_all_rows_of_staging_table_exceed_width_limits(mart_over):
    (supplier,) = shop()["supplier_snapshots"]
    base_mart = mart_over(
        supplier_snapshots=[supplier | {"fax": "9" * 21}], **TWO_DAY_ORDERS
    )
    mart = Mart(base_mart.source, base_mart.warehouse, enforce_widths=True)
    for _ in range(2):
        mart.first_load()
    unmatched_lines = [("line", line_id, "no_member", None) for line_id in (1, 2)]
    rejects_df = width_outcomes(mart).filter("status != 'accepted'")
    assert_same_rows(rejects_df, [("supplier", 1, "too_long", "fax"), *unmatched_lines])

    mart.warehouse.store(
        CITY.table, mart.read(CITY.table).withColumn("state_code", lit("x" * 6))
    )
    with pytest.raises(IntegrityError, match="dim_city holds text"):
        mart.first_load()


def test_extract_size_per_day_reports_error_code_for_empty_day(mart_over, warehouse):
    sizes_df = audits.extract_size_per_day(
        OrderFeed.of(mart_over(**TWO_DAY_ORDERS).source), warehouse
    )
    assert_same_rows(
        sizes_df.select("staged_rows", "error_code"), [(1, None), (0, 50001), (1, None)]
    )
    assert warehouse.read(ORDER_STAGE).count() == 2
    assert len(warehouse.unused_folders(ORDER_STAGE)) == 1


def test_load_cleans_up_scratch_folder(spark, mart_over):
    scratch = HadoopFolder(spark, get_application_folder(spark))
    original_names = scratch.names()
    mart_over(**TWO_DAY_ORDERS).first_load()
    assert scratch.names() == original_names


def test_restart_preserves_stored_keys_and_hides_uncommitted_facts(
    mart_over, warehouse
):
    with pytest.raises(LoadStopped):
        mart_over(stop_at=PRODUCT.table, **TWO_DAY_ORDERS).first_load()
    assert not warehouse.has(PRODUCT.table)
    original_customers = warehouse.read(CUSTOMER.table).collect()

    # A newer source snapshot arrives between attempts, but the load resumes with the original one.
    updated_tables = shop(JAN, FEB) | TWO_DAY_ORDERS
    updated_tables["customer_snapshots"][2]["customer_name"] = "Aaron"
    with pytest.raises(LoadStopped):
        mart_over(stop_at=FACTS, **updated_tables).first_load()
    mart = mart_over(**updated_tables)
    assert read_order_line_ids(mart) == [] and warehouse.has(CALENDAR_TABLE)
    stage_folders = warehouse.folders(ORDER_STAGE)

    for _ in range(2):
        mart.first_load()
        assert read_order_line_ids(mart) == [1, 2]
    assert_same_rows(mart.read(CUSTOMER.table), original_customers)
    assert warehouse.folders(ORDER_STAGE) == stage_folders and mart.catch_up() == []


def test_incomplete_dimension_refresh_blocks_fact_load(mart_over):
    tables = shop(JAN, FEB) | TWO_DAY_ORDERS
    tables["stock_item_snapshots"][1]["brand"] = "Lumen"
    mart = mart_over(**tables)
    mart.refresh_dimensions(JAN)
    with pytest.raises(LoadStopped):
        mart_over(stop_at=PRODUCT.table, **tables).refresh_dimensions(FEB)
    with pytest.raises(StarloomError, match="not been refreshed to the end"):
        mart.load_days()
    mart.run_period(FEB, None, None)
    assert read_order_line_ids(mart) == [1, 2]


def test_facts_with_unknown_dimension_key_are_not_published(mart_over):
    mart = mart_over(**TWO_DAY_ORDERS)
    mart.refresh_dimensions()
    mart.warehouse.store(PRODUCT.table, mart.read(PRODUCT.table).limit(0))
    with pytest.raises(IntegrityError, match="product_key 1"):
        mart.load_days()
    assert read_order_line_ids(mart) == []


def test_catch_up_rewrites_only_affected_partitions_then_advances_cutoff(mart_over):
    cutoff = datetime(2013, 1, 10)
    feed = {
        "order_headers": [order(1, 1), order(2, 3), order(3, 5, entered_at=cutoff)],
        "order_lines": [
            line(1, 1),
            line(2, 2),
            line(3, 2, entered_at=cutoff),
            line(4, 3),
        ],
    }
    mart = mart_over(**feed)
    mart.refresh_dimensions()
    mart.catch_up(until=cutoff)
    original_folders = get_partition_folders(mart, 20130101)

    with pytest.raises(LoadStopped):
        mart_over(stop_at=FACTS, **feed).catch_up()
    assert (mart.cutoff(), read_order_line_ids(mart)) == (cutoff, [1, 2])

    assert mart.catch_up() == [THIRD, date(2013, 1, 5)]
    assert read_order_line_ids(mart) == [1, 2, 3, 4]
    assert get_partition_folders(mart, 20130101) == original_folders
    assert mart.cutoff() > cutoff and mart.catch_up() == []
    empty_window_end = datetime(2013, 6, 1)
    assert mart.catch_up(empty_window_end) == [] and mart.cutoff() == empty_window_end


def test_first_catch_up_skips_loaded_partitions_without_new_rows(mart_over):
    headers = [order(1, 1), order(2, 2), order(3, 3)]
    lines = [line(1, 1), line(2, 2), line(3, 3)]
    mart = mart_over(order_headers=headers, order_lines=lines)
    mart.refresh_dimensions()
    mart.load_days(JAN, JAN)
    mart.load_days(SECOND, SECOND)
    original_folders = get_partition_folders(mart, 20130101)

    mart = mart_over(order_headers=headers, order_lines=[*lines, line(4, 2)])
    assert mart.catch_up() == [SECOND, THIRD]
    assert read_order_line_ids(mart) == [1, 2, 3, 4]
    assert get_partition_folders(mart, 20130101) == original_folders
    assert mart.catch_up() == []


def test_stored_mart_reports_match_live_star(spark, awkward_dir):
    mart = create_loaded_mart(spark, awkward_dir)
    live_star = LiveStar(mart.source)
    feed = OrderFeed.of(mart.source)
    for report in (
        reports.daily_totals,
        reports.sales_rollup_geography,
        reports.sales_by_supplier_category,
        reports.top_products_per_category,
        reports.salesperson_monthly_ranking,
        partial(audits.reconcile, feed),
        lambda star: star.read(REJECTS),
    ):
        assert_same_rows(report(mart), report(live_star))
