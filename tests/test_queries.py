"""Compare every SQL-expressible query with its reference SQL on sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.queries import (
    fleet,
    fleet_sql,
    load_steps,
    load_steps_sql,
    sales_lists,
    sales_lists_sql,
    staff,
    staff_lists,
    staff_lists_sql,
    staff_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql
from tests.plans import assert_scalable, checking_every_write

REFERENCE_SQL_BY_QUERY = {
    fleet.fleet_load: fleet_sql.RECORD_STATUSES,
    fleet.fleet_incremental_load: fleet_sql.RECORD_STATUSES,
    fleet.fleet_draw_ids: fleet_sql.GENERATED_IDS,
    fleet.fleet_pilot_directory: fleet_sql.PILOT_DIRECTORY,
    fleet.audit_schema: fleet_sql.RULE_AUDIT,
    fleet.validated_write: fleet_sql.BATCH_STATUSES,
    fleet.apply_defaults: fleet_sql.DEFAULTED_FIELDS,
    fleet.check_not_null: fleet_sql.MISSING_VALUES,
    fleet.check_types: fleet_sql.TYPE_VIOLATIONS,
    fleet.check_primary_key: fleet_sql.PRIMARY_KEY_VIOLATIONS,
    fleet.check_unique: fleet_sql.UNIQUE_VIOLATIONS,
    fleet.check_foreign_key: fleet_sql.ORPHANS,
    fleet.check_condition: fleet_sql.CHECK_VIOLATIONS,
    fleet.fleet_equipment_register: fleet_sql.EQUIPMENT_REGISTER,
    fleet.fleet_station_occupancy: fleet_sql.STATION_OCCUPANCY,
    fleet.fleet_repair_summary: fleet_sql.REPAIR_SUMMARY,
    fleet.fleet_pilot_address_history: fleet_sql.ADDRESS_PERIODS,
    fleet.fleet_account_groups: fleet_sql.ACCOUNT_GROUPS,
    fleet.typed_accounts: fleet_sql.TYPED_ACCOUNTS,
    load_steps.stage_sizes: load_steps_sql.STAGE_SIZES,
    load_steps.mirrored_suppliers: load_steps_sql.LATEST_SUPPLIERS,
    load_steps.customer_changes: load_steps_sql.CUSTOMER_CHANGES,
    load_steps.product_changes: load_steps_sql.PRODUCT_CHANGES,
    load_steps.supplier_changes: load_steps_sql.SUPPLIER_CHANGES,
    load_steps.salesperson_changes: load_steps_sql.SALESPERSON_CHANGES,
    load_steps.city_changes: load_steps_sql.CITY_CHANGES,
    load_steps.prepared_facts: load_steps_sql.KEYED_FACTS,
    load_steps.stored_facts: load_steps_sql.KEYED_FACTS,
    load_steps.rejects_after_adding_days: load_steps_sql.REJECTS_PER_DAY,
    load_steps.supplied_and_drawn_ids: load_steps_sql.SUPPLIED_AND_GENERATED_IDS,
    sales_lists.orders_of_day: sales_lists_sql.ORDERS_OF_NEW_YEAR,
    sales_lists.order_timeliness: sales_lists_sql.ORDER_TIMELINESS,
    sales_lists.order_date_keys: sales_lists_sql.ORDER_DATE_KEYS,
    sales_lists.order_date_parts: sales_lists_sql.ORDER_DATE_PARTS,
    sales_lists.order_months: sales_lists_sql.ORDER_MONTHS,
    sales_lists.order_day_names: sales_lists_sql.ORDER_DAY_NAMES,
    sales_lists.order_weeks: sales_lists_sql.ORDER_WEEKS,
    sales_lists.order_ages: sales_lists_sql.ORDER_AGES,
    sales_lists.customers_without_orders: sales_lists_sql.CUSTOMERS_WITHOUT_ORDERS,
    sales_lists.ordered_items: sales_lists_sql.ORDERED_ITEMS,
    sales_lists.item_sourcing: sales_lists_sql.ITEM_SOURCING,
    sales_lists.cross_border_customers: sales_lists_sql.CROSS_BORDER_CUSTOMERS,
    sales_lists.namesake_customers: sales_lists_sql.DUPLICATE_NAME_CUSTOMERS,
    sales_lists.served_cities: sales_lists_sql.SERVED_CITIES,
    sales_lists.customer_standing: sales_lists_sql.CUSTOMER_STANDING,
    sales_lists.described_sales: sales_lists_sql.DENORMALIZED_SALES,
    sales_lists.sales_ranked_in_category: sales_lists_sql.SALES_RANKED_IN_CATEGORY,
    sales_lists.sales_with_running_mean: sales_lists_sql.SALES_WITH_RUNNING_MEAN,
    staff.org_initial_load: staff_sql.EMPLOYEE_LOAD_STATUS,
    staff.add_departments: staff_sql.DEPARTMENTS_AFTER_REQUESTS,
    staff.onboard_employees: staff_sql.ADDED_EMPLOYEES,
    staff.org_merge_employee_file: staff_sql.MERGED_EMPLOYEES,
    staff.org_full_run: staff_sql.DEPARTMENT_SUMMARY,
    staff.lookup_employee_id: staff_sql.MANAGER_IDS,
    staff.lookup_department_id: staff_sql.DEPARTMENT_IDS,
    staff.employees_by_commission: staff_sql.COMMISSION_REPORTS,
    staff.salary_ranking: staff_sql.SALARY_RANKING,
    staff.pay_against_defaults: staff_sql.PAY_DEFAULT_COMPARISON,
    staff.reporting_paths: staff_sql.REPORTING_PATHS,
    staff.org_ancestor_bridge: staff_sql.ANCESTOR_BRIDGE,
    staff.org_team_rollup: staff_sql.TEAM_TOTALS,
    staff.org_unreachable_employees: staff_sql.UNREACHABLE_EMPLOYEES,
    staff_lists.all_employees: staff_lists_sql.ALL_EMPLOYEES,
    staff_lists.staff_directory: staff_lists_sql.STAFF_DIRECTORY,
    staff_lists.top_managers: staff_lists_sql.TOP_MANAGERS,
    staff_lists.high_commissions: staff_lists_sql.HIGH_COMMISSIONS,
    staff_lists.earners_per_floor: staff_lists_sql.EARNERS_PER_FLOOR,
    staff_lists.total_pay: staff_lists_sql.TOTAL_PAY,
    staff_lists.expected_folders: staff_lists_sql.EXPECTED_FOLDERS,
    staff_lists.folders_under_manager: staff_lists_sql.FOLDERS_UNDER_MANAGER,
    staff_lists.latest_namesakes: staff_lists_sql.LATEST_EMPLOYEE_PER_NAME,
    staff_lists.reporting_levels: staff_lists_sql.REPORTING_LEVELS,
    staff_lists.department_salaries: staff_lists_sql.DEPARTMENT_SALARIES,
    staff_lists.department_ranks: staff_lists_sql.DEPARTMENT_RANKS,
    staff_lists.next_lower_earners: staff_lists_sql.NEXT_LOWER_EARNERS,
    staff_lists.next_higher_earners: staff_lists_sql.NEXT_HIGHER_EARNERS,
    staff_lists.department_means: staff_lists_sql.DEPARTMENT_MEANS,
    staff_lists.running_payroll: staff_lists_sql.RUNNING_PAYROLL,
    storage.append_table: storage_sql.MONTHLY_APPENDS,
    storage.upsert_by_key: storage_sql.LATEST_ITEM_SNAPSHOTS,
    storage.write_clustered: storage_sql.LINES_PER_ITEM,
    storage.sort_rows: storage_sql.ORDER_POSITIONS,
    streams.stream_fact_load: streams_sql.STREAMED_FACTS,
    streams.stream_daily_orders: streams_sql.DAILY_ORDERS,
    streams.stream_match_lines_to_orders: streams_sql.MATCHED_LINES,
    streams.stream_fleet_validation: streams_sql.DAILY_RECORD_OUTCOMES,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits when tables are tiny."""
    data_dir = request.getfixturevalue(request.param)
    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in items)

    def check_query(query) -> None:
        result = query(spark, data_dir)
        assert_scalable(result)
        assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_QUERY[query])

    with checking_every_write():
        pool = ThreadPoolExecutor(4)
        yield {query: pool.submit(check_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
