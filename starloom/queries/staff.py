"""Queries that load the staff database, apply requests to it and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from starloom.functions.money import PAY_TYPE
from starloom.operators.joins import join_parent_columns, union_all
from starloom.plans.staff import jobs, lookups, onboarding, pay, reporting_lines
from starloom.plans.staff.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    REJECTED_EMPLOYEES,
    REQUEST_OUTCOMES,
)
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import SourceTables, create_literal_df
from starloom.sources.warehouse import Warehouse

# Minimum commission thresholds: the typical value, the lowest valid value and an invalid value.
COMMISSION_FLOORS = (4500, 0, -1)


def org_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees with constraint validation and return each one's status or rejection reason."""
    warehouse = Warehouse.temporary(spark)
    jobs.load_validated(SourceTables.from_folder(spark, data_dir), warehouse)
    loaded_df = warehouse.read(EMPLOYEES).selectExpr(
        "employee_id", "'loaded' AS status"
    )
    return loaded_df.union(warehouse.read(REJECTED_EMPLOYEES).select(loaded_df.columns))


def add_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all department requests and return the resulting departments table."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.store(
        DEPARTMENTS, onboarding.as_stored_departments(source.read("departments"))
    )
    with warehouse.load() as load:
        onboarding.add_departments(load, source.read("staff_requests"))
    return warehouse.read(DEPARTMENTS).drop("origin")


def onboard_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all hire requests and return the new hires and any managers created for them."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.load_unvalidated(source, warehouse)
    with warehouse.load() as load:
        onboarding.apply_requests(
            load, source.read("staff_requests").filter(onboarding.IS_HIRE)
        )
    return warehouse.read(EMPLOYEES).filter(isnotnull("request_id"))


def org_onboard_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome using case-insensitive department and manager lookups."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    jobs.load_unvalidated(source, warehouse)
    with warehouse.load() as load:
        onboarding.apply_requests(load, source.read("staff_requests"), ignore_case=True)

    outcomes, departments, employees = map(
        warehouse.read, (REQUEST_OUTCOMES, DEPARTMENTS, EMPLOYEES)
    )
    department_columns = {"department_name": "department_name"}
    manager_columns = {
        "manager_first_name": "first_name",
        "manager_last_name": "last_name",
    }
    outcomes = join_parent_columns(
        outcomes, "department_id", departments, "department_id", **department_columns
    )
    outcomes = join_parent_columns(
        outcomes, "manager_id", employees, "employee_id", **manager_columns
    )
    parent_columns = (
        "department_id",
        *department_columns,
        "manager_id",
        *manager_columns,
    )
    return outcomes.select("request_id", "status", *parent_columns, "employee_id")


def org_merge_employee_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the employee file into a table of existing hires and return each record's outcome."""
    source = SourceTables.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    source_employees = source.read("employees")
    jobs.load_unvalidated(
        source.with_table("employees", source_employees.limit(0)), warehouse
    )
    with warehouse.load() as load:
        onboarding.apply_requests(
            load, source.read("staff_requests").filter(onboarding.IS_HIRE)
        )
    jobs.merge_employees(source_employees, warehouse)

    stored_employees = warehouse.read(EMPLOYEES)
    loaded_df = stored_employees.filter(isnull("request_id")).selectExpr(
        "employee_id", "'loaded' AS status"
    )
    statuses = loaded_df.union(
        warehouse.read(REJECTED_EMPLOYEES).select(loaded_df.columns)
    )
    stored_columns = {"stored_folder": "file_folder", "stored_manager_id": "manager_id"}
    return join_parent_columns(
        statuses, "employee_id", stored_employees, "employee_id", **stored_columns
    )


def org_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full staff job and summarize headcount and pay by department."""
    warehouse = jobs.run_staff_job_from_path(
        spark, data_dir, new_scratch_path(spark, "staff")
    )
    return jobs.department_summary(warehouse)


def lookup_employee_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ID of each hire request's manager by name among existing employees."""
    requests, employees = _read(spark, data_dir, "staff_requests", "employees")
    name_columns = ("manager_first_name", "manager_last_name")
    hires = requests.filter(onboarding.IS_HIRE).select("request_id", *name_columns)
    return lookups.with_employee_id(hires, employees, *name_columns)


def lookup_department_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ID of each request's department by name among existing departments."""
    requests, departments = _read(spark, data_dir, "staff_requests", "departments")
    requested_departments = requests.select("request_id", "department_name")
    return lookups.with_department_id(
        requested_departments, departments, "department_name"
    )


def employees_by_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the commission reports for all thresholds in :data:`COMMISSION_FLOORS`."""
    employees, departments = _read(spark, data_dir, "employees", "departments")

    def build_report(floor: int) -> DataFrame:
        df = pay.employees_by_commission(employees, departments, floor)
        return df.select(lit(floor).cast(PAY_TYPE).alias("commission_floor"), "*")

    return union_all([build_report(floor) for floor in COMMISSION_FLOORS])


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary per department, with lead/lag values, mean and running pay total."""
    return pay.salary_ranking(*_read(spark, data_dir, "employees", "departments"))


def pay_against_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees paid below, at and above the default pay for new hires."""
    defaults = onboarding.DEFAULT_PAY
    defaults_df = create_literal_df(
        spark, defaults.items(), f"field string, default_value {PAY_TYPE}"
    )
    return pay.compare_with_defaults(
        *_read(spark, data_dir, "employees"), defaults_df, [*defaults]
    )


def reporting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-root employee's manager and folder path from the hierarchy root."""
    return reporting_lines.reporting_paths(*_read(spark, data_dir, "employees"))


def org_ancestor_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bridge table linking employees to their managers at every level."""
    bridge = reporting_lines.ancestor_bridge(*_read(spark, data_dir, "employees"))
    return Warehouse.temporary(spark).store("employee_ancestors", bridge)


def org_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and pay over each employee's subtree of the reporting hierarchy."""
    return reporting_lines.team_rollup(*_read(spark, data_dir, "employees"))


def org_unreachable_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose management chain contains a cycle or an unknown manager."""
    return reporting_lines.unreachable_employees(*_read(spark, data_dir, "employees"))


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return SourceTables.from_folder(spark, data_dir).read_all(*tables)
