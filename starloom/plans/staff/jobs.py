"""Jobs that load the staff database and run its pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.functions.conditions import first_matching_label
from starloom.functions.money import PAY_SUM_TYPE
from starloom.operators.hierarchy import DANGLING, AncestryEndpoints
from starloom.operators.joins import (
    alias_columns,
    join_parent_columns,
    lookup,
    union_all,
)
from starloom.plans.staff import onboarding
from starloom.plans.staff.pay import employees_by_commission, salary_ranking
from starloom.plans.staff.reporting_lines import reporting_paths
from starloom.plans.staff.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    REJECTED_DEPARTMENTS,
    REJECTED_EMPLOYEES,
    STAFF,
)
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse

COMMISSION_REPORT = "report_commission"
RANKING_REPORT = "report_salary_ranking"
PATHS_REPORT = "report_paths"

REPORTED_COMMISSION_FLOOR = 4500

_MERGES_MARKER = f"{EMPLOYEES}.merges"


def load_validated(source: SourceTables, warehouse: Warehouse) -> None:
    """Load departments and employees with their source ids, enforcing all declared constraints.

    Invalid departments are quarantined. If the departments table already exists, it is left
    unchanged and only the employees are loaded, through :func:`merge_employees`.
    """
    if not warehouse.has(DEPARTMENTS):
        departments = source.read("departments")
        too_long = STAFF["department"].has_overlong_text()
        rejected = departments.filter(too_long).withColumn("status", lit("too_long"))
        valid = onboarding.as_stored_departments(departments.filter(~too_long))
        with warehouse.load() as load:
            load.replace_all({DEPARTMENTS: valid, REJECTED_DEPARTMENTS: rejected})
    merge_employees(source.read("employees"), warehouse)


def merge_employees(batch: DataFrame, warehouse: Warehouse) -> None:
    """Atomically merge a batch of employees into the warehouse, preserving their source ids.

    Rows with an existing id or a constraint violation are quarantined with their ``status`` and
    ``merge`` number, as are all descendants of a rejected manager. The merge is insert-only, so
    replaying a batch adds no employees. Ids generated later start above the highest stored id.
    """
    with scratch_scope(warehouse.spark), warehouse.load() as load:
        existing = warehouse.read(EMPLOYEES, if_absent=batch.schema)
        validated = materialize(
            with_load_status(batch, existing, warehouse.read(DEPARTMENTS))
        )
        valid = onboarding.as_stored_employees(
            validated.filter("status IS NULL").drop("status")
        )
        merge_number = int(warehouse.mark(_MERGES_MARKER) or 0) + 1
        rejected = validated.filter("status IS NOT NULL").withColumn(
            "merge", lit(merge_number)
        )
        run_concurrently(
            warehouse.spark,
            lambda: load.append(EMPLOYEES, valid),
            lambda: load.append(REJECTED_EMPLOYEES, rejected),
        )
        load.marks[_MERGES_MARKER] = str(merge_number)


def with_load_status(
    employees: DataFrame, existing: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add ``status``: each incoming employee's first rejection reason, or null if valid."""
    matched = lit(True)
    df = join_parent_columns(
        employees, "department_id", departments, "department_id", department=matched
    )
    df = join_parent_columns(df, "employee_id", existing, "employee_id", taken=matched)
    managers = union_all(
        [employees.select("employee_id"), existing.withColumn("old", matched)]
    )
    managers = managers.groupBy("employee_id").agg(
        (count("old") > 0).alias("manager_is_old")
    )
    df = lookup(df, managers, {"manager_id": "employee_id"})
    rejection_rules = {
        "id_taken": col("taken"),
        "negative_pay": STAFF["employee"].has_low_number(),
        "too_long": STAFF["employee"].has_overlong_text(),
        "unknown_department": isnotnull("department_id") & isnull("department"),
        "unknown_manager": isnotnull("manager_id") & isnull("manager_is_old"),
    }
    batch_manager_id = when(~col("manager_is_old"), col("manager_id")).alias(
        "manager_in_file"
    )
    direct_reason = first_matching_label(rejection_rules).alias("own")
    validated = materialize(
        df.select(*employees.columns, batch_manager_id, direct_reason)
    )

    # Filtering out invalid rows leaves their descendants with a dangling management chain.
    chains = AncestryEndpoints(
        validated.filter("own IS NULL"), "employee_id", "manager_in_file"
    ).lines()
    orphans = chains.filter(col("ending") == DANGLING)
    df = join_parent_columns(
        validated, "employee_id", orphans, "node", inherited=lit("manager_refused")
    )
    return df.select(*employees.columns, coalesce("own", "inherited").alias("status"))


def load_unvalidated(source: SourceTables, warehouse: Warehouse) -> None:
    """Load departments and employees without validation, unless they are already loaded."""
    if warehouse.has(EMPLOYEES):
        return
    departments, employees = source.read_all("departments", "employees")
    with warehouse.load() as load:
        load.replace_all(
            {
                DEPARTMENTS: onboarding.as_stored_departments(departments),
                EMPLOYEES: onboarding.as_stored_employees(employees),
            }
        )


def run_staff_job_from_path(
    spark: SparkSession, source_dir: str, target_dir: str
) -> Warehouse:
    """Run :func:`run_staff_job` on Parquet tables in ``source_dir``, writing to ``target_dir``."""
    warehouse = Warehouse(spark, target_dir)
    run_staff_job(SourceTables.from_folder(spark, source_dir), warehouse)
    return warehouse


def run_staff_job(source: SourceTables, warehouse: Warehouse) -> None:
    """Load both tables, add the requested departments, onboard the hires and write the reports.

    Safe to rerun after an interruption or when new requests arrive: no request is applied twice.
    """
    load_unvalidated(source, warehouse)
    requests = source.read("staff_requests")
    with scratch_scope(warehouse.spark), warehouse.load() as load:
        onboarding.add_departments(load, requests)
    with scratch_scope(warehouse.spark), warehouse.load() as load:
        onboarding.apply_requests(
            load, requests.filter(f"NOT {onboarding.IS_DEPARTMENT}")
        )
    write_reports(warehouse)


def write_reports(warehouse: Warehouse) -> None:
    """Overwrite the commission report, salary ranking and reporting paths in one transaction."""
    employees = warehouse.read(EMPLOYEES)
    departments = warehouse.read(DEPARTMENTS)
    floor = REPORTED_COMMISSION_FLOOR
    reports = {
        COMMISSION_REPORT: lambda: employees_by_commission(
            employees, departments, floor
        ),
        RANKING_REPORT: lambda: salary_ranking(employees, departments),
        PATHS_REPORT: lambda: reporting_paths(employees),
    }
    with scratch_scope(warehouse.spark), warehouse.load() as load:
        map_concurrently(
            warehouse.spark, lambda name: load.replace(name, reports[name]()), reports
        )


def department_summary(warehouse: Warehouse) -> DataFrame:
    """Return each department with its origin, headcounts, total salary and report row counts."""
    paths = warehouse.read(PATHS_REPORT)
    staff = join_parent_columns(
        warehouse.read(EMPLOYEES), "employee_id", paths, "employee_id", path=lit(True)
    )
    metrics = {
        "headcount": count("*"),
        "added_count": count("request_id"),
        "salary_total": F.sum("salary").cast(PAY_SUM_TYPE),
        "commission_count": count_if(col("commission") >= REPORTED_COMMISSION_FLOOR),
        "path_count": count("path"),
    }
    by_department = staff.groupBy("department_id").agg(*alias_columns(metrics))
    departments = warehouse.read(DEPARTMENTS).drop("request_id")
    return departments.join(by_department, "department_id", "left").fillna(
        0, list(metrics)
    )
