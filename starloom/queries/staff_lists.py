"""Simple queries on the staff tables, each built around a single operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, desc, isnull, lit

from starloom.functions.money import PAY_TYPE, PAY_SUM_TYPE, mean_pay
from starloom.functions.text import concat_skip_null, display_name
from starloom.operators import windows
from starloom.operators.hierarchy import Forest
from starloom.operators.joins import (
    join_parent_columns,
    lookup,
    deduplicate_by_key,
    union_all,
)
from starloom.plans.staff.pay import employees_by_commission
from starloom.plans.staff.reporting_lines import PATH_SEPARATOR
from starloom.queries.staff import COMMISSION_FLOORS
from starloom.sources.tables import SourceTables


def all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee file with its declared schema."""
    return SourceTables.from_folder(spark, data_dir).read("employees")


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's name, department and manager, with salary masked as null for sharing."""
    return all_employees(spark, data_dir).select(
        "employee_id",
        display_name("first_name", "last_name").alias("employee_name"),
        "department_id",
        col("manager_id").alias("reports_to"),
        lit(None).cast(PAY_TYPE).alias("salary"),
    )


def top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have no manager."""
    return all_employees(spark, data_dir).filter(isnull("manager_id"))


def high_commissions(
    spark: SparkSession, data_dir: str, floor: int = 4500
) -> DataFrame:
    """Return employees whose commission is at least ``floor``, including those with no department."""
    return all_employees(spark, data_dir).filter(col("commission") >= floor)


def earners_per_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commission report rows per threshold. A negative or null threshold yields 0."""
    source = SourceTables.from_folder(spark, data_dir)
    employees, departments = source.read_all("employees", "departments")
    return union_all(
        [
            employees_by_commission(employees, departments, floor).agg(
                lit(floor).cast(PAY_TYPE).alias("commission_floor"),
                count("*").alias("earners"),
            )
            for floor in (*COMMISSION_FLOORS, None)
        ]
    )


def total_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary plus commission. A null commission counts as 0; a null salary yields null."""
    commission = coalesce("commission", lit(0)).cast(PAY_TYPE)
    return all_employees(spark, data_dir).select(
        "employee_id",
        commission.alias("commission"),
        (col("salary") + commission).cast(PAY_SUM_TYPE).alias("total_pay"),
    )


def expected_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's folder with the one onboarding would assign."""
    expected_folder = concat_skip_null("first_name", "last_name")
    return all_employees(spark, data_dir).select(
        "employee_id",
        expected_folder.alias("expected_folder"),
        expected_folder.eqNullSafe(col("file_folder")).alias("as_expected"),
    )


def folders_under_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each employee's folder with their direct manager's, giving null if either is missing."""
    employees = all_employees(spark, data_dir)
    joined_df = join_parent_columns(
        employees, "manager_id", employees, "employee_id", upper_folder="file_folder"
    )
    path = concat("upper_folder", lit(PATH_SEPARATOR), "file_folder")
    return joined_df.select("employee_id", path.alias("short_path"))


def latest_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate employees by non-null first and last name, keeping the highest ID as lookups do."""
    name_columns = ["first_name", "last_name"]
    return deduplicate_by_key(
        all_employees(spark, data_dir).dropna(subset=name_columns),
        name_columns,
        "employee_id",
    )


def reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root manager and hierarchy depth of each employee reachable from a root."""
    hierarchy = Forest(
        all_employees(spark, data_dir), "employee_id", "manager_id"
    ).lines()
    return hierarchy.selectExpr("node AS employee_id", "root AS root_id", "depth")


def department_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department name and salary of each employee with a matching department."""
    source = SourceTables.from_folder(spark, data_dir)
    employees, departments = source.read_all("employees", "departments")
    employee_name = display_name("first_name", "last_name").alias("employee_name")
    staff = employees.join(departments, "department_id")
    return staff.select("employee_id", employee_name, "department_name", "salary")


def department_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by descending salary, partitioned by department name."""
    staff = department_salaries(spark, data_dir)
    return windows.with_rank(
        staff, ["department_name"], ["salary"], "salary_rank", descending=True
    )


def next_lower_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each employee with the next one in their department by descending salary (lead)."""
    return _with_neighbour(spark, data_dir, windows.next_row("employee_name", "salary"))


def next_higher_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each employee with the previous one in their department by descending salary (lag)."""
    return _with_neighbour(
        spark, data_dir, windows.previous_row("employee_name", "salary")
    )


def department_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary with the mean salary for their department name."""
    staff = department_salaries(spark, data_dir)
    return windows.with_group_totals(
        staff, ["department_name"], avg_salary=mean_pay("salary")
    )


def running_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's company-wide running salary total, highest first and including ties."""
    staff = all_employees(spark, data_dir).select("employee_id", "salary")
    salary = col("salary").cast(PAY_SUM_TYPE)
    running_totals = windows.running_sums(
        staff, [], ["salary"], "payroll", salary, descending=True
    )
    return lookup(staff, running_totals, ["salary"], nulls_match=True)


def _with_neighbour(
    spark: SparkSession, data_dir: str, offset_measure: windows.WindowMeasure
) -> DataFrame:
    staff = department_salaries(spark, data_dir)
    order_by = [desc("salary"), "employee_id"]
    return windows.with_window_measures(
        staff, ["department_name"], order_by, other=offset_measure
    ).selectExpr(
        *staff.columns,
        "other.employee_name AS neighbour_name",
        "other.salary AS neighbour_salary",
    )
