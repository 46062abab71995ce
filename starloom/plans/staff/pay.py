"""Commission and salary reports. Both exclude employees without a matching department."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from starloom.concurrency import run_concurrently
from starloom.functions.money import PAY_TYPE, PAY_SUM_TYPE, mean_pay
from starloom.functions.text import display_name
from starloom.operators.joins import alias_columns, lookup
from starloom.operators.windows import (
    next_row,
    previous_row,
    rank_distinct_values,
    running_sums,
    with_window_measures,
)

_COMMISSION_COLUMNS = (
    "first_name",
    "last_name",
    "salary",
    "commission",
    "file_folder",
    "department_name",
    "department_desc",
)

_TABLE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION employees_by_commission(lowest {PAY_TYPE}) RETURNS TABLE RETURN
SELECT * FROM commission_report_rows WHERE commission >= lowest AND lowest >= 0
"""


def employees_by_commission(
    employees: DataFrame, departments: DataFrame, floor: Decimal | int | None
) -> DataFrame:
    """Return employees with commission of at least ``floor``; none for a negative or null floor."""
    min_commission = lit(floor).cast(PAY_TYPE)
    joined = employees.join(departments, "department_id").select(*_COMMISSION_COLUMNS)
    return joined.filter((col("commission") >= min_commission) & (min_commission >= 0))


def register_commission_report(employees: DataFrame, departments: DataFrame) -> None:
    """Register a temporary table function: ``SELECT * FROM employees_by_commission(4500)``."""
    report = employees_by_commission(employees, departments, floor=0)
    report.createOrReplaceTempView("commission_report_rows")
    employees.sparkSession.sql(_TABLE_FUNCTION)


def salary_ranking(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Rank employees by salary within each department name, sorting both in descending order.

    Each row has its rank, the next lower- and higher-paid employees (ties broken by id), the
    department's mean salary, and ``total_compensation``: the company-wide pay of everyone with an
    equal or higher salary. No large department or skewed salary value has to fit in a single task.
    """
    staff = employees.join(departments, "department_id").select(
        "employee_id",
        display_name("first_name", "last_name").alias("employee_name"),
        "department_name",
        "salary",
        coalesce("commission", lit(0)).cast(PAY_TYPE).alias("commission"),
    )
    partition_by = ["department_name"]
    order_by = ["salary"]
    fields = ("salary", "employee_name")
    lead_lag = {"lower": next_row(*fields), "higher": previous_row(*fields)}
    compensation = col("salary") + col("commission")
    windowed, department_ranks, totals = run_concurrently(
        staff.sparkSession,
        lambda: with_window_measures(
            staff, partition_by, [desc("salary"), "employee_id"], **lead_lag
        ),
        lambda: rank_distinct_values(
            staff, partition_by, order_by, "department_rank", descending=True
        ),
        lambda: running_sums(
            staff, [], order_by, "total", compensation, descending=True
        ),
    )
    avg_salaries = staff.groupBy(partition_by).agg(
        mean_pay("salary").alias("avg_salary")
    )
    salary_stats = lookup(
        department_ranks, avg_salaries, partition_by, nulls_match=True
    )
    salary_stats = lookup(salary_stats, totals, order_by, nulls_match=True)

    lead_lag_columns = {
        "next_lowest": "lower.salary",
        "next_lowest_employee": "lower.employee_name",
        "next_highest": "higher.salary",
        "next_highest_employee": "higher.employee_name",
    }
    report = lookup(
        windowed, salary_stats, [*partition_by, *order_by], nulls_match=True
    ).select(
        "employee_id",
        "department_rank",
        "employee_name",
        "department_name",
        "salary",
        *alias_columns(lead_lag_columns),
        "avg_salary",
        "commission",
        col("total").cast(PAY_SUM_TYPE).alias("total_compensation"),
    )
    return report.orderBy(desc("department_name"), "department_rank", "employee_id")


def compare_with_defaults(
    employees: DataFrame, defaults: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count the values below, equal to and above each default, as well as the nulls.

    Returns one row per row of ``defaults`` (``field``, ``default_value``).
    """
    unpivoted = employees.unpivot([], list(fields), "field", "value")
    value_counts = unpivoted.groupBy("field", "value").count()
    conditions = {
        "below_count": "value < default_value",
        "equal_count": "value = default_value",
        "above_count": "value > default_value",
        "null_count": "value IS NULL",
    }
    sums = [
        expr(f"sum(count) FILTER (WHERE {condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    counts = value_counts.join(defaults, "field").groupBy(defaults.columns).agg(*sums)
    return lookup(defaults, counts, defaults.columns, nulls_match=True).fillna(
        0, list(conditions)
    )
