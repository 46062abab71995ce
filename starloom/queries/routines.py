"""Queries that call the lookups and reports as registered SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.money import PAY_SUM_TYPE
from starloom.plans.sales.order_report import register_order_report
from starloom.plans.staff.lookups import register_lookups
from starloom.plans.staff.pay import register_commission_report
from starloom.queries.mart import create_loaded_mart
from starloom.queries.staff import COMMISSION_FLOORS
from starloom.sources.tables import SourceTables

FIRST_DATES = ("2013-01-01", "2013-01-04")

_HIRE_PREVIEW = """
SELECT *, department_id IS NOT NULL AND manager_id IS NOT NULL AS parents_found
FROM (SELECT request_id,
             find_department_id(department_name) AS department_id,
             find_employee_id(manager_first_name, manager_last_name) AS manager_id,
             find_employee_id(first_name, last_name) AS namesake_id
      FROM {requests} WHERE request_kind = 'hire')
"""


def sql_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each hire request's department, manager and any existing employee with the same name."""
    source = SourceTables.from_folder(spark, data_dir)
    register_lookups(*source.read_all("departments", "employees"))
    return spark.sql(_HIRE_PREVIEW, requests=source.read("staff_requests"))


def sql_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each report's table function with several arguments; return a row count and two sums per call."""
    mart = create_loaded_mart(spark, data_dir)
    register_order_report(spark, mart)
    register_commission_report(*mart.source.read_all("employees", "departments"))
    queries = [
        _summary_sql(
            "employees_by_commission", threshold, f"{threshold}", "commission", "salary"
        )
        for threshold in COMMISSION_FLOORS
    ] + [
        _summary_sql(
            "order_facts_since",
            start_date,
            f"DATE '{start_date}'",
            "total_after_tax",
            "avg_by_date",
        )
        for start_date in FIRST_DATES
    ]
    return spark.sql(" UNION ALL ".join(queries))


def _summary_sql(
    report: str,
    arg_label: object,
    arg_sql: str,
    amount_col: str,
    second_amount_col: str,
) -> str:
    return f"""
    SELECT '{report}' AS report, '{arg_label}' AS argument, count(*) AS row_count,
           coalesce(sum(CAST({amount_col} AS {PAY_SUM_TYPE})), 0) AS amount,
           coalesce(sum(CAST({second_amount_col} AS {PAY_SUM_TYPE})), 0) AS second_amount
    FROM {report}({arg_sql})"""
