"""DuckDB SQL equivalents of the simple staff queries."""

from starloom.queries.staff_sql import (
    ANCESTOR_BRIDGE,
    SALARY_RANKING,
    commission_report,
)

ALL_EMPLOYEES = "SELECT * FROM employees"

STAFF_DIRECTORY = """
SELECT employee_id, concat(first_name, ' ', last_name) AS employee_name, department_id,
       manager_id AS reports_to, NULL::DECIMAL(19, 4) AS salary
FROM employees
"""

TOP_MANAGERS = "SELECT * FROM employees WHERE manager_id IS NULL"

HIGH_COMMISSIONS = "SELECT * FROM employees WHERE commission >= 4500"

EARNERS_PER_FLOOR = " UNION ALL ".join(
    f"""SELECT ({floor})::DECIMAL(19, 4) AS commission_floor, count(*) AS earners
    FROM ({commission_report(floor)})""" for floor in (4500, 0, -1, "NULL")
)

TOTAL_PAY = """
SELECT employee_id, coalesce(e.commission, 0) AS commission,
       (salary + coalesce(e.commission, 0))::DECIMAL(38, 4) AS total_pay
FROM employees e
"""

EXPECTED_FOLDERS = """
SELECT employee_id, concat(first_name, last_name) AS expected_folder,
       expected_folder IS NOT DISTINCT FROM file_folder AS as_expected
FROM employees
"""

FOLDERS_UNDER_MANAGER = r"""
SELECT e.employee_id, m.file_folder || '\ ' || e.file_folder AS short_path
FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
"""

LATEST_EMPLOYEE_PER_NAME = """
SELECT * FROM employees WHERE first_name IS NOT NULL AND last_name IS NOT NULL
QUALIFY employee_id = max(employee_id) OVER (PARTITION BY first_name, last_name)
"""

REPORTING_LEVELS = f"""
SELECT employee_id, ancestor_id AS root_id, distance AS depth
FROM ({ANCESTOR_BRIDGE}) WHERE ancestor_is_root
"""

_SALARIES = "employee_id, employee_name, department_name, salary"

DEPARTMENT_SALARIES = f"SELECT {_SALARIES} FROM ({SALARY_RANKING})"

DEPARTMENT_RANKS = (
    f"SELECT {_SALARIES}, department_rank AS salary_rank FROM ({SALARY_RANKING})"
)

NEXT_LOWER_EARNERS = f"""
SELECT {_SALARIES}, next_lowest_employee AS neighbour_name, next_lowest AS neighbour_salary
FROM ({SALARY_RANKING})
"""

NEXT_HIGHER_EARNERS = f"""
SELECT {_SALARIES}, next_highest_employee AS neighbour_name, next_highest AS neighbour_salary
FROM ({SALARY_RANKING})
"""

DEPARTMENT_MEANS = f"SELECT {_SALARIES}, avg_salary FROM ({SALARY_RANKING})"

RUNNING_PAYROLL = """
SELECT employee_id, salary, sum(salary) OVER (ORDER BY salary DESC NULLS LAST) AS payroll
FROM employees
"""
