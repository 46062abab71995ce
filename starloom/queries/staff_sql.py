"""DuckDB SQL equivalents of the staff queries, using standard window functions and recursive CTEs."""

EMPLOYEE_LOAD_STATUS = """
WITH RECURSIVE checked AS (
    SELECT employee_id, manager_id,
           CASE WHEN salary < 0 OR commission < 0 THEN 'negative_pay'
                WHEN length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
                     OR length(rtrim(file_folder, ' ')) > 256 THEN 'too_long'
                WHEN department_id IS NOT NULL AND department_id NOT IN (
                     SELECT department_id FROM departments
                     WHERE coalesce(length(rtrim(department_name, ' ')), 0) <= 50
                       AND length(rtrim(department_desc, ' ')) <= 150) THEN 'unknown_department'
                WHEN manager_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_manager'
           END AS fault
    FROM employees),
refused AS (
    SELECT employee_id FROM checked WHERE fault IS NOT NULL
    UNION SELECT c.employee_id FROM checked c JOIN refused r ON c.manager_id = r.employee_id)
SELECT employee_id,
       coalesce(fault, if(employee_id IN (FROM refused), 'manager_refused', 'loaded')) AS status
FROM checked
"""

DEPARTMENTS_AFTER_REQUESTS = """
SELECT *, NULL::BIGINT AS request_id FROM departments
UNION ALL
SELECT (SELECT coalesce(max(department_id), 0) FROM departments)
       + row_number() OVER (ORDER BY request_id), department_name, department_desc, request_id
FROM staff_requests WHERE request_kind = 'department' AND department_desc IS NOT NULL
"""


def build_hire_ctes(
    departments: str = "FROM departments", employees: str = "FROM employees"
) -> str:
    """Build the CTEs for the ``new_departments`` and ``new_employees`` created by hire requests."""
    return f"""
    WITH RECURSIVE known AS ({departments}), present AS ({employees}),
    hires AS (
        FROM (SELECT * REPLACE (
                  if(list_contains(omitted, 'salary'), 48000, salary) AS salary,
                  if(list_contains(omitted, 'commission'), 4500, commission) AS commission)
              FROM staff_requests WHERE request_kind = 'hire' AND department_name IS NOT NULL)
        WHERE (salary < 0 OR commission < 0) IS NOT TRUE),
    new_departments AS (
        SELECT (SELECT coalesce(max(department_id), 0) FROM known)
               + row_number() OVER (ORDER BY min(request_id)) AS department_id, department_name
        FROM hires ANTI JOIN known USING (department_name) GROUP BY department_name),
    people AS (
        SELECT request_id, 2 * request_id::HUGEINT + 1 AS moment, first_name, last_name,
               'hire' AS added_as
        FROM hires
        UNION ALL
        SELECT request_id, 2 * request_id::HUGEINT, manager_first_name, manager_last_name, 'manager'
        FROM hires h
        WHERE manager_first_name IS NOT NULL AND manager_last_name IS NOT NULL
          AND NOT EXISTS (FROM present e WHERE e.first_name = h.manager_first_name
                          AND e.last_name = h.manager_last_name)
          AND NOT EXISTS (FROM hires e WHERE e.first_name = h.manager_first_name
                          AND e.last_name = h.manager_last_name AND e.request_id < h.request_id)
        QUALIFY request_id = min(request_id) OVER (
            PARTITION BY manager_first_name, manager_last_name)),
    numbered AS (
        SELECT *, (SELECT coalesce(max(employee_id), 0) FROM present)
                  + row_number() OVER (ORDER BY moment) AS employee_id
        FROM people),
    everyone AS (FROM numbered UNION ALL BY NAME FROM present),
    new_employees AS (
        SELECT employee_id,
               (SELECT max(department_id) FROM (FROM known UNION ALL BY NAME FROM new_departments) d
                WHERE d.department_name = h.department_name) AS department_id,
               (SELECT max(employee_id) FROM everyone e
                WHERE e.first_name = h.manager_first_name AND e.last_name = h.manager_last_name
                  AND p.added_as = 'hire' AND e.employee_id < p.employee_id) AS manager_id,
               p.first_name, p.last_name, salary, commission,
               concat(p.first_name, p.last_name) AS file_folder, request_id, added_as
        FROM numbered p JOIN hires h USING (request_id))
    """


ADDED_EMPLOYEES = f"{build_hire_ctes()} FROM new_employees"

MERGED_EMPLOYEES = f"""{build_hire_ctes(employees="FROM employees WHERE false")},
checked AS (
    SELECT employee_id, manager_id,
           CASE WHEN employee_id IN (SELECT employee_id FROM new_employees) THEN 'id_taken'
                WHEN salary < 0 OR commission < 0 THEN 'negative_pay'
                WHEN length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
                     OR length(rtrim(file_folder, ' ')) > 256 THEN 'too_long'
                WHEN department_id IS NOT NULL AND department_id NOT IN (
                     SELECT department_id FROM known UNION SELECT department_id FROM new_departments
                     ) THEN 'unknown_department'
                WHEN manager_id NOT IN (
                     SELECT employee_id FROM employees UNION SELECT employee_id FROM new_employees
                     ) THEN 'unknown_manager'
           END AS fault
    FROM employees),
refused AS (
    SELECT employee_id FROM checked WHERE fault <> 'id_taken'
    UNION
    SELECT c.employee_id FROM checked c JOIN refused r ON c.manager_id = r.employee_id
    WHERE fault IS NULL),
statuses AS (
    SELECT employee_id,
           coalesce(fault, if(employee_id IN (FROM refused), 'manager_refused', 'loaded')) AS status
    FROM checked),
stored AS (
    FROM new_employees UNION ALL BY NAME
    FROM employees SEMI JOIN (FROM statuses WHERE status = 'loaded') USING (employee_id))
SELECT employee_id, status, file_folder AS stored_folder, manager_id AS stored_manager_id
FROM statuses LEFT JOIN stored USING (employee_id)
"""

DEPARTMENT_SUMMARY = f"""{build_hire_ctes(DEPARTMENTS_AFTER_REQUESTS)},
staff AS (FROM employees UNION ALL BY NAME FROM new_employees),
reached AS (
    SELECT employee_id FROM staff WHERE manager_id IS NULL
    UNION ALL SELECT s.employee_id FROM staff s JOIN reached r ON s.manager_id = r.employee_id),
final AS (
    SELECT department_id, department_name, department_desc,
           if(request_id IS NULL, 'existing', 'requested') AS origin FROM known
    UNION ALL
    SELECT department_id, department_name, department_name, 'onboarding' FROM new_departments)
SELECT final.*, count(s.employee_id) AS headcount, count(request_id) AS added_count,
       coalesce(sum(salary), 0) AS salary_total,
       count(*) FILTER (commission >= 4500) AS commission_count,
       count(r.employee_id) FILTER (manager_id IS NOT NULL) AS path_count
FROM final
LEFT JOIN staff s ON s.department_id = final.department_id
LEFT JOIN reached r ON r.employee_id = s.employee_id
GROUP BY ALL
"""

MANAGER_IDS = """
SELECT request_id, manager_first_name, manager_last_name,
       (SELECT max(employee_id) FROM employees e
        WHERE e.first_name = manager_first_name AND e.last_name = manager_last_name) AS employee_id
FROM staff_requests WHERE request_kind = 'hire'
"""

DEPARTMENT_IDS = """
SELECT request_id, department_name,
       (SELECT max(department_id) FROM departments d WHERE d.department_name = r.department_name)
           AS department_id
FROM staff_requests r
"""


def commission_report(floor: int | str) -> str:
    """Build the commission report query for a minimum commission of ``floor``."""
    return f"""
    SELECT ({floor})::DECIMAL(19, 4) AS commission_floor, first_name, last_name, salary, commission,
           file_folder, department_name, department_desc
    FROM employees JOIN departments USING (department_id)
    WHERE commission >= {floor} AND {floor} >= 0"""


COMMISSION_REPORTS = " UNION ALL ".join(map(commission_report, (4500, 0, -1)))

SALARY_RANKING = """
WITH staff AS (
    SELECT employee_id, concat(first_name, ' ', last_name) AS employee_name, department_name,
           salary, coalesce(commission, 0) AS commission,
           (sum(salary) OVER department * 10000)::HUGEINT AS units,
           count(salary) OVER department AS earners
    FROM employees JOIN departments USING (department_id)
    WINDOW department AS (PARTITION BY department_name))
SELECT employee_id,
       rank() OVER (PARTITION BY department_name ORDER BY salary DESC NULLS LAST)
           AS department_rank,
       employee_name, department_name, salary,
       lead(salary) OVER ladder AS next_lowest,
       lead(employee_name) OVER ladder AS next_lowest_employee,
       lag(salary) OVER ladder AS next_highest,
       lag(employee_name) OVER ladder AS next_highest_employee,
       ((sign(units) * ((2 * abs(units) + earners) // (2 * earners)))::DECIMAL(30, 0) * 0.0001)
           ::DECIMAL(19, 4) AS avg_salary,
       commission,
       sum(salary + commission) OVER (ORDER BY salary DESC NULLS LAST) AS total_compensation
FROM staff
WINDOW ladder AS (PARTITION BY department_name ORDER BY salary DESC NULLS LAST, employee_id)
ORDER BY department_name DESC NULLS LAST
"""

PAY_DEFAULT_COMPARISON = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {value}::DECIMAL(19, 4) AS default_value,
           count(*) FILTER ({field} < {value}) AS below_count,
           count(*) FILTER ({field} = {value}) AS equal_count,
           count(*) FILTER ({field} > {value}) AS above_count,
           count(*) FILTER ({field} IS NULL) AS null_count
    FROM employees""" for field, value in (("salary", 48000), ("commission", 4500)))

REPORTING_PATHS = r"""
WITH RECURSIVE paths AS (
    SELECT employee_id, file_folder AS file_path FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, file_path || '\ ' || e.file_folder
    FROM employees e JOIN paths ON e.manager_id = paths.employee_id)
SELECT e.employee_id, e.last_name, e.first_name, e.department_id, e.file_folder, file_path,
       m.last_name AS manager_last_name, m.first_name AS manager_first_name, e.manager_id
FROM paths
JOIN employees e ON e.employee_id = paths.employee_id
JOIN employees m ON m.employee_id = e.manager_id
ORDER BY e.employee_id
"""

ANCESTOR_BRIDGE = """
WITH RECURSIVE lines AS (
    SELECT employee_id, [employee_id] AS upward FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, list_prepend(e.employee_id, upward)
    FROM employees e JOIN lines ON e.manager_id = lines.employee_id)
SELECT employee_id, unnest(upward) AS ancestor_id,
       (generate_subscripts(upward, 1) - 1)::INT AS distance,
       unnest(upward) = upward[-1] AS ancestor_is_root
FROM lines
"""

TEAM_TOTALS = f"""
WITH bridge AS ({ANCESTOR_BRIDGE})
SELECT up.employee_id, up.ancestor_id AS root_id, up.distance AS depth,
       count(*) FILTER (down.distance = 1) AS direct_reports, count(*) AS team_size,
       coalesce(sum(salary), 0) AS team_salary, coalesce(sum(commission), 0) AS team_commission,
       max(down.distance) AS levels_below
FROM bridge up
JOIN bridge down ON down.ancestor_id = up.employee_id
JOIN employees e ON e.employee_id = down.employee_id
WHERE up.ancestor_is_root GROUP BY ALL
"""

UNREACHABLE_EMPLOYEES = """
WITH RECURSIVE above AS (
    SELECT employee_id, manager_id AS ancestor_id FROM employees
    UNION
    SELECT a.employee_id, e.manager_id
    FROM above a JOIN employees e ON e.employee_id = ancestor_id),
on_cycle AS (SELECT employee_id FROM above WHERE employee_id = ancestor_id),
adrift AS (
    SELECT employee_id FROM employees WHERE manager_id NOT IN (SELECT employee_id FROM employees))
SELECT employee_id, if(bool_or(employee_id = ancestor_id), 'in_cycle', 'below_cycle') AS problem,
       min(ancestor_id) AS anchor_id, count(*)::INT AS cycle_length
FROM above WHERE ancestor_id IN (FROM on_cycle) GROUP BY employee_id
UNION ALL SELECT employee_id, 'unknown_manager', employee_id, NULL FROM adrift
UNION ALL SELECT employee_id, 'below_unknown', ancestor_id, NULL
FROM above WHERE ancestor_id IN (FROM adrift)
"""
