"""DuckDB SQL for the expected results of the individual load steps."""

from starloom.queries import dimensions_sql, extracts_sql
from starloom.queries.mart_sql import REJECTED_ORDERS, WITH_FIRST_LOAD
from starloom.queries.staff_sql import EMPLOYEE_LOAD_STATUS, build_hire_ctes

STAGE_SIZES = " UNION ALL ".join(
    f"SELECT 'stage_{name}' AS table_name, count(*) AS rows_written FROM ({stage_sql})"
    for name, stage_sql in {
        "customers": extracts_sql.CUSTOMER_STAGE,
        "products": extracts_sql.PRODUCT_STAGE,
        "salespeople": extracts_sql.SALESPERSON_STAGE,
        "suppliers": extracts_sql.SUPPLIER_STAGE,
    }.items()
)

LATEST_SUPPLIERS = f"SELECT * FROM {extracts_sql.latest('supplier_snapshots')}"


def _changes_sql(dimension_query: str, key: str, table: str) -> str:
    """Build a query for the dimension rows inserted or updated by the latest snapshot."""
    return f"""
    WITH earlier_rows AS (
        FROM {table} WHERE snapshot_date < (SELECT max(snapshot_date) FROM {table})),
    earlier AS (WITH {table} AS (FROM earlier_rows) FROM ({dimension_query}))
    SELECT *, if({key} IN (SELECT {key} FROM earlier), 'updated', 'inserted') AS action
    FROM (FROM ({dimension_query}) EXCEPT FROM earlier)"""


CUSTOMER_CHANGES = _changes_sql(
    dimensions_sql.CUSTOMER_VERSIONS, "customer_key", "customer_snapshots"
)
PRODUCT_CHANGES = _changes_sql(
    dimensions_sql.PRODUCT_VERSIONS, "product_key", "stock_item_snapshots"
)
SUPPLIER_CHANGES = _changes_sql(
    dimensions_sql.SUPPLIER_VERSIONS, "supplier_key", "supplier_snapshots"
)
SALESPERSON_CHANGES = _changes_sql(
    dimensions_sql.SALESPEOPLE, "salesperson_key", "people_snapshots"
)
CITY_CHANGES = _changes_sql(dimensions_sql.CITIES, "city_key", "customer_snapshots")

KEYED_FACTS = f"""{WITH_FIRST_LOAD}
SELECT order_line_id, customer_key, city_key, product_key, salesperson_key, supplier_key, date_key,
       quantity, unit_price, tax_rate, total_before_tax, total_after_tax
FROM sales
"""

REJECTS_PER_DAY = f"""
SELECT order_date, reason, count(*) AS row_count FROM ({REJECTED_ORDERS}) GROUP BY ALL
"""

_LOADED_EMPLOYEES = f"""
FROM employees SEMI JOIN (FROM ({EMPLOYEE_LOAD_STATUS}) WHERE status = 'loaded') USING (employee_id)
"""

SUPPLIED_AND_GENERATED_IDS = f"""{build_hire_ctes(employees=_LOADED_EMPLOYEES)}
SELECT employee_id, manager_id, request_id, added_as FROM new_employees
UNION ALL SELECT employee_id, manager_id, NULL, NULL FROM present
"""
