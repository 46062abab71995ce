"""DuckDB SQL equivalents of the simple sales queries."""

from starloom.queries.dimensions_sql import CALENDAR, CITY_OFFERS, CUSTOMER_VERSIONS
from starloom.queries.extracts_sql import CITY_GEOGRAPHY, CUSTOMER_STAGE, ORDERS, latest
from starloom.queries.mart_sql import WITH_FIRST_LOAD
from starloom.queries.sales_sql import CATEGORY_RANK, RUNNING_MEAN

ORDERS_OF_NEW_YEAR = (
    f"SELECT * EXCLUDE (entered_at) FROM {ORDERS} WHERE order_date = '2013-01-01'"
)

ORDER_TIMELINESS = f"""
SELECT order_id, CASE WHEN entered_at < order_date + 1 THEN 'on_time'
                      WHEN order_date IS NOT NULL THEN 'late' ELSE 'undated' END AS timeliness
FROM {ORDERS}
"""


def _orders_with_calendar_sql(columns: str) -> str:
    return f"""
    SELECT order_id, order_date, {columns}
    FROM {ORDERS} LEFT JOIN ({CALENDAR}) ON date_value = order_date"""


ORDER_DATE_KEYS = _orders_with_calendar_sql("date_key")
ORDER_DATE_PARTS = _orders_with_calendar_sql("year, month, day, quarter")
ORDER_MONTHS = _orders_with_calendar_sql("start_of_month, end_of_month")
ORDER_DAY_NAMES = _orders_with_calendar_sql("month_name, day_name")
ORDER_WEEKS = _orders_with_calendar_sql(
    "date_trunc('week', order_date)::DATE AS week_start, week_start + 6 AS week_end"
)
ORDER_AGES = _orders_with_calendar_sql("(current_date - order_date)::INT AS age_days")

CUSTOMERS_WITHOUT_ORDERS = f"""
FROM {latest("customer_snapshots")} c
WHERE NOT EXISTS (FROM order_headers o WHERE o.customer_id = c.customer_id)
"""

ORDERED_ITEMS = f"""
FROM {latest("stock_item_snapshots")} WHERE item_id IN (SELECT item_id FROM order_lines)
"""

ITEM_SOURCING = f"""
SELECT item_id, item_name, supplier_name, code_name AS supplier_category
FROM {latest("stock_item_snapshots")}
LEFT JOIN {latest("supplier_snapshots")} USING (supplier_id)
LEFT JOIN code_lists ON code_id = category_id
"""

CROSS_BORDER_CUSTOMERS = f"""
SELECT snapshot_date, customer_id, customer_name, delivery_country_name, postal_country_name
FROM ({CUSTOMER_STAGE}) WHERE delivery_country_name <> postal_country_name
"""

DUPLICATE_NAME_CUSTOMERS = """
SELECT *, count(*) OVER (PARTITION BY snapshot_date, customer_name) AS namesakes
FROM customer_snapshots WHERE customer_name IS NOT NULL QUALIFY namesakes > 1
"""

SERVED_CITIES = f"""
SELECT *, EXISTS (
    FROM ({CITY_OFFERS}) o WHERE o.snapshot_date = c.snapshot_date AND o.city_name = c.city_name
     AND o.state_name = c.state_name AND o.country_name = c.country_name) AS served
FROM ({CITY_GEOGRAPHY}) c
"""

CUSTOMER_STANDING = f"""
SELECT customer_name, min(start_date) AS known_since,
       max(start_date) FILTER (end_date IS NULL) AS current_since
FROM ({CUSTOMER_VERSIONS}) GROUP BY customer_name
"""

DENORMALIZED_SALES = f"""{WITH_FIRST_LOAD}
SELECT order_line_id, date_value, customer_name, city_name, state_name, country_name, item_name,
       logon_name, supplier_name, total_after_tax
FROM sales
"""

SALES_RANKED_IN_CATEGORY = f"""{WITH_FIRST_LOAD}
SELECT order_line_id, category_name, date_key, total_after_tax, {CATEGORY_RANK} FROM sales
"""

SALES_WITH_RUNNING_MEAN = f"""{WITH_FIRST_LOAD}
SELECT order_line_id, customer_name, date_key, total_after_tax, {RUNNING_MEAN} FROM sales
"""
