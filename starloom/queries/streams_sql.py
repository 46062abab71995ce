"""Expected final output of the streaming jobs, as batch queries in DuckDB SQL."""

from starloom.queries.extracts_sql import LINES, ORDERS
from starloom.queries.fleet_sql import WITH_CELLS
from starloom.queries.mart_sql import WITH_FIRST_LOAD

STREAMED_FACTS = f"""{WITH_FIRST_LOAD}
SELECT order_line_id, date_key, customer_name, city_name, item_name, logon_name, supplier_name,
       quantity, total_before_tax, total_after_tax
FROM sales
"""

DAILY_ORDERS = f"""
SELECT order_date, salesperson_id, count(*) AS order_count,
       count(*) FILTER (entered_at::DATE > order_date) AS late_count,
       max(entered_at::DATE - order_date)::INT AS max_delay_days
FROM {ORDERS} WHERE order_date IS NOT NULL GROUP BY order_date, salesperson_id
"""

MATCHED_LINES = f"""
SELECT order_line_id, order_id, order_date, customer_id, item_id, quantity
FROM {LINES} l JOIN {ORDERS} o USING (order_id)
WHERE l.entered_at BETWEEN o.entered_at - INTERVAL 24 HOUR AND o.entered_at + INTERVAL 24 HOUR
"""

DAILY_RECORD_OUTCOMES = f"""{WITH_CELLS}
SELECT entered_at::DATE AS entry_date, entity, coalesce(fault, 'accepted') AS status,
       count(*) AS record_count
FROM alone GROUP BY ALL
"""
