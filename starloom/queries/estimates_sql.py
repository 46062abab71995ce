"""DuckDB SQL for the exact results used to evaluate the estimates and models."""

from starloom.queries.extracts_sql import LINES, ORDER_DAYS, ORDERS, latest
from starloom.queries.mart_sql import WITH_FIRST_LOAD

EXACT_BUYERS = f"""
SELECT item_id, coalesce(month, 'all') AS period, count(*) AS line_count,
       count(DISTINCT customer_id) AS buyers
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM {LINES} JOIN {ORDERS} USING (order_id))
WHERE item_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY item_id, ROLLUP (month)
"""

SORTED_CATEGORY_TOTALS = f"""{WITH_FIRST_LOAD}
SELECT category_name, list(total_after_tax ORDER BY total_after_tax) FROM sales GROUP BY ALL
"""

EXACT_KEY_COUNTS = """
SELECT column_name, key_value, count(*) AS key_rows,
       sum(count(*)) OVER (PARTITION BY column_name) AS total_rows
FROM (SELECT 'item_id' AS column_name, item_id AS key_value FROM order_lines
      UNION ALL SELECT 'customer_id', customer_id FROM order_headers
      UNION ALL SELECT 'salesperson_id', salesperson_id FROM order_headers)
WHERE key_value IS NOT NULL GROUP BY column_name, key_value
"""

CATEGORISED_QUANTITIES = f"""
SELECT sc.code_name AS supplier_category, cc.code_name AS customer_category, quantity
FROM {LINES}
JOIN {ORDERS} USING (order_id)
JOIN {latest("customer_snapshots")} c USING (customer_id)
JOIN {latest("stock_item_snapshots")} USING (item_id)
JOIN {latest("supplier_snapshots")} s USING (supplier_id)
JOIN code_lists cc ON cc.code_id = c.category_id
JOIN code_lists sc ON sc.code_id = s.category_id
WHERE quantity > 0 AND sc.code_name IS NOT NULL AND cc.code_name IS NOT NULL
"""

HELD_OUT_DEMAND = f"""
WITH days AS (
    SELECT date_value, date_value > max(date_value) OVER () - 14 AS held_out FROM {ORDER_DAYS}),
sold AS (
    SELECT item_id, order_date AS date_value, sum(quantity) AS units
    FROM {LINES} JOIN {ORDERS} USING (order_id)
    WHERE quantity > 0 AND item_id IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT item_id, unnest((SELECT list(date_value) FROM days)) AS date_value
    FROM (SELECT DISTINCT item_id FROM sold JOIN days USING (date_value) WHERE NOT held_out))
SELECT item_id, date_value, coalesce(units, 0)::BIGINT AS actual,
       coalesce(avg(actual) FILTER (NOT held_out)
                OVER (PARTITION BY item_id, dayofweek(date_value)), 0) AS baseline
FROM grid JOIN days USING (date_value) LEFT JOIN sold USING (item_id, date_value)
QUALIFY held_out
"""
