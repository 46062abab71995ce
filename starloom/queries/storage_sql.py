"""Expected results of the table write strategies, in DuckDB SQL."""

MONTHLY_APPENDS = """
SELECT date_trunc('month', entered_at)::DATE AS batch_month, count(*) AS rows_written,
       (sum(count(*)) OVER (ORDER BY batch_month))::BIGINT AS rows_after,
       coalesce(sum(sum(quantity)) OVER (ORDER BY batch_month), 0)::BIGINT AS quantity_after
FROM order_lines GROUP BY batch_month
"""

LATEST_ITEM_SNAPSHOTS = """
SELECT * FROM stock_item_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY item_id)
"""

LINES_PER_ITEM = """
SELECT item_id, count(*) AS row_count, sum(quantity)::BIGINT AS quantity,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM order_lines GROUP BY item_id
"""

ORDER_POSITIONS = """
SELECT *, row_number() OVER (ORDER BY order_date NULLS FIRST, customer_id DESC NULLS LAST, order_id)
          AS row_position
FROM (SELECT DISTINCT order_id, order_date, customer_id FROM order_headers)
"""
